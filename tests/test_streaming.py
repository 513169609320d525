"""Tests for streaming jobs: late data, out-of-order arrival and crash recovery."""

import os
import random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from cabledger import duckdb_sql
from cabledger.plans import runs
from cabledger.plans.stock import editions_stock, marts_stock
from cabledger.sources.archive import Archive
from cabledger.sources.tables import MonthlyTable, Table
from cabledger.streaming import arrivals, demand, resends, totals
from cabledger.streaming.feeds import FEED_JOBS
from cabledger.streaming.runner import run_available_now, read_feed
from tests.archives import assert_matches_sql
from tests.rows import (
    LANDING_SCHEMA,
    make_arrow_table,
    rename_to_source_columns,
    at,
    list_data_files,
    write_landing_file,
    to_local_path,
    trip,
    values,
)
from tests.stops import stopped_at, interrupt_partition_swap

# The final write each job performs in a micro-batch.
LAST_WRITES = {
    "monthly_summary": (Table, "overwrite"),
    "reject_rate_alerts": (Table, "overwrite"),
    "vendor_freshness": (Table, "overwrite"),
    "zone_demand_windows": (MonthlyTable, "rewrite_months"),
    "zone_busy_spells": (MonthlyTable, "rewrite_months"),
    "drop_resent_trips": (MonthlyTable, "append"),
}


def write_inbox_file(inbox, rows):
    table = (
        rename_to_source_columns(make_arrow_table(rows, LANDING_SCHEMA))
        if isinstance(rows, list)
        else rows
    )
    path = to_local_path(inbox) / f"{uuid4().hex}.parquet"
    pq.write_table(table, path)
    return path


@pytest.mark.parametrize("name", FEED_JOBS)
def test_result_is_unaffected_by_row_order_batching_and_replay(
    spark, awkward_archive, landing, open_warehouse, name
):
    job, (table_cls, write_method) = FEED_JOBS[name], LAST_WRITES[name]
    open_warehouse().zones.overwrite(Archive(spark, awkward_archive).zones())
    raw_trips = pq.read_table(f"{awkward_archive}/raw_trips.parquet")
    shuffled_indices = random.Random(2).sample(range(len(raw_trips)), len(raw_trips))
    write_inbox_file(landing, raw_trips.take(shuffled_indices[0::3]))
    with stopped_at(table_cls, write_method, damage=getattr(table_cls, write_method)):
        run_available_now(job.track(open_warehouse(), read_feed(landing)))
    write_inbox_file(landing, raw_trips.take(shuffled_indices[1::3]))
    write_inbox_file(landing, raw_trips.take(shuffled_indices[2::3]))
    warehouse = open_warehouse()
    run_available_now(job.track(warehouse, read_feed(landing, max_batch_bytes=1)))
    statement = duckdb_sql.load_statements()[f"stream_{name}"]
    assert_matches_sql(job.result(warehouse), awkward_archive, statement)


@pytest.fixture
def large_batch(landing, settings, monkeypatch):
    """Write 15 rows over six days for one task with a four-row sort limit; return distinct pickup times."""
    settings({"spark.sql.shuffle.partitions": 1})
    monkeypatch.setattr(resends, "ROWS_PER_TASK", 4, raising=False)
    counts_by_pickup = {
        "2024-01-30 10:00:00": 2,
        "2024-01-31 23:59:59.999999": 1,
        "2024-02-01 00:00:00": 2,
        "2024-02-02 10:00:00": 6,
        "2024-02-03 10:00:00": 1,
        "2024-03-01 10:00:00": 2,
    }
    rows = [
        trip(pickup) for pickup, count in counts_by_pickup.items() for _ in range(count)
    ]
    write_inbox_file(
        landing, [*rows, trip("2024-01-31 23:59:59.999999", file_month="2024-02")]
    )
    return list(map(at, counts_by_pickup))


def test_large_batch_is_deduplicated_in_date_chunks(
    large_batch, landing, warehouse, monkeypatch
):
    chunk_sizes = []
    original_unseen_rows = resends.unseen_rows

    def unseen_rows_spy(df, table):
        chunk_sizes.append(df.count())
        return original_unseen_rows(df, table)

    monkeypatch.setattr(resends, "unseen_rows", unseen_rows_spy)
    run_available_now(resends.drop_resent(warehouse, read_feed(landing)))
    assert chunk_sizes == [4, 2, 6, 3]
    assert values(resends.distinct_trips(warehouse), "pickup_datetime") == large_batch
    assert not resends.distinct_trips_table(warehouse).location.holds("_batch*")


def test_crash_between_date_chunks_creates_no_duplicates(
    large_batch, landing, open_warehouse
):
    with stopped_at(MonthlyTable, "append", after_calls=2):
        run_available_now(resends.drop_resent(open_warehouse(), read_feed(landing)))
    warehouse = open_warehouse()
    assert (
        values(resends.distinct_trips(warehouse), "pickup_datetime") == large_batch[:3]
    )
    run_available_now(resends.drop_resent(warehouse, read_feed(landing)))
    assert values(resends.distinct_trips(warehouse), "pickup_datetime") == large_batch


def test_crash_during_merge_preserves_existing_windows(landing, open_warehouse):
    def run_stream():
        warehouse = open_warehouse()
        run_available_now(demand.track_windows(warehouse, read_feed(landing)))
        return values(demand.windows_table(warehouse).read(), "window_start", "trips")

    write_inbox_file(landing, [trip("2024-02-01 00:00:00")])
    run_stream()
    write_inbox_file(landing, [trip("2024-02-01 00:30:00")])
    with interrupt_partition_swap("year=2024/month=2"):
        run_stream()
    window_starts = map(
        at, ["2024-01-31 23:30", "2024-02-01 00:00", "2024-02-01 00:30"]
    )
    assert run_stream() == list(zip(window_starts, [1, 2, 1]))


def test_late_trip_merges_sessions_across_month_boundary(landing, warehouse):
    def ingest_and_get_session_sizes(*pickups):
        write_inbox_file(landing, list(map(trip, pickups)))
        run_available_now(demand.track_spells(warehouse, read_feed(landing)))
        return values(demand.busy_spells(warehouse), "trips")

    january_pickups = ["2024-01-31 23:35:00", "2024-01-31 23:50:00"]
    february_pickups = ["2024-02-01 00:20:00", "2024-02-01 00:35:00.000001"]
    assert ingest_and_get_session_sizes(*january_pickups, *february_pickups) == [2]
    assert ingest_and_get_session_sizes("2024-02-01 00:05:00") == [4]


@pytest.mark.parametrize(
    ("good", "bad", "alert"), [(16, 4, False), (15, 5, True), (0, 19, False)]
)
def test_alert_requires_min_rows_and_reject_rate_above_20_percent(
    landing, warehouse, good, bad, alert
):
    write_inbox_file(landing, [trip()] * good + [trip(pickup_datetime=None)] * bad)
    run_available_now(totals.track_reject_rates(warehouse, read_feed(landing)))
    assert values(totals.reject_rates_table(warehouse).read(), "alert") == [alert]


def test_vendor_is_stale_until_recent_trips_arrive(landing, warehouse):
    def ingest_and_get_stale_vendors(*trips):
        write_inbox_file(landing, list(trips))
        run_available_now(totals.track_last_pickups(warehouse, read_feed(landing)))
        return values(
            totals.vendor_freshness(warehouse).filter("is_silent"), "vendor_id"
        )

    future_trip = trip("2087-01-15 10:00:00", file_month="2024-01")
    assert ingest_and_get_stale_vendors(
        trip(), future_trip, trip("2024-01-15 16:00:01", vendor_id=2)
    ) == [1]
    assert ingest_and_get_stale_vendors(trip("2024-01-15 10:00:01")) == []


def test_reads_new_file_with_old_modification_time(landing, warehouse):
    write_inbox_file(landing, [trip()])
    run_available_now(totals.track_reject_rates(warehouse, read_feed(landing)))
    os.utime(write_inbox_file(landing, [trip()]), (1, 1))
    run_available_now(totals.track_reject_rates(warehouse, read_feed(landing)))
    assert values(totals.reject_rates_table(warehouse).read(), "rows_read") == [2]


def test_landing_files_are_loaded_exactly_once_across_restarts(landing, open_warehouse):
    def run_stream():
        warehouse = open_warehouse()
        run_available_now(arrivals.watch_landing(warehouse, landing))
        return warehouse

    write_landing_file(landing, "2024-01_rev1", [trip(), trip(minutes=0)])
    write_landing_file(landing, "2024-13", [trip()])
    to_local_path(landing / "notes.txt").write_text("not trips")
    with stopped_at(runs, "build_marts"):
        run_stream()
    january_files = list_data_files(open_warehouse().trips)
    write_landing_file(landing, "2024-01", [trip()] * 5)
    write_landing_file(landing, "2024-02", [trip("2024-02-02 10:00:00")])
    warehouse = run_stream()
    assert values(marts_stock(warehouse), "table_rows", "fact_rows") == [(1, 1), (2, 1)]
    assert values(editions_stock(warehouse), "revision") == [1, None]
    assert list_data_files(warehouse.trips, "year=2024/month=1") == january_files
    fact_files = list_data_files(warehouse.facts)
    assert list_data_files(run_stream().facts) == fact_files
