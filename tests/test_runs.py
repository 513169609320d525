"""Test end-to-end runs: restarts, the run log, screening, rule changes and stale marts."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cabledger.months import Month
from cabledger.operators.marts import monthly_summary
from cabledger.plans import ingest, runs
from cabledger.plans.checking import check_marts
from cabledger.plans.compaction import compact
from cabledger.plans.publish import build_facts, build_marts
from cabledger.plans.staleness import rebuild_stale_months, find_stale_months
from cabledger.plans.stock import editions_stock, marts_stock
from cabledger.schema import SUMMARY_SCHEMA, SUMMARY_KEYS
from cabledger.sources.landing import LandedFile
from cabledger.sources.tables import MonthlyTable
from tests.rows import (
    at,
    list_data_files,
    write_landing_file,
    make_route_trip,
    table_rows,
    trip,
    trips_in,
    values,
    make_zones_df,
)
from tests.stops import stopped_at, interrupt_partition_swap

JANUARY, FEBRUARY, MARCH = Month(2024, 1).through(Month(2024, 3))


def read_run_log(warehouse):
    return warehouse.sql("SELECT * FROM run_log ORDER BY started_at").collect()


@pytest.mark.parametrize(
    ("module", "step"),
    [(ingest, "load_months"), (runs, "build_marts"), (runs, "check_marts")],
)
def test_monthly_run_restarts_after_interruption(landing, open_warehouse, module, step):
    write_landing_file(
        landing, JANUARY, [trip(), trip(), trip(minutes=0), trip(fare_amount=None)]
    )
    with stopped_at(module, step):
        runs.run_month(open_warehouse(), landing, date(2024, 1, 20))
    warehouse = open_warehouse()
    report = runs.run_month(warehouse, landing, date(2024, 1, 20))
    assert report.passed and report.ingested[0].rows_loaded == 3
    assert values(marts_stock(warehouse), "*") == [(at("2024-01-01"), 3, 2, 30)]
    aborted_run, completed_run = read_run_log(warehouse)
    assert (aborted_run.status, aborted_run.problems) == (
        "aborted",
        ["Stopped: stopped on purpose"],
    )
    assert (completed_run.job, completed_run.status, completed_run.problems) == (
        "run_month",
        "passed",
        [],
    )
    assert completed_run.files == [("yellow_tripdata_2024-01.parquet", 4, 3, 1, 3)]


def test_restarted_backfill_reloads_partial_month_and_skips_completed_months(
    spark, landing, warehouse, open_warehouse
):
    for month in (JANUARY, FEBRUARY, MARCH):
        write_landing_file(landing, month, trips_in(month, 3))

    def write_partial_month(table, *_):
        table.append(table_rows(spark, trips_in(FEBRUARY, 1)))

    with stopped_at(MonthlyTable, "replace_months", write_partial_month, after_calls=1):
        runs.backfill(warehouse, landing, JANUARY, MARCH)
    january_files = list_data_files(warehouse.trips, JANUARY.folder)
    restarted = open_warehouse()
    report = runs.backfill(restarted, landing, Month(2023, 12), MARCH)
    assert [result.file.month for result in report.ingested] == [FEBRUARY, MARCH]
    assert values(marts_stock(restarted), "table_rows", "fact_rows") == [(3, 3)] * 3
    assert list_data_files(restarted.trips, JANUARY.folder) == january_files


def test_build_after_interrupted_compaction_includes_all_months(
    spark, warehouse, open_warehouse
):
    for _ in range(2):
        warehouse.trips.append(table_rows(spark, [trip()]))
    with interrupt_partition_swap(JANUARY.folder):
        compact(warehouse.trips)
    restarted = open_warehouse()
    build_facts(restarted)
    assert restarted.facts.read().count() == 2


def test_failed_check_marks_run_as_failed(spark, warehouse):
    warehouse.trips.append(table_rows(spark, [trip(), trip(total_amount=None)]))
    assert not runs.rebuild(warehouse, make_zones_df(spark)).passed
    (run,) = read_run_log(warehouse)
    assert run.status == "failed" and run.started_at < run.ended_at
    assert run.problems == ["not_null on fct_trips.total_amount (1 rows)"]


def test_incremental_run_does_full_rebuild_only_when_lookup_changes(
    spark, landing, warehouse
):
    for month in (JANUARY, FEBRUARY):
        write_landing_file(landing, month, trips_in(month, 1))
    runs.run_month(warehouse, landing, JANUARY.start)
    january_fact_files = list_data_files(warehouse.facts)
    runs.run_month(warehouse, landing, FEBRUARY.start, incremental=True)
    assert list_data_files(warehouse.facts, JANUARY.folder) == january_fact_files
    runs.run_month(
        warehouse, landing, FEBRUARY.start, make_zones_df(spark), incremental=True
    )
    assert values(warehouse.summary.read(), "pu_borough") == ["Hill", "Hill"]


def test_earlier_check_failure_persists_after_valid_month_without_rescan(
    spark, landing, warehouse
):
    warehouse.trips.append(table_rows(spark, [trip(total_amount=None)]))
    assert not runs.rebuild(warehouse).passed
    for table in (warehouse.trips, warehouse.facts, warehouse.summary):
        for file in list_data_files(table, JANUARY.folder):
            # Corrupt the file so that any rescan of January fails.
            file.write_bytes(b"not Parquet")
    write_landing_file(landing, FEBRUARY, trips_in(FEBRUARY, 1))
    report = runs.run_arrivals(warehouse, landing, [LandedFile(FEBRUARY)])
    assert report.checks.problems == ["not_null on fct_trips.total_amount (1 rows)"]
    assert values(warehouse.check_results.read().filter("NOT passed"), "failures") == [
        1
    ]


def test_months_changed_since_last_check_are_rechecked(spark, warehouse):
    warehouse.trips.append(table_rows(spark, [trip()]))
    assert runs.rebuild(warehouse).passed
    warehouse.trips.replace_months(
        table_rows(spark, [trip(total_amount=None)]), [JANUARY]
    )
    build_marts(warehouse, [JANUARY])
    assert not check_marts(warehouse, [FEBRUARY]).passed


def test_rerun_overwrites_check_history_only_for_its_month(spark, landing, warehouse):
    warehouse.trips.append(table_rows(spark, [trip(total_amount=None)]))
    build_marts(warehouse)
    for month, count in ((FEBRUARY, 2), (JANUARY, 5), (JANUARY, 3)):
        write_landing_file(landing, month, trips_in(month, count))
        runs.run_month(warehouse, landing, month.start, incremental=True)
    history_df = warehouse.sql(
        "SELECT * FROM check_history WHERE column_name = 'total_amount'"
    )
    result = values(
        history_df, "run_month", "checked_rows", "failures", "failing_months", "passed"
    )
    assert result == [("2024-01", 5, 0, 0, True), ("2024-02", 3, 1, 1, False)]


def test_screening_falls_back_to_latest_valid_revision(landing, warehouse):
    daily_trips = [trip(f"{day} 09:00:00") for day in FEBRUARY.days]
    revisions = {
        "2024-02": daily_trips * 4,
        "2024-02_rev1": daily_trips * 5,
        "2024-02_rev2": daily_trips * 2,
        "2024-02_rev3": daily_trips[:-1] * 5,
        "2024-02_rev4": trips_in(MARCH, 150),
    }
    for revision, rows in revisions.items():
        write_landing_file(landing, revision, rows)
    runs.backfill(warehouse, landing, FEBRUARY, FEBRUARY, screen=True)
    assert values(editions_stock(warehouse), "revision", "table_rows") == [(1, 29 * 5)]


def test_rule_changes_persist_across_runs(landing, open_warehouse):
    write_landing_file(
        landing, JANUARY, [trip(), trip(trip_distance=550.0), trip(minutes=90)]
    )
    open_warehouse().change_rules(max_distance=600)
    open_warehouse().change_rules(max_minutes=60)
    warehouse = open_warehouse()
    runs.run_month(warehouse, landing, JANUARY.start)
    assert values(warehouse.facts.read(), "trip_distance") == [2, 550]
    with pytest.raises(ValueError, match="positive"):
        warehouse.change_rules(max_distance=0)
    assert open_warehouse().rules == warehouse.rules


@pytest.fixture
def built(spark, warehouse):
    trips = [
        trip(),
        trip(tip_amount=None),
        make_route_trip(2, 2, "2024-02-02"),
        trip(pickup_datetime=None),
    ]
    warehouse.trips.append(
        table_rows(spark, trips).fillna(15, ["trip_duration_minutes"])
    )
    warehouse.zones.overwrite(make_zones_df(spark))
    build_marts(warehouse)
    return warehouse


def test_checksums_detect_any_change_to_a_month(spark, built):
    changes = {
        "a pair of copies": [trip()] * 3 + [trip(tip_amount=None)],
        "a null in another column": [trip(), trip(tip_amount=0.0, tolls_amount=None)],
        "no rows": [],
    }
    for change, trips in changes.items():
        built.trips.replace_months(table_rows(spark, trips), [JANUARY])
        assert find_stale_months(built) == {JANUARY}, change
    built.trips.replace_months(
        table_rows(spark, [trip(tip_amount=None), trip()]), [JANUARY]
    )
    assert find_stale_months(built) == set()


def test_only_stale_months_are_rebuilt_after_partial_build(spark, built):
    built.zones.overwrite(make_zones_df(spark, [(1, "Shore", "A"), (2, "Dale", "B")]))
    build_facts(built, [JANUARY])
    built.trips.delete_months([None])
    february_fact_files = list_data_files(built.facts, FEBRUARY.folder)
    assert rebuild_stale_months(built) == {JANUARY, None}
    assert values(built.summary.read(), "pu_borough", "trip_count") == [
        ("Dale", 1),
        ("Shore", 2),
    ]
    assert list_data_files(built.facts, FEBRUARY.folder) == february_fact_files


def test_minimal_change_to_any_summary_measure_marks_month_stale(spark, warehouse):
    months = JANUARY.through(Month(2024, 12))
    trips = [
        trip(month.start, fare_amount=fare)
        for month in months
        for fare in (10.0, 10.01)
    ]
    warehouse.trips.append(table_rows(spark, trips))
    build_facts(warehouse)
    measures = [name for name in SUMMARY_SCHEMA if name not in SUMMARY_KEYS]
    perturbed_cols = {
        name: F.col(name) + (F.month("trip_month") == month).cast("int") * delta
        for month, name in enumerate(measures, start=1)
        for delta in [1 if name == "trip_count" else 0.01]
    }
    warehouse.summary.overwrite(
        monthly_summary(warehouse.facts.read()).withColumns(perturbed_cols)
    )
    assert find_stale_months(warehouse) == set(months[:10])
