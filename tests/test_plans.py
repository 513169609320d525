"""Test physical plan structure, which determines performance at volumes too large to test."""

import re
from types import SimpleNamespace

import pytest

from cabledger import duckdb_sql
from cabledger.models import queries as models
from cabledger.months import Month
from cabledger.operators.checks import check_table
from cabledger.operators.cleaning import clean_trips, get_rejected_trips
from cabledger.operators.joins import BROADCAST_LIMIT_SETTING
from cabledger.operators.marts import fact_trips, stage_trips
from cabledger.plans.checking import MART_CHECKS
from cabledger.plans.publish import build_facts
from cabledger.quality import queries as audits
from cabledger.reports import overview
from cabledger.reports import queries as reports
from cabledger.schema import FACTS_SCHEMA, STAGING_COLUMNS
from cabledger.sources.archive import Archive
from cabledger.sources.scratch import get_checkpoint_dir
from cabledger.sources.warehouse import FACTS_TABLE, STAGING_VIEW
from cabledger.streaming import resends
from tests.archives import assert_matches_sql
from tests.rows import make_df, table_rows, trip, trips_in, values

JIT_METHOD_BYTES = 8000


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_facts_are_built_without_a_shuffle(spark, sample_archive, plan_of):
    archive = Archive(spark, sample_archive)
    operators = extract_operators(
        plan_of(fact_trips(stage_trips(archive.clean(), archive.zones())))
    )
    assert "Exchange" not in operators and operators.count("BroadcastHashJoin") == 2


def test_top_n_query_on_facts_shuffles_once(warehouse, plan_of):
    plan = plan_of(overview.busiest_pickup_zones(warehouse.facts.read()))
    assert (
        extract_operators(plan).count("Exchange") == 1
        and "TakeOrderedAndProject" in plan
    )


def test_top_n_query_prunes_columns_and_aggregates_before_join(
    spark, sample_archive, plan_of
):
    plan = plan_of(reports.busiest_pickup_zones(spark, sample_archive))
    relevant_operators = (
        "Exchange",
        "HashAggregate",
        "BroadcastHashJoin",
        "TakeOrderedAndProject",
    )
    aggregation = ["HashAggregate", "Exchange", "HashAggregate"]
    assert [
        operator
        for operator in extract_operators(plan)
        if operator in relevant_operators
    ] == [
        *aggregation,
        "BroadcastHashJoin",
        *aggregation,
        "TakeOrderedAndProject",
    ]
    assert "GreaterThan(passenger_count,0.0)" in plan
    assert "tip_amount" not in plan and "DOLocationID" not in plan


def test_month_read_uses_predicate_pushdown_or_partition_pruning(
    spark, sample_archive, warehouse, plan_of
):
    june = Month(2024, 6)
    archive_plan = plan_of(clean_trips(Archive(spark, sample_archive).landed(), june))
    assert "LessThan(tpep_pickup_datetime,2024-07-01" in archive_plan
    assert re.search(
        r"PartitionFilters: \[.*202406", plan_of(warehouse.trips.read([june]))
    )


@pytest.mark.parametrize(
    ("mart", "columns"), [(STAGING_VIEW, STAGING_COLUMNS), (FACTS_TABLE, FACTS_SCHEMA)]
)
def test_month_filter_prunes_mart_partitions(spark, warehouse, plan_of, mart, columns):
    warehouse.trips.append(table_rows(spark, [trip(), *trips_in("2024-06", 2)]))
    build_facts(warehouse)
    june_df = warehouse.sql(f"SELECT * FROM {mart} WHERE trip_month = '2024-06-01'")
    assert re.search(r"PartitionFilters: \[.*2024-06-01", plan_of(june_df))
    assert june_df.columns == list(columns) and june_df.count() == 2


def test_deduplicating_resent_batch_does_not_shuffle_stored_month(
    spark, warehouse, settings, plan_of
):
    table = resends.distinct_trips_table(warehouse)
    table.append(resends.unseen_rows(make_df(spark, [trip()] * 2), table))
    for num_partitions, expected_shuffles in ((table.buckets, 1), (50, 2)):
        settings({"spark.sql.shuffle.partitions": num_partitions})
        new_df = resends.unseen_rows(make_df(spark, [trip(), trip(extra=1.0)]), table)
        operators = extract_operators(plan_of(new_df))
        stored_side = operators[
            operators.index("Scan") : operators.index("SortMergeJoin")
        ]
        assert (
            "Exchange" not in stored_side
            and operators.count("Exchange") == expected_shuffles
        )
        assert values(new_df, "extra") == [1]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [(audits.match_fare_reversals, 1), (audits.net_revenue_bridge, 2)],
)
def test_reversal_queries_scan_and_shuffle_trips_once(
    spark, sample_archive, plan_of, query, shuffles
):
    plan = plan_of(query(spark, sample_archive))
    assert (
        extract_operators(plan).count("Scan"),
        extract_operators(plan).count("Exchange"),
    ) == (1, shuffles)
    assert plan.count("hashpartitioning(vendor_id") == 1


def test_duplicate_rows_are_grouped_by_narrow_key(spark, awkward_archive, plan_of):
    plan = plan_of(audits.repeated_trips_report(spark, awkward_archive))
    assert max(map(int, re.findall(r"Keys \[(\d+)\]", plan))) == 5


def test_gap_detection_partitions_by_day_and_scans_once(spark, sample_archive, plan_of):
    plan = plan_of(audits.vendor_reporting_gaps(spark, sample_archive))
    assert extract_operators(plan).count("Scan") == 1
    day_shuffle_pos, rank_filter_pos, vendor_shuffle_pos = (
        re.search(pattern, plan).start()
        for pattern in (
            r"partitioning\(vendor_id#\d+, day",
            r"place#\d+ <= 10",
            r"\(vendor_id#\d+, 8",
        )
    )
    assert day_shuffle_pos < rank_filter_pos < vendor_shuffle_pos


def test_not_null_checks_are_pushed_down_to_parquet(warehouse, plan_of):
    plan = plan_of(
        check_table(warehouse.facts.read(), FACTS_TABLE, MART_CHECKS[FACTS_TABLE])
    )
    assert re.search(r"PushedFilters: \[Or\(.*IsNull\(total_amount\)", plan)


@pytest.mark.parametrize(
    "per_trip",
    [
        lambda archive: fact_trips(stage_trips(archive.clean(), archive.zones())),
        lambda archive: get_rejected_trips(archive.landed()),
        lambda archive: models.score_trip_anomalies(archive.spark, archive.folder),
    ],
)
def test_codegen_for_widest_scans_fits_jit_method_size_limit(
    spark, awkward_archive, settings, plan_of, per_trip
):
    settings({"spark.sql.adaptive.enabled": False})
    generated_code = plan_of(per_trip(Archive(spark, awkward_archive)), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        <= JIT_METHOD_BYTES
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.top_zone_pairs,
        reports.hourly_congestion_index,
        reports.peak_concurrent_trips,
        audits.route_fare_outliers,
        audits.surcharge_deviations,
    ],
)
def test_joins_fall_back_to_shuffle_above_broadcast_limit(
    spark, awkward_archive, settings, plan_of, query
):
    settings({BROADCAST_LIMIT_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    result = query(spark, awkward_archive)
    assert_matches_sql(
        result, awkward_archive, duckdb_sql.load_statements()[query.__name__]
    )
    assert "Broadcast" not in plan_of(result)


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
