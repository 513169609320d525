"""Approximate quantiles, frequent routes and distinct counts from sketches.

Each task aggregates its trips into sketches of bounded size, so only the sketches are shuffled.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.clock import hour_of_week
from cabledger.functions.measures import has_route
from cabledger.schema import ROUTE_KEYS
from cabledger.sources.partitions import Months
from cabledger.sources.tables import MonthlyTable
from cabledger.sources.warehouse import Warehouse

QUANTILE_MEASURES = {
    "fare": "fare_amount",
    "distance": "trip_distance",
    "minutes": "trip_duration_minutes",
}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2 ** 14 registers take 16 KB and have a standard error of 0.8%.
HLL_PRECISION = 14

COVERAGE_SKETCH_SCHEMA = {
    "trip_month": "timestamp_ntz",
    "trips": "bigint",
    "routes": "binary",
    "slots": "binary",
}


def trip_quantiles(trips: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate fare, distance and duration quantiles by month and borough, without interpolation."""
    probabilities = list(QUANTILES.values())
    accuracy = math.ceil(1 / rank_error)
    quantile_aggs = (
        F.percentile_approx(column, probabilities, accuracy).alias(measure)
        for measure, column in QUANTILE_MEASURES.items()
    )
    group_keys = ["trip_month", "pu_borough"]
    quantile_columns = (
        F.col("found")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return (
        trips.groupBy(*group_keys)
        .agg(F.count("*").alias("trips"), *quantile_aggs)
        .unpivot([*group_keys, "trips"], list(QUANTILE_MEASURES), "measure", "found")
        .select(*group_keys, "measure", "trips", *quantile_columns)
    )


def frequent_routes(
    trips: DataFrame, share: float = 0.005, slack: float = 0.001
) -> DataFrame:
    """Find routes with at least ``share`` of a month's trips, excluding any below ``share - slack``.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the trip count. It is
    sized for an error of ``slack / 2``, and the threshold is set to ``share - slack / 2``.
    """
    max_items_tracked = math.ceil(7 / slack)
    top_k = math.ceil(1 / (share - slack))
    route_key_sql = "concat_ws('>', pu_location_id, do_location_id)"
    return (
        trips.filter(has_route())
        .groupBy("trip_month")
        .agg(
            F.count("*").alias("month_trips"),
            F.expr(
                f"approx_top_k({route_key_sql}, {top_k}, {max_items_tracked})"
            ).alias("leaders"),
        )
        .select(
            "trip_month",
            "month_trips",
            F.inline("leaders").alias("route", "estimated_trips"),
        )
        .filter(F.col("estimated_trips") >= F.col("month_trips") * (share - slack / 2))
        .selectExpr(
            "trip_month",
            "CAST(split_part(route, '>', 1) AS BIGINT) AS pu_location_id",
            "CAST(split_part(route, '>', 2) AS BIGINT) AS do_location_id",
            "month_trips",
            "estimated_trips",
        )
    )


def coverage_table(warehouse: Warehouse) -> MonthlyTable:
    """Return the table of route coverage sketches, with one row per month."""
    return warehouse.monthly_table(
        "route_coverage_sketches", COVERAGE_SKETCH_SCHEMA, "trip_month"
    )


def build_coverage_sketches(trips: DataFrame) -> DataFrame:
    """Build monthly HyperLogLog sketches of routes and of (route, hour of week) pairs."""
    route_hour_key = F.xxhash64(*ROUTE_KEYS, hour_of_week("pickup_datetime"))
    return (
        trips.filter(has_route())
        .groupBy("trip_month")
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE_KEYS), HLL_PRECISION).alias("routes"),
            F.hll_sketch_agg(route_hour_key, HLL_PRECISION).alias("slots"),
        )
    )


def estimate_route_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct routes and route-hours from one sketch row per month."""
    cumulative_window = Window.orderBy("trip_month")
    sketch_columns = ("routes", "slots")
    return sketches.select(
        "trip_month",
        "trips",
        *(F.hll_sketch_estimate(column).alias(column) for column in sketch_columns),
        *(
            F.hll_sketch_estimate(
                F.hll_union_agg(column).over(cumulative_window)
            ).alias(f"{column}_to_date")
            for column in sketch_columns
        ),
    )


def update_coverage(
    warehouse: Warehouse, trips: DataFrame, months: Months | None
) -> DataFrame:
    """Estimate monthly and cumulative distinct routes and (route, hour of week) pairs.

    Sketches for ``months`` (all months if None) are rebuilt from ``trips``. Other months reuse their
    stored sketches, so their trips are not rescanned.
    """
    table = coverage_table(warehouse)
    table.replace_months(build_coverage_sketches(trips), months)
    return estimate_route_coverage(table.read())
