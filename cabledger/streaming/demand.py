"""Streaming demand per zone: sliding-window aggregates and gap-based pickup sessions."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cabledger.functions.clock import month_start, time_slot
from cabledger.functions.money import money_sum
from cabledger.operators.cleaning import clean_trips, get_plausible_trips
from cabledger.operators.saved import cached
from cabledger.operators.spans import merge_intervals
from cabledger.sources.partitions import count_rows_by_month
from cabledger.sources.tables import MonthlyTable
from cabledger.sources.warehouse import Warehouse
from cabledger.streaming.runner import for_each_batch

WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "30 minutes"
SESSION_GAP_SECONDS = 15 * 60

WINDOWS_SCHEMA = {
    "window_start": "timestamp_ntz",
    "pu_location_id": "bigint",
    "trips": "bigint",
    "passengers": "double",
    "revenue": "double",
}

SESSIONS_SCHEMA = {
    "pu_location_id": "bigint",
    "first_pickup": "timestamp_ntz",
    "last_pickup": "timestamp_ntz",
    "trips": "bigint",
    "revenue": "double",
}

Step = Callable[[DataFrame], DataFrame]


def windows_table(warehouse: Warehouse) -> MonthlyTable:
    """Return the table of demand metrics per pickup location and non-empty window."""
    return warehouse.monthly_table(
        "zone_demand_windows", WINDOWS_SCHEMA, "window_start"
    )


def track_windows(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Aggregate trips, passengers and revenue per zone in 1-hour windows sliding by 30 minutes."""

    def sum_by_window(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("window_start", "pu_location_id").agg(
            F.sum("trips").alias("trips"),
            F.sum("passengers").alias("passengers"),
            money_sum("revenue").alias("revenue"),
        )

    def aggregate_batch(trips_df: DataFrame) -> DataFrame:
        window = F.window("pickup_datetime", WINDOW_LENGTH, WINDOW_SLIDE)
        windowed_df = trips_df.select(
            window["start"],
            "pu_location_id",
            F.lit(1),
            "passenger_count",
            "total_amount",
        )
        return sum_by_window(windowed_df.toDF(*WINDOWS_SCHEMA))

    return _merge_batches(
        warehouse,
        feed,
        "windows",
        windows_table(warehouse),
        aggregate_batch,
        sum_by_window,
    )


def partial_sessions_table(warehouse: Warehouse) -> MonthlyTable:
    """Return the table of sessions split at month boundaries.

    Single-trip sessions are kept because a late-arriving trip may still extend them.
    """
    return warehouse.monthly_table("zone_spell_pieces", SESSIONS_SCHEMA, "first_pickup")


def track_spells(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Sessionize each zone's pickups using a 15-minute inactivity gap."""

    def aggregate_batch(trips_df: DataFrame) -> DataFrame:
        # Pickups in the same gap-sized time slot always share a session. Pre-aggregating by slot
        # caps even the busiest zone at about 3,000 rows per month before sorting.
        return (
            trips_df.filter("pu_location_id IS NOT NULL")
            .groupBy(
                "pu_location_id", time_slot("pickup_datetime", SESSION_GAP_SECONDS)
            )
            .agg(
                F.min("pickup_datetime").alias("first_pickup"),
                F.max("pickup_datetime").alias("last_pickup"),
                F.count("*").alias("trips"),
                money_sum("total_amount").alias("revenue"),
            )
            .select(*SESSIONS_SCHEMA)
        )

    def merge_within_month(sessions_df: DataFrame) -> DataFrame:
        return _merge_partial_sessions(
            sessions_df.withColumn("within", month_start("first_pickup")), "within"
        )

    return _merge_batches(
        warehouse,
        feed,
        "spells",
        partial_sessions_table(warehouse),
        aggregate_batch,
        merge_within_month,
    )


def busy_spells(warehouse: Warehouse, min_trips: int = 2) -> DataFrame:
    """Return open and closed sessions with at least ``min_trips`` trips, merged across months."""
    return _merge_partial_sessions(partial_sessions_table(warehouse).read()).filter(
        F.col("trips") >= min_trips
    )


def _merge_partial_sessions(sessions_df: DataFrame, *extra_keys: str) -> DataFrame:
    aggregations = [
        F.sum("trips").alias("trips"),
        money_sum("revenue").alias("revenue"),
    ]
    group_keys = ["pu_location_id", *extra_keys]
    return merge_intervals(
        sessions_df,
        group_keys,
        "first_pickup",
        "last_pickup",
        SESSION_GAP_SECONDS,
        aggregations,
    )


def _merge_batches(
    warehouse: Warehouse,
    feed: DataFrame,
    job: str,
    table: MonthlyTable,
    aggregate: Step,
    merge: Step,
) -> DataStreamWriter:
    """Apply ``aggregate`` to each micro-batch and ``merge`` the result into affected partitions."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.finish_rewrite()
        with cached(aggregate(batch_df)) as updates_df:
            existing_df = table.read(
                count_rows_by_month(updates_df, table.month_column)
            )
            table.rewrite_months(
                merge(existing_df.unionByName(updates_df)),
                change_id=f"batch {batch_id}",
            )

    trips_df = get_plausible_trips(
        clean_trips(feed, rules=warehouse.rules), warehouse.rules
    )
    projected_df = trips_df.select(
        "pu_location_id", "pickup_datetime", "passenger_count", "total_amount"
    )
    return for_each_batch(projected_df, warehouse, job, merge_batch)
