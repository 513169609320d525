"""Streaming aggregates small enough to keep in state and overwrite in full after each batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cabledger.functions.clock import SECONDS_PER_HOUR, epoch_seconds
from cabledger.operators.cleaning import clean_trips, get_plausible_trips
from cabledger.operators.labelling import PICKUP, with_labels, with_zones
from cabledger.operators.marts import monthly_summary, with_tip_pct
from cabledger.quality.landed_files import count_cleaning_results
from cabledger.schema import SUMMARY_SCHEMA, SUMMARY_KEYS
from cabledger.sources.tables import Table
from cabledger.sources.warehouse import Warehouse
from cabledger.streaming.runner import for_each_batch

LIVE_MEASURES = ("trip_count", "total_passengers", "total_revenue", "avg_fare")

REJECT_RATES_SCHEMA = {
    "file_month": "string",
    "vendor_id": "int",
    "rows_read": "bigint",
    "rows_removed": "bigint",
    "removed_share": "double",
    "alert": "boolean",
}

LAST_PICKUPS_SCHEMA = {
    "vendor_id": "int",
    "trips": "bigint",
    "last_pickup": "timestamp_ntz",
}


def live_summary_table(warehouse: Warehouse) -> Table:
    """Return the table of monthly summary keys and ``LIVE_MEASURES``, as of the latest batch."""
    schema = {name: SUMMARY_SCHEMA[name] for name in (*SUMMARY_KEYS, *LIVE_MEASURES)}
    return warehouse.table("live_monthly_summary", schema)


def reject_rates_table(warehouse: Warehouse) -> Table:
    """Return the table of reject rates per file and vendor, as of the latest batch."""
    return warehouse.table("reject_rates", REJECT_RATES_SCHEMA)


def last_pickups_table(warehouse: Warehouse) -> Table:
    """Return the table of clean row counts and last pickups per vendor, as of the latest batch."""
    return warehouse.table("last_pickups", LAST_PICKUPS_SCHEMA)


def track_summary(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Maintain the summary's counts, revenue and average fare, using the warehouse zone lookup."""
    table = live_summary_table(warehouse)
    trips_df = with_labels(
        get_plausible_trips(clean_trips(feed, rules=warehouse.rules), warehouse.rules)
    )
    summary_df = monthly_summary(
        with_tip_pct(with_zones(trips_df, warehouse.zones.read(), [PICKUP]))
    )
    return _build_complete_mode_writer(
        summary_df.select(*table.schema), warehouse, "summary", table
    )


def track_reject_rates(
    warehouse: Warehouse, feed: DataFrame, min_rows: int = 20, max_share: float = 0.2
) -> DataStreamWriter:
    """Track reject rates per file and vendor, setting ``alert`` if cleaning drops too many rows."""
    rates_df = count_cleaning_results(
        feed, ["file_month", "vendor_id"], warehouse.rules
    ).selectExpr(
        "*",
        "rows_removed / rows_read AS removed_share",
        f"rows_read >= {min_rows} AND rows_removed > rows_read * {max_share} AS alert",
    )
    return _build_complete_mode_writer(
        rates_df, warehouse, "reject_rates", reject_rates_table(warehouse)
    )


def track_last_pickups(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Track the latest pickup per vendor, using only clean rows to exclude incorrect years."""
    last_pickups_df = (
        clean_trips(feed, rules=warehouse.rules)
        .filter("vendor_id IS NOT NULL")
        .groupBy("vendor_id")
        .agg(F.count("*").alias("trips"), F.max("pickup_datetime").alias("last_pickup"))
    )
    return _build_complete_mode_writer(
        last_pickups_df, warehouse, "last_pickups", last_pickups_table(warehouse)
    )


def vendor_freshness(warehouse: Warehouse, max_hours: float = 6) -> DataFrame:
    """Compute each vendor's lag behind the latest pickup overall and flag lags over ``max_hours``.

    The whole feed may be weeks behind wall-clock time, so vendors are compared with each other.
    """
    vendors_df = last_pickups_table(warehouse).read()
    pickup_seconds = epoch_seconds("last_pickup")
    lag_df = vendors_df.withColumn(
        "seconds_behind",
        vendors_df.agg(F.max(pickup_seconds)).scalar() - pickup_seconds,
    )
    return lag_df.withColumn(
        "is_silent", F.col("seconds_behind") > max_hours * SECONDS_PER_HOUR
    )


def _build_complete_mode_writer(
    totals_df: DataFrame, warehouse: Warehouse, job_name: str, table: Table
) -> DataStreamWriter:
    writer = for_each_batch(
        totals_df,
        warehouse,
        job_name,
        lambda batch_df, _batch_id: table.overwrite(batch_df),
    )
    return writer.outputMode("complete")
