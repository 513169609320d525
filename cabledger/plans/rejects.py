"""Handling of rows rejected during loading: quarantine and recovery of late-arriving trips."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import month_start
from cabledger.functions.money import money_sum_or_zero
from cabledger.months import Month
from cabledger.operators.cleaning import (
    get_rejected_trips,
    get_out_of_month_trips,
    with_trip_metrics,
)
from cabledger.operators.joins import find_new_rows
from cabledger.operators.saved import save
from cabledger.schema import BASE_TRIP_SCHEMA
from cabledger.sources.partitions import (
    partition_filter,
    matching_days_filter,
    with_partition_columns,
)
from cabledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def quarantine_files(
    warehouse: Warehouse, landed_df: DataFrame, months: Sequence[Month]
) -> int:
    """Overwrite the quarantine partitions for the given file months and return the row count."""
    row_count = warehouse.quarantine.replace_months(
        get_rejected_trips(landed_df, warehouse.rules), months
    )
    log.info("%d rows quarantined", row_count)
    return row_count


def merge_out_of_month_trips(
    warehouse: Warehouse, landed_df: DataFrame, months: Sequence[Month]
) -> DataFrame:
    """Insert valid trips from another month's file into their pickup month, if it is in ``months``.

    Out-of-month trips are often duplicates, so they are deduplicated and inserted only if the table
    has no identical row, making the merge idempotent. Returns metrics for every stored month.
    """
    table = warehouse.trips
    table.finish_rewrite()
    out_of_month = with_partition_columns(
        get_out_of_month_trips(landed_df, warehouse.rules), "pickup_datetime"
    )
    out_of_month = save(
        out_of_month.filter(partition_filter(months))
        .groupBy(*BASE_TRIP_SCHEMA)
        .agg(F.count("*").alias("copies"))
    )
    existing_df = table.read_partitions().filter(
        matching_days_filter(out_of_month.rows, "pickup_datetime")
    )
    new_trips_df = save(
        find_new_rows(out_of_month.rows, existing_df, list(BASE_TRIP_SCHEMA))
    ).rows
    log.info("%d late trips inserted", table.append(with_trip_metrics(new_trips_df)))

    trip_month = month_start("pickup_datetime").alias("trip_month")
    table_counts_df = (
        table.read().groupBy(trip_month).agg(F.count("*").alias("rows_after"))
    )
    source_counts_df = out_of_month.rows.groupBy(trip_month).agg(
        F.sum("copies").alias("stray_rows")
    )
    insert_metrics_df = new_trips_df.groupBy(trip_month).agg(
        F.count("*").alias("inserted_rows"),
        money_sum_or_zero("total_amount").alias("inserted_revenue"),
    )
    return (
        table_counts_df.join(source_counts_df, "trip_month", "left")
        .join(insert_metrics_df, "trip_month", "left")
        .fillna(0)
        .selectExpr(
            "trip_month",
            "rows_after - inserted_rows AS rows_before",
            "stray_rows",
            "inserted_rows",
            "inserted_revenue",
            "rows_after",
        )
    )
