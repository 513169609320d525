"""Deduplicate streamed trips that are repeated within a file or resent a month later."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cabledger.functions.clock import calendar_date
from cabledger.functions.keys import FINGERPRINT_SCHEMA, fingerprint
from cabledger.functions.measures import months_late
from cabledger.schema import BASE_TRIP_SCHEMA
from cabledger.sources.files import WorkFolder, parquet_writer
from cabledger.sources.partitions import matching_days_filter
from cabledger.sources.tables import BucketedTable
from cabledger.sources.warehouse import Warehouse
from cabledger.streaming.runner import for_each_batch

# Each task sorts its rows to deduplicate them, using about 250 bytes per row.
ROWS_PER_TASK = 500_000

# A row group cannot be split across tasks, so small ones are needed to spread a date range evenly.
SMALL_ROW_GROUPS = {"parquet.block.size": 2 * 1024**2}


def distinct_trips_table(warehouse: Warehouse) -> BucketedTable:
    """Return the table of deduplicated feed rows, bucketed by fingerprint."""
    schema = {**BASE_TRIP_SCHEMA, **FINGERPRINT_SCHEMA}
    return warehouse.bucketed_table(
        "distinct_trips", schema, "pickup_datetime", list(FINGERPRINT_SCHEMA)
    )


def distinct_trips(warehouse: Warehouse) -> DataFrame:
    """Read the deduplicated trips written so far."""
    return distinct_trips_table(warehouse).read().select(*BASE_TRIP_SCHEMA)


def unseen_rows(rows: DataFrame, table: BucketedTable) -> DataFrame:
    """Return the distinct ``rows`` not yet in the table, repartitioned to match its buckets.

    Only the incoming rows are shuffled. They are compared only with the stored fingerprints
    for the same pickup dates.
    """
    existing_df = table.read_partitions().filter(
        matching_days_filter(rows, "pickup_datetime")
    )
    existing_keys_df = existing_df.select(*table.keys, F.lit(True).alias("is_held"))
    # Avoid an anti join: Spark would push it below the repartition and end up shuffling the table.
    return (
        rows.withColumns(fingerprint(BASE_TRIP_SCHEMA))
        .select(F.struct(*rows.columns).alias("trip"), *table.keys)
        .dropDuplicates(table.keys)
        .select("trip.*", *table.keys)
        .repartition(table.buckets, *table.keys)
        .join(existing_keys_df.hint("merge"), table.keys, "left")
        .filter("is_held IS NULL")
        .drop("is_held")
    )


def _get_date_range_starts(
    daily_counts: Iterable[tuple[int, int]], max_rows: int
) -> list[int]:
    """Return each date range's first day. A range is one day or has at most ``max_rows`` rows."""
    range_starts, rows_in_range = [], 0
    for day, row_count in sorted(daily_counts):
        if not range_starts or rows_in_range + row_count > max_rows:
            range_starts.append(day)
            rows_in_range = 0
        rows_in_range += row_count
    return range_starts


def _append_new_rows(rows: DataFrame, table: BucketedTable) -> None:
    """Append the :func:`unseen_rows` in pickup date ranges small enough to sort in memory.

    Duplicates have the same pickup time, so each range can be deduplicated independently. Multiple
    ranges are first staged as separate partitions to avoid a full scan of the batch per range.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(
        spark.sparkContext.defaultParallelism, shuffle_partitions, table.buckets
    )
    pickup_day = F.unix_date(calendar_date("pickup_datetime"))
    range_starts = _get_date_range_starts(
        rows.groupBy(pickup_day).count().collect(), num_tasks * ROWS_PER_TASK
    )
    if len(range_starts) <= 1:
        table.append(unseen_rows(rows, table))
        return
    range_key = F.coalesce(
        *(F.when(pickup_day >= start, start) for start in reversed(range_starts))
    )
    with WorkFolder(table.location, "_batch") as staging_dir:
        writer = parquet_writer(rows.withColumn("span", range_key)).options(
            **SMALL_ROW_GROUPS
        )
        writer.mode("append").partitionBy("span").save(str(staging_dir))
        for start in range_starts:
            range_df = spark.read.schema(rows.schema).parquet(
                str(staging_dir / f"span={start}")
            )
            table.append(unseen_rows(range_df, table))


def drop_resent(
    warehouse: Warehouse, feed: DataFrame, max_late: int = 1
) -> DataStreamWriter:
    """Append new rows with a pickup in their file's month or up to ``max_late`` months earlier.

    Rows are deduplicated against the target table, as months of trips would not fit a state store.
    This also makes batches idempotent: a retry appends only rows that were not already written.
    """
    table = distinct_trips_table(warehouse)

    def append_batch(rows: DataFrame, _batch_id: int) -> None:
        _append_new_rows(rows, table)

    accepted_df = feed.filter(months_late().between(0, max_late)).select(
        *BASE_TRIP_SCHEMA
    )
    return for_each_batch(accepted_df, warehouse, "resends", append_batch)
