"""Compaction of the small files created by repeated appends. Row data is unchanged."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.functions.money import money_sum_or_zero, nan_to_null
from cabledger.months import Month
from cabledger.operators.conform import conform_by_name
from cabledger.sources.partitions import (
    PARTITION_KEY,
    PARTITION_SCHEMA,
    lookup_by_partition,
    partition_key_to_month,
    partition_start,
)
from cabledger.sources.tables import MonthlyTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


class MonthFileStats(NamedTuple):
    """File counts for a month partition. Small files are under a quarter of the target size."""

    files: int
    small_files: int
    files_needed: int

    @property
    def is_fragmented(self) -> bool:
        return self.files > self.files_needed or self.small_files > 1


def count_files(
    table: MonthlyTable, target_bytes: int
) -> dict[Month | None, MonthFileStats]:
    """Count non-empty files, scanning only the months that a file listing shows as fragmented."""
    listing_df = table.spark.read.load(
        str(table.location), "binaryFile", pathGlobFilter="*.parquet"
    )
    sizes_df = conform_by_name(listing_df, {**PARTITION_SCHEMA, "length": "bigint"})
    stats = _summarize_files_by_month(
        sizes_df.withColumnRenamed("length", "file_size"), target_bytes
    )
    fragmented_df = table.read_partitions(
        [month for month in stats if stats[month].is_fragmented]
    )
    files_df = fragmented_df.select(
        *PARTITION_SCHEMA, "_metadata.file_name", "_metadata.file_size"
    ).distinct()
    return _summarize_files_by_month(files_df, target_bytes)


def _summarize_files_by_month(
    files_df: DataFrame, target_bytes: int
) -> dict[Month | None, MonthFileStats]:
    stats_df = files_df.groupBy(F.expr(PARTITION_KEY).alias("key")).agg(
        F.count("*").alias("files"),
        F.count_if(F.col("file_size") < target_bytes / 4).alias("small_files"),
        F.sum("file_size").alias("bytes"),
    )
    return {
        partition_key_to_month(row.key): MonthFileStats(
            row.files, row.small_files, max(1, round(row.bytes / target_bytes))
        )
        for row in stats_df.collect()
    }


def compact(
    table: MonthlyTable, target_bytes: int = TARGET_FILE_BYTES
) -> dict[Month | None, int]:
    """Rewrite only the month partitions that have too many files or multiple small files.

    Returns the pre-compaction file count of each scanned month. If interrupted, rerun to recover.
    """
    table.finish_rewrite()
    initial_stats = count_files(table, target_bytes)
    target_counts = {
        month: min(stats.files, stats.files_needed)
        for month, stats in initial_stats.items()
        if stats.is_fragmented
    }
    while target_counts:
        log.info("compacting %d months of %s", len(target_counts), table.name)
        table.rewrite_months(
            table.read(target_counts),
            arrange=partial(_repartition_round_robin, table, target_counts),
        )
        if max(target_counts.values()) == 1:
            break
        # Compacted files compress better than their inputs, so the first estimate can be too high.
        target_counts = {
            month: stats.files_needed
            for month, stats in count_files(table, target_bytes).items()
            if stats.files > stats.files_needed and stats.small_files > 1
        }
    return {month: stats.files for month, stats in initial_stats.items()}


def _repartition_round_robin(
    table: MonthlyTable, wanted: Mapping[Month | None, int], rows: DataFrame
) -> DataFrame:
    """Repartition to one task per output file, distributing each month's rows round-robin.

    Partitioning by row position rather than by value avoids skew when many rows are identical.
    """
    partition_offsets, num_partitions = {}, 0
    for month, num_files in wanted.items():
        partition_offsets[month] = num_partitions
        num_partitions += num_files
    position = F.expr("hash(_metadata.file_name) + _metadata.row_index")
    partition_id = lookup_by_partition(partition_offsets) + F.pmod(
        position, lookup_by_partition(wanted)
    )
    return (
        rows.withColumn("task", partition_id.cast("int"))
        .repartitionById(num_partitions, "task")
        .drop("task")
        .sortWithinPartitions(*PARTITION_SCHEMA, table.month_column)
    )


def compact_trips(
    table: MonthlyTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the trips table and return each month's row count, revenue and file counts."""
    files_before = compact(table, target_bytes)
    files_after = F.count_distinct("_metadata.file_name")
    return (
        table.read_partitions()
        .groupBy(*PARTITION_SCHEMA)
        .agg(
            partition_start().alias("trip_month"),
            F.count("*").alias("table_rows"),
            money_sum_or_zero(nan_to_null("total_amount")).alias("total_revenue"),
            F.coalesce(lookup_by_partition(files_before), files_after).alias(
                "files_before"
            ),
            files_after.alias("files_after"),
        )
        .drop(*PARTITION_SCHEMA)
    )
