"""Merging of overlapping or nearby time intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_seconds: int,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap_seconds`` apart.

    The output can be merged incrementally with new intervals, and the result is independent of
    arrival order. A single task processes all intervals for a key, so pre-aggregate individual
    events into short intervals first.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = F.col(start_col) > prev_max_end + F.expr(
        f"INTERVAL {max_gap_seconds} SECONDS"
    )
    return (
        intervals_df.withColumn("opens", is_new_interval)
        .withColumn("span", F.count_if("opens").over(window))
        .groupBy(*keys, "span")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *aggregates,
        )
        .drop("span")
    )
