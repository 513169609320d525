"""Exact percentiles for groups of any size.

Spark's exact ``percentile`` collects a group's values in one task. This module first counts equal
values on the map side, reducing a skewed group to its distinct values before sorting.

A rank is a SQL expression over the group size ``n``, 1-based in ascending order: the lower median
is ``(n + 1) DIV 2``. Keys and values must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.operators.saved import MaterializedResult, save

BINS_PER_DOUBLING = 4
BINS_PER_RANGE = 1024
MAX_ROWS_SORTED = 2_000_000


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Return each group's size ``n`` and the value at each named rank, in a single scan.

    Intended for bounded discrete values, such as cents or seconds, which limit the work per group.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    agg_exprs = (
        F.expr(f"min(IF(last_rank >= {rank_sql}, {value_col}, NULL))").alias(name)
        for name, rank_sql in ranks.items()
    )
    return (
        _with_cumulative_ranks(value_counts, keys, value_col)
        .groupBy(*keys)
        .agg(F.max("n").alias("n"), *agg_exprs)
    )


def interpolated_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's size ``n`` and the named percentiles, using linear interpolation."""
    ranks, percentile_exprs = {}, []
    for name, percent in percentiles.items():
        ranks[f"{name}_low"] = f"{percent} * (n - 1) DIV 100 + 1"
        ranks[f"{name}_high"] = f"least({percent} * (n - 1) DIV 100 + 2, n)"
        fraction_sql = f"({percent} * (n - 1) % 100) / 100"
        percentile_exprs.append(
            f"{name}_low + ({name}_high - {name}_low) * {fraction_sql} AS {name}"
        )
    return values_at_ranks(df, keys, value_col, ranks).selectExpr(
        *keys, "n", *percentile_exprs
    )


def continuous_value_at_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_sql: str,
    max_sorted: int = MAX_ROWS_SORTED,
) -> DataFrame:
    """Return each group's value at one rank, for positive values that may all be distinct.

    Each scan builds a histogram and keeps only the bin containing the rank. Once that bin has at
    most ``max_sorted`` rows, each distinct value gets its own bin. This takes two scans, plus one
    for each further thousandfold increase in rows.
    """
    df = df.select(*keys, value_col)
    bins = _find_bin_at_rank(
        df, keys, value_col, F.floor(F.log2(value_col) * BINS_PER_DOUBLING), rank_sql
    )
    refined_bin = F.expr(
        f"IF(copies <= {max_sorted}, {value_col},"
        f" floor(({value_col} - low) / (high - low) * {BINS_PER_RANGE}))"
    )
    selected_bins = bins.rows
    while bins.figures["unsettled"]:
        candidates = df.join(bins.as_lookup().filter("low < high"), list(keys))
        candidates = candidates.filter(
            F.col(value_col).between(F.col("low"), F.col("high"))
        )
        bins = _find_bin_at_rank(
            candidates, [*keys, "rank_in_band"], value_col, refined_bin, "rank_in_band"
        )
        selected_bins = selected_bins.unionByName(bins.rows)
    return selected_bins.filter("low = high").select(
        *keys, F.col("low").alias(value_col)
    )


def _find_bin_at_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, bin_expr: Column, rank_sql: str
) -> MaterializedResult:
    histogram = df.groupBy(*keys, bin_expr.alias("band")).agg(
        F.count("*").alias("copies"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )
    return save(
        _with_cumulative_ranks(histogram, keys, "band")
        .withColumn("rank_in_band", F.expr(f"{rank_sql} - (last_rank - copies)"))
        .filter("rank_in_band BETWEEN 1 AND copies")
        .drop("band", "last_rank", "n"),
        unsettled=F.expr("count_if(low < high)"),
    )


def _with_cumulative_ranks(
    counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    group_window = Window.partitionBy(*keys).orderBy(order_col)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.sum("copies")
    return counts.withColumns(
        {"last_rank": row_count.over(running_window), "n": row_count.over(full_window)}
    )
