"""Fill time series gaps by adding rows for days, months or hours with no trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.operators.saved import save


def with_calendar(
    totals: DataFrame, start_col: str, end_col: str | None = None, every: str = "DAY"
) -> tuple[DataFrame, Column]:
    """Materialize ``totals`` and build a date spine from min ``start_col`` to max ``end_col``."""
    materialized = save(
        totals,
        first=F.unix_date(F.min(start_col)),
        last=F.unix_date(F.max(end_col or start_col)),
    )
    date_bounds = (
        F.date_from_unix_date(F.lit(materialized.figures[bound]))
        for bound in ("first", "last")
    )
    return materialized.rows, F.sequence(*date_bounds, F.expr(f"INTERVAL 1 {every}"))


def densify_series(
    totals: DataFrame, keys: Sequence[str], period_col: str, periods: Column
) -> DataFrame:
    """Return one row for each group of ``keys`` and each value in the ``periods`` array.

    ``totals`` is scanned twice. Its other columns must be numeric: they are summed per group and
    period, and filled with 0 for missing periods.
    """
    metric_cols = [name for name in totals.columns if name not in (*keys, period_col)]
    grid = totals.select(*keys).distinct().withColumn(period_col, F.explode(periods))
    return (
        totals.unionByName(grid, allowMissingColumns=True)
        .groupBy(*keys, period_col)
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metric_cols))
    )
