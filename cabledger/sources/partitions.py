"""Helpers for the ``year`` and ``month`` partition columns of tables and cleaned output."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import calendar_date, parse_year_month
from cabledger.months import Month
from cabledger.schema import Schema

PARTITION_SCHEMA: Schema = {"year": "int", "month": "int"}

# Encodes year and month as one integer, e.g. 202406. The null partition maps to 0.
PARTITION_KEY = "coalesce(year * 100 + month, 0)"

PARTITION_START = "CAST(make_date(year, month, 1) AS TIMESTAMP_NTZ)"

# Spark's default partition for rows with null partition values.
NULL_PARTITION_PATH = "year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__"

Months = Collection[Month | None]
"""Monthly partitions of a table. A None element represents the null partition."""


def with_partition_columns(df: DataFrame, month_column: str) -> DataFrame:
    """Add ``year`` and ``month`` columns derived from a timestamp or a ``YYYY-MM`` string."""
    is_string = (month_column, "string") in df.dtypes
    date_col = (
        parse_year_month(month_column) if is_string else calendar_date(month_column)
    )
    return df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})


def count_rows_by_month(df: DataFrame, month_column: str) -> dict[Month | None, int]:
    """Return the row count for each month present in ``df``."""
    counts_df = (
        with_partition_columns(df, month_column).groupBy(F.expr(PARTITION_KEY)).count()
    )
    return {partition_key_to_month(key): count for key, count in counts_df.collect()}


def matching_days_filter(df: DataFrame, time_column: str) -> Column:
    """Build a predicate matching stored rows whose ``time_column`` date also occurs in ``df``."""
    date_col = calendar_date(time_column)
    dates = [row[0] for row in df.select(date_col).dropna().distinct().collect()]
    return partition_filter({Month.of(date) for date in dates}) & date_col.isin(dates)


def partition_start() -> Column:
    """Return the start timestamp of each row's partition month."""
    return F.expr(PARTITION_START)


def partition_filter(months: Months) -> Column:
    """Build a predicate that lets Spark prune partitions outside ``months``."""
    return F.expr(PARTITION_KEY).isin(
        [_month_to_partition_key(month) for month in months]
    )


def trip_month_filter(months: Months) -> Column:
    """Like :func:`partition_filter`, for views that expose the partition as ``trip_month``."""
    key = F.expr("coalesce(year(trip_month) * 100 + month(trip_month), 0)")
    return key.isin([_month_to_partition_key(month) for month in months])


def lookup_by_partition(values_by_month: Mapping[Month | None, int]) -> Column:
    """Look up each row's partition month in ``values_by_month``."""
    map_entries = ", ".join(
        f"{_month_to_partition_key(month)}, {value}"
        for month, value in values_by_month.items()
    )
    return F.expr(f"CAST(map({map_entries}) AS MAP<INT, BIGINT>)[{PARTITION_KEY}]")


def partition_key_to_month(key: int) -> Month | None:
    """Convert a ``PARTITION_KEY`` value to a month, or None for the null partition."""
    return Month(*divmod(key, 100)) if key else None


def _month_to_partition_key(month: Month | None) -> int:
    return month.year * 100 + month.month if month else 0


def partition_path_to_month(partition_path: str) -> Month | None:
    """The month that a path such as ``year=2024/month=6`` stands for."""
    if partition_path == NULL_PARTITION_PATH:
        return None
    return Month(*(int(segment.split("=")[1]) for segment in partition_path.split("/")))


def month_to_partition_path(month: Month | None) -> str:
    """Return a month's partition path, relative to the table root."""
    return month.folder if month else NULL_PARTITION_PATH
