"""Date and time arithmetic on ``timestamp_ntz`` columns.

Meters record local time without a time zone. ``date_trunc`` and ``timestampdiff`` convert such
values through the session time zone, which shifts timestamps that fall in a daylight saving gap.
These expressions avoid that conversion by deriving dates and hours from epoch seconds, which is
also much cheaper during a scan than Spark's calendar conversions.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabledger.months import Month

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
HOURS_PER_WEEK = 168
FIRST_WEEKEND_HOUR = 120

# The Unix epoch (1970-01-01) was a Thursday.
EPOCH_HOUR_OF_WEEK = 72


def timestamp_ntz_sql(timestamp: datetime) -> str:
    """Format a datetime as a ``TIMESTAMP_NTZ`` SQL literal."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal column; ``lit`` would apply the session time zone."""
    return F.expr(timestamp_ntz_sql(timestamp))


EPOCH_SQL = timestamp_ntz_sql(datetime(1970, 1, 1))


def _epoch_seconds_sql(column: str) -> str:
    # unix_timestamp truncates towards zero, which rounds pre-epoch timestamps up.
    is_rounded_up = (
        f"{column} < {EPOCH_SQL} AND extract(SECOND FROM {column}) > second({column})"
    )
    return f"(unix_timestamp({column}) - IF({is_rounded_up}, 1, 0))"


def _time_slot_sql(column: str, bucket_seconds: int) -> str:
    return f"floor({_epoch_seconds_sql(column)} / {bucket_seconds})"


def _date_sql(column: str) -> str:
    return (
        f"date_from_unix_date(CAST({_time_slot_sql(column, SECONDS_PER_DAY)} AS INT))"
    )


def epoch_seconds(column: str) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch, rounding down."""
    return F.expr(_epoch_seconds_sql(column))


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``; the inverse of :func:`epoch_seconds`."""
    return F.timestamp_add("SECOND", seconds, F.expr(EPOCH_SQL))


def time_slot(column: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return F.expr(_time_slot_sql(column, bucket_seconds))


def calendar_date(column: str) -> Column:
    """Return the date of a timestamp."""
    return F.expr(_date_sql(column))


def hour_of_day(column: str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.expr(f"CAST(pmod({_time_slot_sql(column, SECONDS_PER_HOUR)}, 24) AS INT)")


def hour_of_week(column: str) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    hours_sql = f"{_time_slot_sql(column, SECONDS_PER_HOUR)} + {EPOCH_HOUR_OF_WEEK}"
    return F.expr(f"CAST(pmod({hours_sql}, {HOURS_PER_WEEK}) AS INT)")


def is_weekend(column: str) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday."""
    return hour_of_week(column) >= FIRST_WEEKEND_HOUR


def first_of_month_sql(column: str) -> str:
    """Return the SQL expression for :func:`first_of_month`."""
    return f"trunc({_date_sql(column)}, 'MONTH')"


def first_of_month(column: str) -> Column:
    """Return the first day of a timestamp's month. Cheaper to group by than :func:`month_start`."""
    return F.expr(first_of_month_sql(column))


def month_start_sql(column: str) -> str:
    """Return the SQL expression for :func:`month_start`."""
    return f"CAST({first_of_month_sql(column)} AS TIMESTAMP_NTZ)"


def month_start(column: str) -> Column:
    """Truncate a timestamp to the start of its month."""
    return F.expr(month_start_sql(column))


def parse_year_month(column: str) -> Column:
    """Parse a ``YYYY-MM`` string as the first day of that month."""
    return F.expr(f"CAST({column} AS DATE)")


def month_index(date_column: Column) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date_column) * 12 + F.month(date_column) - 1


def format_month_index(column: str) -> Column:
    """Format a :func:`month_index` as ``YYYY-MM``."""
    year_month_sql = f"format_string('%04d-%02d', {column} DIV 12, {column} % 12 + 1)"
    return F.expr(f"CASE WHEN {column} IS NOT NULL THEN {year_month_sql} END")


def within_month_sql(column: str, month: Month) -> str:
    """Build a plain range predicate for a month, so Parquet statistics can prune other row groups."""
    return f"{column} >= {timestamp_ntz_sql(month.start)} AND {column} < {timestamp_ntz_sql(month.end)}"
