"""Validation rules that determine which raw rows are loaded and which of those reach the marts.

Rows that pass the cleaning rules are *clean* and go into the trips table. Clean rows that also
pass the staging rules are *plausible* and go into the marts. Each rule is a SQL predicate that
valid rows satisfy, keyed by its rejection reason. A predicate that evaluates to null counts as a
failure.
"""

import math
from collections.abc import Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import (
    SECONDS_PER_DAY,
    first_of_month_sql,
    within_month_sql,
)
from cabledger.functions.measures import cost_per_mile, trip_duration_minutes
from cabledger.months import Month
from cabledger.schema import REQUIRED_COLUMNS, REQUIRED_MEASURES

Conditions = Mapping[str, str]

IN_FILE_MONTH = (
    f"{first_of_month_sql('pickup_datetime')} = try_cast(file_month AS DATE)"
)


@dataclass(frozen=True)
class Rules:
    """Upper limits in miles, minutes and dollars. Only the distance limit is inclusive."""

    max_distance: float = 500
    max_minutes: float = 480
    max_cost_per_mile: float = 100

    def __post_init__(self) -> None:
        if not all(0 < limit < math.inf for limit in astuple(self)):
            raise ValueError(f"every limit must be a positive number: {self}")
        # The fleet reports assume that a plausible trip crosses midnight at most once.
        if self.max_minutes * 60 > SECONDS_PER_DAY:
            raise ValueError("a plausible trip cannot last longer than a day")

    def values(self) -> Conditions:
        """Return the cleaning rules that do not depend on a row's source file."""
        not_null_checks = [f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS]
        # Spark orders NaN above every number, so it would pass the lower-bound checks.
        not_nan_checks = [f"NOT isnan({name})" for name in REQUIRED_MEASURES]
        return {
            "incomplete": " AND ".join(not_null_checks + not_nan_checks),
            "negative_amount": "fare_amount >= 0 AND total_amount >= 0",
            "distance": f"trip_distance >= 0 AND trip_distance <= {self.max_distance}",
            "passengers": "passenger_count > 0",
        }

    def cleaning(self, month: Month | None = None) -> Conditions:
        """Return the cleaning rules for ``month``, defaulting to each row's ``file_month``."""
        in_month_sql = (
            within_month_sql("pickup_datetime", month) if month else IN_FILE_MONTH
        )
        return {**self.values(), "wrong_month": in_month_sql}

    def staging(self) -> Conditions:
        """Return the staging rules. Zero-distance trips fail because their cost per mile is null."""
        return {
            "duration": f"trip_duration_minutes > 0 AND trip_duration_minutes < {self.max_minutes}",
            "cost_per_mile": f"cost_per_mile < {self.max_cost_per_mile}",
        }

    def in_order(self) -> Conditions:
        """Return all cleaning rules followed by all staging rules."""
        return {**self.cleaning(), **self.staging()}


DEFAULT_RULES = Rules()


def all_conditions_met_sql(conditions: Conditions) -> str:
    """Return the SQL equivalent of :func:`all_conditions_met`."""
    return " AND ".join(f"({condition})" for condition in conditions.values())


def all_conditions_met(conditions: Conditions) -> Column:
    """Return whether a row meets every condition. Failing rows may yield null instead of false."""
    return F.expr(all_conditions_met_sql(conditions))


def first_failure_reason(conditions: Conditions) -> Column:
    """Return the rejection reason for the first condition a row fails, or null if all pass."""
    when_clauses = (
        f"WHEN ({sql}) IS NOT TRUE THEN '{reason}'"
        for reason, sql in conditions.items()
    )
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def with_trip_metrics(df: DataFrame) -> DataFrame:
    """Add each trip's duration and cost per mile."""
    return df.withColumns(
        {
            "trip_duration_minutes": trip_duration_minutes(),
            "cost_per_mile": cost_per_mile(),
        }
    )


def clean_trips(
    raw_trips: DataFrame, month: Month | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Apply the cleaning rules and add duration and cost per mile. Rows are not deduplicated."""
    return with_trip_metrics(
        raw_trips.filter(all_conditions_met(rules.cleaning(month)))
    )


def get_plausible_trips(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the clean trips that also pass the staging rules."""
    return trips.filter(all_conditions_met(rules.staging()))


def get_rejected_trips(raw_trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the raw rows excluded from the marts, each with the first rule it fails."""
    flagged_df = with_trip_metrics(raw_trips).withColumn(
        "reason", first_failure_reason(rules.in_order())
    )
    return flagged_df.filter("reason IS NOT NULL")


def get_out_of_month_trips(
    raw_trips: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return otherwise clean rows whose pickup month differs from their source file's month."""
    return raw_trips.filter(
        f"{all_conditions_met_sql(rules.values())} AND NOT ({IN_FILE_MONTH})"
    )
