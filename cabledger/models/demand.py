"""Forecast hourly pickups per zone from weekly seasonality."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.clock import (
    FIRST_WEEKEND_HOUR,
    HOURS_PER_WEEK,
    SECONDS_PER_HOUR,
    from_epoch_seconds,
    hour_of_week,
    time_slot,
    timestamp_ntz_lit,
)
from cabledger.months import Month
from cabledger.operators.grid import densify_series
from cabledger.operators.saved import save
from cabledger.sources.partitions import count_rows_by_month

# Per-zone adjustments to the citywide profile: first by hour of day and weekday/weekend, then by
# hour of week. The number is the prior strength: the expected trips at which a group gets 50% weight.
REFINEMENTS = (
    (("hour_of_week % 24", f"hour_of_week >= {FIRST_WEEKEND_HOUR}"), 3),
    (("hour_of_week",), 100),
)


def estimate_weekly_rates(history: DataFrame) -> DataFrame:
    """Estimate the pickup rate per zone and hour of week from hourly ``trips`` counts.

    Each zone's total is distributed by the citywide profile, then adjusted towards the zone's own
    pattern, with shrinkage for low counts. Months with no trips are treated as missing data rather
    than zero demand.
    """
    slots = history.groupBy(
        "location_id", hour_of_week("hour_start").alias("hour_of_week")
    )
    weekly = densify_series(
        slots.agg(F.sum("trips").alias("trips")),
        ["location_id"],
        "hour_of_week",
        F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)),
    )
    zone_window = Window.partitionBy("location_id")
    weekly = weekly.withColumn(
        "city", F.sum("trips").over(Window.partitionBy("hour_of_week")) + 1
    )
    weekly = weekly.withColumn(
        "expected",
        F.sum("trips").over(zone_window)
        * (F.col("city") / F.sum("city").over(zone_window)),
    )
    for keys, prior_trips in REFINEMENTS:
        window = Window.partitionBy("location_id", *map(F.expr, keys))
        observed, expected = (
            F.sum(name).over(window) + prior_trips for name in ("trips", "expected")
        )
        weekly = weekly.withColumn("expected", F.col("expected") * observed / expected)
    day_counts = _days_per_weekday(count_rows_by_month(history, "hour_start"))
    rate = F.try_divide("expected", F.lit(day_counts)[F.expr("hour_of_week DIV 24")])
    return weekly.select("location_id", "hour_of_week", rate.alias("rate"))


def _days_per_weekday(months: Iterable[Month]) -> list[int]:
    day_counts = Counter(day.weekday() for month in months for day in month.days)
    return [day_counts[weekday] for weekday in range(7)]


def forecast_month(trips: DataFrame, zones: DataFrame, month: Month) -> DataFrame:
    """Return actual and forecast pickups for every zone in the lookup and every hour of ``month``.

    The forecast uses only pickups from before the month.
    """
    hourly = save(
        trips.filter(F.col("pickup_datetime") < timestamp_ntz_lit(month.end))
        .groupBy(
            "pu_location_id",
            time_slot("pickup_datetime", SECONDS_PER_HOUR).alias("hour"),
        )
        .count()
        .select(
            "pu_location_id",
            from_epoch_seconds(F.col("hour") * SECONDS_PER_HOUR),
            "count",
        )
        .toDF("location_id", "hour_start", "trips")
    ).rows
    is_history = F.col("hour_start") < timestamp_ntz_lit(month.start)
    hour_offsets = F.sequence(F.lit(0), F.lit(24 * len(month.days) - 1))
    return (
        zones.select("location_id", F.explode(hour_offsets).alias("hour"))
        .withColumn(
            "hour_start",
            F.timestamp_add("HOUR", "hour", timestamp_ntz_lit(month.start)),
        )
        .withColumn("hour_of_week", hour_of_week("hour_start"))
        .join(
            estimate_weekly_rates(hourly.filter(is_history)),
            ["location_id", "hour_of_week"],
            "left",
        )
        .join(hourly.filter(~is_history), ["location_id", "hour_start"], "left")
        .selectExpr(
            "location_id",
            "hour_start",
            "coalesce(trips, 0) AS actual_trips",
            "coalesce(rate, 0) AS forecast_trips",
        )
    )
