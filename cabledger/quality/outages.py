"""Vendor feed outages: gaps in reporting and estimates of the missing trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.clock import (
    SECONDS_PER_DAY,
    calendar_date,
    epoch_seconds,
    from_epoch_seconds,
)
from cabledger.functions.money import money_sum
from cabledger.operators.grid import densify_series, with_calendar


def reporting_gaps(clean: DataFrame, top: int = 10) -> DataFrame:
    """Return each vendor's ``top`` longest gaps between pickups, in whole seconds.

    Trips can be heavily skewed towards one vendor, so gaps are first computed per vendor and day.
    Each day keeps only its longest gaps, plus its first and last pickup for the gaps between days.
    """
    day_window = Window.partitionBy("vendor_id", "day")
    longest_first = (F.desc("gap_seconds"), "second")
    candidates = (
        _get_distinct_pickup_seconds(clean)
        .withColumn(
            "gap_seconds",
            F.col("second") - F.lag("second").over(day_window.orderBy("second")),
        )
        .withColumn(
            "ends_day", F.lead("second").over(day_window.orderBy("second")).isNull()
        )
        .withColumn("place", F.row_number().over(day_window.orderBy(*longest_first)))
        .filter(f"place <= {top} OR gap_seconds IS NULL OR ends_day")
    )
    vendor_window = Window.partitionBy("vendor_id")
    cross_day_gap = F.col("second") - F.lag("second").over(
        vendor_window.orderBy("second")
    )
    return (
        candidates.withColumn("gap_seconds", F.coalesce("gap_seconds", cross_day_gap))
        .filter("gap_seconds IS NOT NULL")
        .withColumn(
            "gap_rank", F.row_number().over(vendor_window.orderBy(*longest_first))
        )
        .filter(F.col("gap_rank") <= top)
        .select(
            "vendor_id",
            "gap_rank",
            from_epoch_seconds(F.col("second") - F.col("gap_seconds")).alias(
                "gap_start"
            ),
            from_epoch_seconds("second").alias("gap_end"),
            "gap_seconds",
        )
    )


def _get_distinct_pickup_seconds(clean: DataFrame) -> DataFrame:
    """Return each vendor's distinct pickup seconds, partitioned by vendor and ``day``.

    The seconds are packed into one bitmask per minute, which shuffles up to 60x fewer rows, and
    are unpacked only after repartitioning.
    """
    return (
        clean.filter("vendor_id IS NOT NULL")
        .select("vendor_id", epoch_seconds("pickup_datetime").alias("second"))
        .groupBy("vendor_id", F.expr("floor(second / 60)"))
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            F.expr("bit_or(shiftleft(1L, int(pmod(second, 60))))").alias("mask"),
        )
        .withColumn("day", F.floor(F.col("first") / SECONDS_PER_DAY))
        .repartition("vendor_id", "day")
        .withColumn("second", F.explode(F.sequence("first", "last")))
        .filter("bit_get(mask, int(pmod(second, 60))) = 1")
        .select("vendor_id", "day", "second")
    )


def _median(sorted_array_col: str) -> Column:
    middle_exprs = (
        f"get({sorted_array_col}, int((size({sorted_array_col}) - {offset}) DIV 2))"
        for offset in (0, 1)
    )
    return F.expr(f"({' + '.join(middle_exprs)}) / 2")


def outage_losses(
    clean: DataFrame, max_share: float = 0.5, baseline_days: int = 45
) -> DataFrame:
    """Detect each vendor's outage days and estimate the missing trips and revenue.

    A vendor's expected count is the other vendors' trips that day times its median ratio to them,
    so a citywide drop, such as a storm, is not flagged. Because the other vendors gain riders
    during an outage, the estimate is capped at the vendor's median daily count. Both medians use
    the nearest ``baseline_days`` on either side on which the vendor reported trips, so even a long
    outage cannot become its own baseline.

    A day is flagged if its count is below ``max_share`` of the expected count and the shortfall
    exceeds three Poisson standard deviations. Months before a vendor's first trip are excluded.
    """
    daily_totals, calendar = with_calendar(
        clean.filter("vendor_id IS NOT NULL")
        .groupBy("vendor_id", calendar_date("pickup_datetime").alias("pickup_date"))
        .agg(F.count("*").alias("trips"), money_sum("total_amount").alias("revenue")),
        "pickup_date",
    )
    date_window = Window.partitionBy("pickup_date")
    vendor_window = Window.partitionBy("vendor_id")
    baseline_window = vendor_window.orderBy("days_reported").rangeBetween(
        -baseline_days, baseline_days
    )
    has_reported = F.col("trips") > 0

    def collect_baseline(value: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(has_reported, value)).over(baseline_window)
        )

    first_day = F.min(F.when(has_reported, F.col("pickup_date"))).over(vendor_window)
    expected_trips = F.least(
        F.col("other_trips") * _median("ratios"), _median("counts")
    )
    return (
        densify_series(daily_totals, ["vendor_id"], "pickup_date", calendar)
        .withColumn("other_trips", F.sum("trips").over(date_window) - F.col("trips"))
        .withColumn(
            "days_reported",
            F.count_if(has_reported).over(vendor_window.orderBy("pickup_date")),
        )
        .withColumn("has_begun", F.col("pickup_date") >= F.trunc(first_day, "month"))
        .withColumn("ratios", collect_baseline(F.try_divide("trips", "other_trips")))
        .withColumn("counts", collect_baseline(F.col("trips")))
        .withColumn(
            "per_trip",
            F.sum("revenue").over(baseline_window)
            / F.sum("trips").over(baseline_window),
        )
        .filter("has_begun")
        .select(
            "vendor_id",
            "pickup_date",
            "trips",
            expected_trips.alias("expected_trips"),
            F.expr("expected_trips - trips AS missing_trips"),
            F.expr("missing_trips * per_trip AS missing_revenue"),
        )
        .filter(
            f"trips < expected_trips * {max_share} AND missing_trips > 3 * sqrt(expected_trips)"
        )
    )
