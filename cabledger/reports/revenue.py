"""Revenue breakdowns and trends over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.clock import calendar_date
from cabledger.functions.measures import has_route
from cabledger.functions.money import (
    money_sum,
    money_sum_or_zero,
    to_cents,
    nan_to_null,
)
from cabledger.operators.grid import densify_series, with_calendar
from cabledger.operators.labelling import aggregate_trips
from cabledger.operators.running import with_running_totals
from cabledger.schema import CHARGE_COLUMNS, ROUTE_KEYS, SUMMARY_KEYS

ROLLING_DAYS = (7, 28)
REVENUE_BLOCKS_PER_DOUBLING = 16


def _revenue_aggregates() -> dict[str, Column]:
    return {"trips": F.count("*"), "revenue": money_sum("total_amount")}


def summary_subtotals(trips: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Roll up the monthly summary, with a subtotal for each prefix of its grouping keys.

    ``depth`` is the number of keys in use, which distinguishes a subtotal from a null borough. The
    rollup expands each input row into five, so trips are pre-aggregated to the finest grain first.
    """
    aggregated = aggregate_trips(
        trips,
        zones,
        SUMMARY_KEYS,
        **_revenue_aggregates(),
        fares=money_sum("fare_amount"),
    )
    return (
        aggregated.rollup(*SUMMARY_KEYS)
        .agg(
            (len(SUMMARY_KEYS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("trips").alias("trip_count"),
            money_sum("revenue").alias("total_revenue"),
            (money_sum("fares") / F.sum("trips")).alias("avg_fare"),
        )
        .select("depth", *SUMMARY_KEYS, "trip_count", "total_revenue", "avg_fare")
    )


def borough_monthly_growth(
    trips: DataFrame, zones: DataFrame | None = None
) -> DataFrame:
    """Compute month-over-month growth per borough. A month without trips counts as zero."""
    monthly = aggregate_trips(
        trips, zones, ["pu_borough", "trip_month"], **_revenue_aggregates()
    )
    monthly = monthly.withColumn("month", calendar_date("trip_month")).drop(
        "trip_month"
    )
    monthly, calendar = with_calendar(monthly, "month", every="MONTH")
    borough_window = Window.partitionBy("pu_borough").orderBy("month")
    ytd_window = Window.partitionBy("pu_borough", F.year("month")).orderBy("month")
    return densify_series(monthly, ["pu_borough"], "month", calendar).select(
        "pu_borough",
        F.col("month").cast("timestamp_ntz").alias("trip_month"),
        "trips",
        "revenue",
        F.try_divide("trips", F.lag("trips").over(borough_window)).alias("trips_ratio"),
        F.try_divide("revenue", F.lag("revenue").over(borough_window)).alias(
            "revenue_ratio"
        ),
        F.sum("revenue").over(ytd_window).alias("revenue_to_date"),
    )


def revenue_change_causes(
    trips: DataFrame, zones: DataFrame | None = None
) -> DataFrame:
    """Decompose each borough's month-over-month revenue change into volume, price and mix effects.

    ``volume_effect`` is the change in trip count times the previous mean total. ``price_effect`` is
    the change in each route's mean total times its current trip count. ``mix_effect`` is the
    residual: riders shifting between cheaper and more expensive routes. A borough is only included
    where it has trips in both months.
    """
    routes = aggregate_trips(
        trips, zones, ["trip_month", "pu_borough", *ROUTE_KEYS], **_revenue_aggregates()
    )
    # Emit each route-month twice: as current values, and as the next month's previous values.
    stack_expr = """stack(2,
        trip_month, trips, revenue, NULL, NULL,
        trip_month + INTERVAL 1 MONTH, NULL, NULL, trips, revenue
    ) AS (trip_month, trips, revenue, previous_trips, previous_revenue)"""
    totals = [
        *(F.sum(name).alias(name) for name in ("trips", "previous_trips")),
        *(money_sum(name).alias(name) for name in ("revenue", "previous_revenue")),
    ]
    revenue_at_previous_price = "trips * previous_revenue / previous_trips"
    return (
        routes.selectExpr("pu_borough", *ROUTE_KEYS, stack_expr)
        .groupBy("trip_month", "pu_borough", *ROUTE_KEYS)
        .agg(*totals)
        .groupBy("trip_month", "pu_borough")
        .agg(
            *totals,
            F.expr(
                f"coalesce(sum(revenue - {revenue_at_previous_price}), 0) AS price_effect"
            ),
        )
        .filter("trips IS NOT NULL AND previous_trips IS NOT NULL")
        .selectExpr(
            "trip_month",
            "pu_borough",
            "previous_revenue",
            "revenue",
            f"{revenue_at_previous_price} - previous_revenue AS volume_effect",
            "price_effect",
            f"revenue - {revenue_at_previous_price} - price_effect AS mix_effect",
        )
    )


def zone_rolling_revenue(trips: DataFrame) -> DataFrame:
    """Compute daily trips and revenue per pickup location, with rolling calendar-day totals."""
    pickup_date = calendar_date("pickup_datetime").alias("pickup_date")
    daily = trips.groupBy("pu_location_id", pickup_date).agg(
        F.count("*").alias("trips"), money_sum("total_amount").alias("revenue")
    )
    zone_window = Window.partitionBy("pu_location_id").orderBy("day_number")
    rolling_totals = {
        f"{metric}_{days}d": F.sum(metric).over(zone_window.rangeBetween(1 - days, 0))
        for days in ROLLING_DAYS
        for metric in ("trips", "revenue")
    }
    numbered = daily.withColumn("day_number", F.unix_date("pickup_date"))
    return numbered.withColumns(rolling_totals).drop("day_number")


def route_revenue_concentration(trips: DataFrame) -> DataFrame:
    """Rank routes by revenue. A route is core if those ranked above it total under 80% of revenue."""
    routes = (
        trips.filter(has_route())
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.count("*").alias("trips"),
            F.zeroifnull(F.sum(to_cents("total_amount"))).alias("revenue_cents"),
        )
    )
    return with_running_totals(
        routes,
        block=F.expr(
            f"-floor(log2(revenue_cents + 1) * {REVENUE_BLOCKS_PER_DOUBLING})"
        ),
        order=[F.desc("revenue_cents"), *ROUTE_KEYS],
        amounts={"routes": F.lit(1), "cents": F.col("revenue_cents")},
    ).selectExpr(
        *ROUTE_KEYS,
        "trips",
        "revenue_cents",
        "running_routes AS revenue_rank",
        "try_divide(running_cents, total_cents) AS cumulative_share",
        "(running_cents - revenue_cents) * 5 < total_cents * 4 AS is_core",
    )


def revenue_by_charge(trips: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Compute each charge's share of monthly borough revenue. Charges may not sum to the total."""
    aggregates = _revenue_aggregates()
    for charge in CHARGE_COLUMNS:
        amount = nan_to_null(charge)
        aggregates[f"{charge}_sum"] = money_sum_or_zero(amount)
        aggregates[f"{charge}_charged"] = F.count_if(amount > 0)
        aggregates[f"{charge}_known"] = F.count(amount)
    stack_args = ", ".join(
        f"'{charge}', {charge}_sum, {charge}_charged, trips - {charge}_known"
        for charge in CHARGE_COLUMNS
    )
    keys = ["trip_month", "pu_borough"]
    return (
        aggregate_trips(trips, zones, keys, **aggregates)
        .selectExpr(
            *keys,
            f"stack({len(CHARGE_COLUMNS)}, {stack_args}) AS (charge, amount, charged_trips, missing_trips)",
            "revenue",
        )
        .withColumn("revenue_share", F.try_divide("amount", "revenue"))
        .drop("revenue")
    )


def rate_code_report(trips: DataFrame) -> DataFrame:
    """Aggregate trips by month and rate code. Fare per mile is a ratio of sums, not a mean of ratios."""
    monthly_trip_count = F.sum(F.count("*")).over(Window.partitionBy("trip_month"))
    return trips.groupBy("trip_month", "ratecode_desc").agg(
        F.count("*").alias("trips"),
        (F.count("*") / monthly_trip_count).alias("trip_share"),
        money_sum("total_amount").alias("revenue"),
        F.try_divide(money_sum("fare_amount"), F.sum("trip_distance")).alias(
            "fare_per_mile"
        ),
        F.avg("trip_duration_minutes").alias("avg_minutes"),
        F.count_if(F.col("store_and_fwd_flag") == "Y").alias("forwarded_trips"),
    )
