"""Detect distribution drift, fare outliers and demand anomalies in rows that pass validation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.clock import calendar_date, month_index
from cabledger.functions.measures import has_route
from cabledger.functions.money import to_cents
from cabledger.operators.grid import densify_series, with_calendar
from cabledger.operators.labelling import aggregate_trips
from cabledger.operators.order_statistics import values_at_ranks
from cabledger.operators.saved import save
from cabledger.schema import ROUTE_KEYS

# Measures monitored for drift, mapped to (source column, bin width).
DRIFT_MEASURES = {
    "fare": ("fare_amount", 5),
    "distance": ("trip_distance", 1),
    "minutes": ("trip_duration_minutes", 5),
}
DRIFT_BINS = 21
EMPTY_BIN_PSEUDOCOUNT = 0.5


def distribution_drift(trips: DataFrame) -> DataFrame:
    """Compute each measure's population stability index (PSI) against the prior calendar month.

    A pseudocount of 0.5 is added to every bin to keep the index finite when a bin is empty.
    """
    bin_exprs = ", ".join(
        f"'{measure}', least(floor({column} / {width}), {DRIFT_BINS - 1})"
        for measure, (column, width) in DRIFT_MEASURES.items()
    )
    histograms = (
        trips.selectExpr(
            "trip_month", f"stack({len(DRIFT_MEASURES)}, {bin_exprs}) AS (measure, bin)"
        )
        .groupBy("trip_month", "measure", "bin")
        .count()
        .groupBy("trip_month", "measure")
        .agg(
            F.sum("count").alias("trips"),
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("bins"),
        )
        .withColumn("month_number", month_index(calendar_date("trip_month")))
    )
    prior_month_window = (
        Window.partitionBy("measure").orderBy("month_number").rangeBetween(-1, -1)
    )

    def compute_share(prefix: str, bin_index: Column) -> Column:
        bin_count = (
            F.zeroifnull(F.try_element_at(f"{prefix}bins", bin_index))
            + EMPTY_BIN_PSEUDOCOUNT
        )
        return bin_count / (
            F.col(f"{prefix}trips") + EMPTY_BIN_PSEUDOCOUNT * DRIFT_BINS
        )

    def add_psi_term(acc: Column, bin_index: Column) -> Column:
        current = compute_share("", bin_index)
        previous = compute_share("previous_", bin_index)
        return acc + (current - previous) * F.log(current / previous)

    psi = F.aggregate(
        F.expr(f"sequence(0L, {DRIFT_BINS - 1})"), F.lit(0.0), add_psi_term
    )
    return (
        histograms.withColumns(
            {
                f"previous_{name}": F.first(name).over(prior_month_window)
                for name in ("trips", "bins")
            }
        )
        .filter("previous_trips IS NOT NULL")
        .select(
            "trip_month",
            "measure",
            "trips",
            "previous_trips",
            psi.alias("stability_index"),
        )
    )


def fare_outliers(
    trips: DataFrame, min_route_trips: int = 10, fence: int = 3
) -> DataFrame:
    """Return trips whose fare is a high outlier for their route.

    An outlier is more than ``fence`` interquartile ranges above the route's upper quartile.
    """
    fares = trips.filter(has_route()).select(
        *ROUTE_KEYS,
        "pickup_datetime",
        "vendor_id",
        "trip_distance",
        to_cents("fare_amount").alias("fare_cents"),
    )
    ranks = {"q1_cents": "(n + 3) DIV 4", "q3_cents": "(3 * n + 3) DIV 4"}
    quartiles = save(
        values_at_ranks(fares, ROUTE_KEYS, "fare_cents", ranks)
        .filter(F.col("n") >= min_route_trips)
        .select(*ROUTE_KEYS, *ranks, F.col("n").alias("route_trips"))
    )
    return fares.join(quartiles.as_lookup(), list(ROUTE_KEYS)).filter(
        f"fare_cents > q3_cents + {fence} * (q3_cents - q1_cents)"
    )


def demand_anomalies(trips: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Return days when a borough's pickups deviate from that weekday's prior four-week median.

    The deviation must exceed both half the baseline and three Poisson standard deviations, to
    avoid frequent false positives in both large and very small boroughs.
    """
    dated_trips = trips.withColumn("pickup_date", calendar_date("pickup_datetime"))
    daily_counts = aggregate_trips(
        dated_trips, zones, ["pu_borough", "pickup_date"], trips=F.count("*")
    )
    daily_counts, calendar = with_calendar(daily_counts, "pickup_date")
    borough_window = Window.partitionBy("pu_borough").orderBy("pickup_date")
    lags = [
        F.lag("trips", days_back).over(borough_window) for days_back in (7, 14, 21, 28)
    ]
    return (
        densify_series(daily_counts, ["pu_borough"], "pickup_date", calendar)
        .withColumn("baseline", (sum(lags) - F.least(*lags) - F.greatest(*lags)) / 2)
        .filter(
            "abs(trips - baseline) > greatest(baseline / 2, 3 * sqrt(baseline + 1))"
        )
        .withColumn("direction", F.expr("IF(trips > baseline, 'spike', 'drop')"))
    )
