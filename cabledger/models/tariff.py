"""Estimate each month's meter tariff from the fares charged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.functions.labels import STANDARD_RATE

# Relative tolerance below which a difference is treated as floating-point rounding error.
NOISE_TOLERANCE = 1e-13


def fit_tariff(
    trips: DataFrame, max_miles: float = 100, max_minutes: float = 180
) -> DataFrame:
    """Fit ``fare = base_fare + per_mile * miles + per_minute * minutes`` per month by least squares.

    Uses standard-rate trips and excludes those above the limits as meter faults. All months are
    solved in one pass from their covariances. The estimates are null when miles and minutes are
    collinear, since there is then no unique solution.
    """
    metered = trips.filter(
        f"ratecode_id = {STANDARD_RATE} AND trip_distance <= {max_miles}"
        f" AND trip_duration_minutes <= {max_minutes}"
    ).select("trip_month", "trip_distance", "trip_duration_minutes", "fare_amount")
    moments = (
        metered.toDF("trip_month", "miles", "minutes", "fare")
        .groupBy("trip_month")
        .agg(
            F.count("*").alias("trips"),
            *(
                F.avg(name).alias(f"mean_{name}")
                for name in ("miles", "minutes", "fare")
            ),
            *(
                F.var_pop(name).alias(f"var_{name}")
                for name in ("miles", "minutes", "fare")
            ),
            F.covar_pop("miles", "minutes").alias("miles_minutes"),
            F.covar_pop("miles", "fare").alias("miles_fare"),
            F.covar_pop("minutes", "fare").alias("minutes_fare"),
        )
    )
    ols_formulas = {
        "determinant": "var_miles * var_minutes - miles_minutes * miles_minutes",
        # Centering loses precision when the variance is small relative to the mean.
        "scale": "sqrt(var_miles * var_minutes * (var_miles + mean_miles * mean_miles)"
        " * (var_minutes + mean_minutes * mean_minutes))",
        "divisor": f"IF(trips > 2 AND determinant > {NOISE_TOLERANCE} * scale, determinant, NULL)",
        "per_mile": "(miles_fare * var_minutes - minutes_fare * miles_minutes) / divisor",
        "per_minute": "(minutes_fare * var_miles - miles_fare * miles_minutes) / divisor",
        "base_fare": "mean_fare - per_mile * mean_miles - per_minute * mean_minutes",
        "unexplained": "var_fare - per_mile * miles_fare - per_minute * minutes_fare",
        "rmse": f"IF(unexplained <= {NOISE_TOLERANCE} * var_fare, 0, sqrt(unexplained))",
    }
    for name, formula in ols_formulas.items():
        moments = moments.withColumn(name, F.expr(formula))
    return moments.select(
        "trip_month", "trips", "base_fare", "per_mile", "per_minute", "rmse"
    )
