"""Predict trip duration from the pickup time and the pickup and drop-off zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import hour_of_day, is_weekend
from cabledger.models.layers import Layer, LayeredModel

# Ordered coarse to fine. The last layer pools a route's two directions, which take similar times.
LAYERS = (
    Layer(("pu_borough", "do_borough", "stays_in_zone"), 1),
    Layer(("is_weekend", "pickup_hour"), 10),
    Layer(("pu_location_id", "do_borough"), 3),
    Layer(("pu_borough", "do_location_id"), 3),
    Layer(("lower_id", "higher_id", "stays_in_zone"), 1),
)
MODEL = LayeredModel(LAYERS)


def _with_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "is_weekend": is_weekend("pickup_datetime"),
            "pickup_hour": hour_of_day("pickup_datetime"),
            "stays_in_zone": F.expr("pu_location_id = do_location_id"),
            "lower_id": F.least("pu_location_id", "do_location_id"),
            "higher_id": F.greatest("pu_location_id", "do_location_id"),
        }
    )


def fit_duration(training: DataFrame) -> DataFrame:
    """Fit effects on log duration, from trips enriched with pickup and drop-off zone names.

    On a log scale, traffic affects all routes proportionally and the mean is close to the median,
    which keeps absolute error low. Durations are clipped to 1-180 minutes to handle meters that
    were stopped immediately or left running.
    """
    log_minutes = F.expr("ln(least(greatest(trip_duration_minutes, 1), 180))")
    return MODEL.fit(_with_features(training), log_minutes)


def predict_duration(effects: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each trip's actual and predicted duration in minutes."""
    return MODEL.predict(effects, _with_features(trips)).selectExpr(
        "pickup_datetime",
        "pu_location_id",
        "do_location_id",
        "trip_duration_minutes AS actual_minutes",
        "exp(prediction) AS predicted_minutes",
    )
