"""Predict the probability of a generous tip on trips paid by card."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import hour_of_day
from cabledger.functions.measures import has_recorded_tip
from cabledger.models.layers import LOGIT_LINK, Layer, LayeredModel
from cabledger.schema import ROUTE_KEYS

GENEROUS_TIP_RATIO = 0.2

LAYERS = (
    Layer(("pu_borough",), 10),
    Layer(("pickup_hour",), 20),
    Layer(("vendor_id", "is_group"), 20),
    Layer(("fare_band",), 20),
    Layer(("pu_location_id",), 40),
)
MODEL = LayeredModel(LAYERS, LOGIT_LINK)


def _build_examples(trips: DataFrame) -> DataFrame:
    return trips.filter(has_recorded_tip()).withColumns(
        {
            "pickup_hour": hour_of_day("pickup_datetime"),
            "is_group": F.expr("passenger_count > 2"),
            "fare_band": F.expr("floor(2 * log2(fare_amount))"),
            "generous": F.expr("tip_amount / fare_amount") >= GENEROUS_TIP_RATIO,
        }
    )


def fit_generosity(training: DataFrame) -> DataFrame:
    """Fit the effects on trips with pickup zone names. Tip and total are not used as features."""
    return MODEL.fit(_build_examples(training), F.col("generous").cast("double"))


def predict_generosity(effects: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each card trip with its ``generous`` label and the predicted ``probability``."""
    return MODEL.predict(effects, _build_examples(trips)).selectExpr(
        "pickup_datetime",
        *ROUTE_KEYS,
        "fare_amount",
        "generous",
        "prediction AS probability"
    )
