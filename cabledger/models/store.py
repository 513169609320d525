"""Train models on selected months, persist them in the warehouse and apply them to other months.

Each fitted model is a single DataFrame, so it is stored as plain Parquet.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from cabledger.models import boroughs, destinations, duration, oddities, tips
from cabledger.sources.files import Location, parquet_writer
from cabledger.sources.selection import Selection


class ModelSpec(NamedTuple):
    """A model's fit and apply functions, and the names of the selection inputs it is fitted on."""

    fit: Callable[..., DataFrame]
    apply: Callable[[DataFrame, DataFrame], DataFrame]
    inputs: tuple[str, ...] = ("named_trips",)


MODELS = {
    "duration": ModelSpec(duration.fit_duration, duration.predict_duration),
    "generous_tip": ModelSpec(tips.fit_generosity, tips.predict_generosity),
    "dropoff_zones": ModelSpec(
        destinations.fit_destinations,
        destinations.predict_destinations,
        ("trips", "zones"),
    ),
    "dropoff_borough": ModelSpec(boroughs.fit_boroughs, boroughs.infer_boroughs),
    "anomalies": ModelSpec(oddities.fit_norms, oddities.score_trips),
}


def train_model(name: str, selection: Selection) -> None:
    """Fit one of the ``MODELS`` on the selected months and save it, overwriting any earlier fit."""
    model = MODELS[name].fit(*selection.parts(MODELS[name].inputs))
    parquet_writer(model).mode("overwrite").save(str(_folder(name, selection)))


def predict(name: str, selection: Selection) -> DataFrame:
    """Apply a model saved by :func:`train_model` to the selected months."""
    model_dir = _folder(name, selection)
    if not model_dir.holds("*.parquet"):
        raise FileNotFoundError(
            f"the model {name} has not been trained in this warehouse"
        )
    return MODELS[name].apply(
        model_dir.spark.read.parquet(str(model_dir)), selection.named_trips
    )


def _folder(name: str, selection: Selection) -> Location:
    return selection.warehouse.root / "models" / name
