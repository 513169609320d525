"""An additive model over categorical features, fitted stagewise with shrinkage."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.functions.keys import group_key
from cabledger.operators.joins import broadcast_if_small
from cabledger.operators.saved import save


class Layer(NamedTuple):
    """Grouping columns and prior strength: the row count at which an effect is shrunk by half."""

    columns: tuple[str, ...]
    prior_rows: float


class LinkFunction(NamedTuple):
    """SQL expressions for a link function over aggregated totals, its inverse and the row weight."""

    score: str
    prediction: str
    row_weight: str


IDENTITY_LINK = LinkFunction("sum(total) / sum(rows)", "score", "1")

# Log odds divided by four, so that a row with probability 0.5 has weight 1.
LOGIT_LINK = LinkFunction(
    "ln((sum(total) + 0.5) / (sum(rows - total) + 0.5)) / 4",
    "1 / (1 + exp(-4 * score))",
    "4 * prediction * (1 - prediction)",
)

# Key of the group that contains all rows. Its effect is the intercept.
GLOBAL_GROUP = 0


@dataclass(frozen=True)
class LayeredModel:
    """An intercept plus one effect per layer, each fitted to the residuals of the previous layers.

    Effects are shrunk towards zero for small groups and are zero for unseen ones, so predictions
    fall back on the coarser layers. The fitted model is a single table of ``group`` and ``effect``,
    which can be persisted and applied to later months.
    """

    layers: Sequence[Layer]
    scale: LinkFunction = IDENTITY_LINK

    def _groups(self) -> dict[str, Column]:
        return {
            f"group_{n}": group_key(n, layer.columns)
            for n, layer in enumerate(self.layers)
        }

    def fit(self, df: DataFrame, target: Column) -> DataFrame:
        """Fit each effect by a damped Newton step (a shrunken mean residual for the identity link)."""
        group_keys = self._groups()
        aggregated = save(
            df.groupBy(*(key.alias(name) for name, key in group_keys.items())).agg(
                F.count("*").alias("rows"), F.sum(target).alias("total")
            ),
            overall=F.expr(self.scale.score),
        )
        intercept = F.lit(aggregated.figures["overall"]).cast("double")
        effects = df.sparkSession.range(
            min(aggregated.count, 1), numPartitions=1
        ).select(
            F.lit(GLOBAL_GROUP).cast("bigint").alias("group"), intercept.alias("effect")
        )
        scored = aggregated.rows.withColumn("score", intercept)
        for layer, group_col in zip(self.layers, group_keys):
            weight_sql = f"sum(rows * {self.scale.row_weight}) + {layer.prior_rows}"
            layer_effects = save(
                scored.withColumn("prediction", F.expr(self.scale.prediction))
                .groupBy(F.col(group_col).alias("group"))
                .agg(
                    F.expr(f"sum(total - rows * prediction) / ({weight_sql}) AS effect")
                )
            )
            scored = _add_effect(scored, layer_effects.as_lookup(), F.col(group_col))
            effects = effects.unionByName(layer_effects.rows)
        return effects

    def predict(self, effects: DataFrame, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Return no rows if the model was fitted on empty data."""
        intercept = (
            effects.filter(F.col("group") == GLOBAL_GROUP).select("effect").first()
        )
        scored = df.withColumn(
            "score", F.lit(intercept.effect if intercept else None).cast("double")
        )
        lookup = broadcast_if_small(effects)
        for key in self._groups().values():
            scored = _add_effect(scored, lookup, key)
        predictions = scored.withColumn(
            "prediction", F.expr(self.scale.prediction)
        ).drop("score")
        return predictions.filter(F.lit(intercept is not None))


def _add_effect(scored: DataFrame, effects: DataFrame, join_key: Column) -> DataFrame:
    return (
        scored.join(effects, join_key == F.col("group"), "left")
        .withColumn("score", F.expr("score + coalesce(effect, 0)"))
        .drop("group", "effect")
    )
