"""Shared classifier utilities: bounded sampling of labelled texts and logistic helpers."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.llm.expressions import text_or_empty
from cabledger.operators.saved import save


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of labelled documents and total characters in a training sample."""

    rows: int = 12_000
    chars: int = 30_000_000


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, limits: SampleLimits
) -> DataFrame:
    """Return a sample with ``text``, a 0/1 ``label`` and the deterministic sort key ``draw``.

    Documents are sampled by a hash of their id and never truncated. Null labels are dropped. Rows
    are deduplicated by id and by text, keeping the maximum label.
    """
    sampled_labels = (
        labels.filter(F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("boolean")).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(limits.rows)
    )
    texts = save(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(save(sampled_labels).as_lookup(), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"), F.min("draw").alias("draw"))
        .withColumn("chars", F.length("text"))
        .filter(F.col("chars") <= limits.chars)
    ).rows
    cumulative_chars = F.sum("chars").over(Window.orderBy("draw")).alias("so_far")
    cutoff = (
        texts.select("draw", cumulative_chars)
        .filter(F.col("so_far") <= limits.chars)
        .agg(F.max("draw"))
    )
    return texts.filter(F.col("draw") <= F.lit(cutoff.first()[0])).select(
        "draw", "label", "text"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of the positive class, with additive smoothing of 0.5 per class."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
