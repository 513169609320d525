"""Text quality scoring with an additive model over surface features."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabledger.llm.additive_model import AdditiveModel, BoostingConfig
from cabledger.llm.stop_words import ALL_STOP_WORDS
from cabledger.llm.tasks import map_texts
from cabledger.llm.tokens import (
    LETTER_PLANES_END,
    TokenizedTexts,
    sizes_to_bounds,
    code_points,
    distinct,
    bounds_to_run_ids,
    spaced_words,
)
from cabledger.llm.training import SampleLimits, sample_labelled_docs, sigmoid

CHARACTER_CLASSES = (
    "symbols",
    "capitals",
    "letters",
    "digits",
    "pauses",
    "outcries",
    "spaces",
)

# All but the first three features are fractions of the characters, words, word 5-grams or lines.
FEATURES = (
    "words",
    "word_length",
    "line_length",
    *CHARACTER_CLASSES,
    "stop_words",
    "short_words",
    "long_words",
    "stutters",
    "repeated_words",
    "repeated_runs",
    "repeated_lines",
)


def _classify_character(char: str) -> str:
    category = unicodedata.category(char)
    if category[0] in "LM":
        return "capitals" if category == "Lu" else "letters"
    if category[0] == "N":
        return "digits"
    if char in ".,;:!?":
        return "outcries" if char in "!?" else "pauses"
    return "spaces" if char.isspace() else "symbols"


@cache
def _build_char_class_table() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    chars = map(chr, range(LETTER_PLANES_END))
    table[:LETTER_PLANES_END] = [
        CHARACTER_CLASSES.index(_classify_character(char)) for char in chars
    ]
    return table


def extract_text_features(texts: Sequence[str]) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Ratios with a zero denominator are 0."""

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return safe_divide(np.diff(sizes_to_bounds(values)[words.bounds]), word_counts)

    def duplicate_ratio(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return safe_divide(
            np.diff(bounds) - np.diff(distinct(values, bounds)[1]), np.diff(bounds)
        )

    char_codes, char_bounds = code_points(texts)
    shape = len(texts), len(CHARACTER_CLASSES)
    flat_indices = bounds_to_run_ids(char_bounds) * shape[
        1
    ] + _build_char_class_table().take(char_codes)
    class_counts = np.bincount(flat_indices, minlength=np.prod(shape)).reshape(shape)

    words = TokenizedTexts.of(texts, spaced_words())
    word_counts = np.diff(words.bounds)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    text_ids = bounds_to_run_ids(words.bounds)
    repeats_previous = np.append(
        False, (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    )
    lines_by_text = [
        [line for line in text.split("\n") if line.strip()] for text in texts
    ]
    line_counts = np.array([len(lines) for lines in lines_by_text])
    return np.column_stack(
        [
            word_counts,
            mean_per_word(lengths),
            safe_divide(word_counts, line_counts),
            safe_divide(class_counts, np.diff(char_bounds)[:, None]),
            mean_per_word(
                np.isin(
                    hashes, TokenizedTexts.of(ALL_STOP_WORDS, spaced_words()).hashes()
                )
            ),
            mean_per_word(lengths <= 2),
            mean_per_word(lengths >= 12),
            mean_per_word(repeats_previous),
            duplicate_ratio(hashes, words.bounds),
            duplicate_ratio(*words.ngrams(5)),
            safe_divide(
                line_counts - [len(set(lines)) for lines in lines_by_text], line_counts
            ),
        ]
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    bound: SampleLimits = SampleLimits(),
    plan: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit on a sample, limited by ``bound``, of the documents whose ``doc_id`` has a ``label``.

    The model's terms index into ``FEATURES``. Unless both classes are present, scores are constant.
    """
    schema = ", ".join(f"{name} double" for name in FEATURES)
    sample = sample_labelled_docs(docs, labels, label, bound)
    features = map_texts(sample, lambda texts: extract_text_features(texts).T, schema)
    examples: pa.Table = features.toArrow().sort_by("draw")
    feature_matrix = np.column_stack([examples[name].to_numpy() for name in FEATURES])
    return AdditiveModel.fit(feature_matrix, examples["label"].to_numpy(), plan)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1 given only the row's full text.

    Null text is scored as an empty string, which has no words. Duplicate rows and null IDs are
    preserved, and empty input gives empty output. Other columns are not read.
    """

    def score_batch(texts: list[str]) -> list[np.ndarray]:
        return [sigmoid(model.logits(extract_text_features(texts)))]

    return map_texts(docs.select("doc_id", "text"), score_batch, "score double")
