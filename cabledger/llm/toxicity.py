"""Score texts for toxicity with a convolutional network, calibrated per language.

The network is more confident in languages that dominate its training data. To compensate, a holdout
set of labelled texts is used to find the best threshold for each language, and scores are shifted
so that this threshold maps to ``REJECT_THRESHOLD``. The language is detected from stop words rather
than read from a column, so a score depends only on the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.llm.convnet import ConvNet, ConvNetConfig
from cabledger.llm.convnet_training import SHARD_CHARS, train_network
from cabledger.llm.expressions import text_or_empty
from cabledger.llm.stop_words import STOP_WORDS
from cabledger.llm.tasks import map_texts
from cabledger.llm.tokens import TokenizedTexts, bounds_to_run_ids, plain_words
from cabledger.llm.training import sigmoid
from cabledger.operators.saved import save

REJECT_THRESHOLD = 0.7
LANGUAGES = ("unknown", *STOP_WORDS)
CALIBRATION_SHARE = 5

# Minority class count at which a threshold lies halfway between the default and its fitted value.
SHRINKAGE_PRIOR_COUNT = 20

# Minimum distance in logits from a threshold to the examples on either side, if the gap allows.
MARGIN = 1.0

# Decimal places to round logits to when aggregating examples for the threshold search.
LOGIT_DIGITS = 2


@cache
def _build_stop_word_index() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted stop word hashes and a word-by-language membership matrix."""
    lang_hashes = [
        TokenizedTexts.of(STOP_WORDS.get(lang, []), plain_words()).hashes()
        for lang in LANGUAGES
    ]
    vocab = np.unique(np.concatenate(lang_hashes))
    return vocab, np.column_stack([np.isin(vocab, hashes) for hashes in lang_hashes])


def detect_languages(tokenized: TokenizedTexts) -> np.ndarray:
    """Return the ``LANGUAGES`` index with the most stop word matches for each text.

    Ties resolve to the lowest index.
    """
    vocab, membership = _build_stop_word_index()
    hashes = tokenized.hashes()
    vocab_idx = np.searchsorted(vocab[:-1], hashes)
    flat_idx = (bounds_to_run_ids(tokenized.bounds) * len(vocab) + vocab_idx)[
        vocab[vocab_idx] == hashes
    ]
    counts = np.bincount(flat_idx, minlength=(len(tokenized.bounds) - 1) * len(vocab))
    return (counts.reshape(-1, len(vocab)) @ membership).argmax(axis=1)


def find_best_threshold(
    logits: np.ndarray,
    labels: np.ndarray,
    default: float,
    weights: np.ndarray | float = 1.0,
) -> float:
    """Return the F1-optimal threshold, shrunk towards ``default`` when examples are scarce.

    All thresholds between two adjacent logits have the same F1 score, so ``default`` determines the
    position within that gap.
    """
    unique_logits, bin_ids = np.unique(logits, return_inverse=True)
    negatives, positives = (
        np.bincount(bin_ids, weights * (labels == label)) for label in (0, 1)
    )
    minority_weight = min(negatives.sum(), positives.sum())
    if minority_weight == 0 or len(unique_logits) < 2:
        return default
    false_pos, true_pos = (
        counts.sum() - np.cumsum(counts)[:-1] for counts in (negatives, positives)
    )
    best_idx = np.argmax(true_pos / (false_pos + true_pos + positives.sum()))
    low, high = unique_logits[best_idx : best_idx + 2]
    margin = min(MARGIN, (high - low) / 2)
    threshold = np.clip(default, low + margin, high - margin)
    return default + (threshold - default) * minority_weight / (
        minority_weight + SHRINKAGE_PRIOR_COUNT
    )


def _predict_logits_and_languages(
    net: ConvNet, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    tokenized = TokenizedTexts.of(texts, plain_words())
    logits = net.logits(np.split(net.design.tokens(tokenized), tokenized.bounds[1:-1]))
    return logits, detect_languages(tokenized)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network with a rejection threshold, in logits, for each of the ``LANGUAGES``."""

    net: ConvNet
    thresholds: np.ndarray

    def score(self, texts: Sequence[str]) -> tuple[np.ndarray, list[str]]:
        """Return the calibrated score and detected language of each text."""
        logits, lang_ids = _predict_logits_and_languages(self.net, texts)
        shift = (
            np.log(REJECT_THRESHOLD / (1 - REJECT_THRESHOLD))
            - self.thresholds[lang_ids]
        )
        return sigmoid(logits + shift), [LANGUAGES[lang_id] for lang_id in lang_ids]


def _calibrate_thresholds(net: ConvNet, examples: DataFrame) -> np.ndarray:
    broadcast_net = examples.sparkSession.sparkContext.broadcast(net)
    schema = "logit double, language long"
    scored = map_texts(
        examples,
        lambda batch: _predict_logits_and_languages(broadcast_net.value, batch),
        schema,
    )
    totals = scored.groupBy(F.round("logit", LOGIT_DIGITS), "label", "language").sum(
        "weight"
    )
    logits, labels, lang_ids, weights = map(np.asarray, totals.toArrow().columns)
    broadcast_net.destroy()
    # Default to a logit just above 0 so that an uninformative network rejects nothing.
    global_threshold = find_best_threshold(logits, labels, 0.01, weights)
    lang_masks = (lang_ids == lang_id for lang_id in range(len(LANGUAGES)))
    return np.array(
        [
            find_best_threshold(
                logits[mask], labels[mask], global_threshold, weights[mask]
            )
            for mask in lang_masks
        ]
    )


def _compute_minhashes_and_lengths(texts: list[str]) -> tuple[list[int], list[int]]:
    """Return each text's word 5-gram MinHash, used to group near-duplicates, and its length."""
    ngram_hashes, bounds = TokenizedTexts.of(texts, plain_words()).ngrams(5)
    hashes_by_text = np.split(ngram_hashes.view(np.int64), bounds[1:-1])
    return [
        hashes.min(initial=np.iinfo(np.int64).max) for hashes in hashes_by_text
    ], list(map(len, texts))


def _build_weighted_labels(
    texts: DataFrame, labels: DataFrame, label: str
) -> DataFrame:
    """Return ``draw``, ``family``, ``chars``, ``label`` and ``weight`` for each labelled text."""
    doc_labels = (
        labels.filter(F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("boolean")).cast("int").alias("label"))
    )
    hashed_texts = texts.withColumn("digest", F.xxhash64("text"))
    fingerprints = map_texts(
        hashed_texts, _compute_minhashes_and_lengths, "family long, chars long"
    )
    labelled = save(fingerprints.join(doc_labels, "doc_id")).rows
    max_labels = labelled.groupBy("digest").agg(F.max("label").alias("label"))
    labelled = (
        labelled.drop("label")
        .join(max_labels, "digest")
        .select("draw", "family", "chars", "label")
    )
    weights = labelled.groupBy("family", "label").agg(
        (1 / F.count("*")).alias("weight")
    )
    return labelled.join(weights, ["family", "label"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    design: ConvNetConfig = ConvNetConfig(),
    shard_chars: int = SHARD_CHARS,
) -> ToxicityModel:
    """Fit a toxicity model, using every labelled document for either training or calibration.

    Near-duplicates are assigned to the same split. Those with the same label share a total weight
    of 1, so the model does not associate all their words with that label. Duplicate ids or texts
    take their maximum label. Unless both classes are present, all texts get the same score.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumn("draw", F.xxhash64("doc_id", "text"))
    is_holdout = F.pmod("family", F.lit(CALIBRATION_SHARE)) == 0
    training_chars = F.zeroifnull(F.sum(F.when(~is_holdout, F.col("chars"))))
    weighted_labels = save(
        _build_weighted_labels(texts, labels, label), chars=training_chars
    )

    def select_examples(condition: Column) -> DataFrame:
        split_labels = save(
            weighted_labels.rows.filter(condition)
            .select("draw", "label", "weight")
            .distinct()
        )
        return texts.drop("doc_id").join(split_labels.as_lookup(), "draw")

    net = train_network(
        select_examples(~is_holdout),
        weighted_labels.figures["chars"],
        design,
        shard_chars,
    )
    return ToxicityModel(net, _calibrate_thresholds(net, select_examples(is_holdout)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1], the detected ``language`` and ``toxic`` per row.

    Texts are never truncated. Null text is scored as an empty string, which activates no convolution
    filter. Duplicate rows and null ids are preserved, and empty input gives empty output. Other
    columns are not read. The broadcast model's size depends only on its config (17 MB by default).
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select("doc_id", "text")
    scored = map_texts(
        texts,
        lambda batch: broadcast_model.value.score(batch),
        "score double, language string",
    )
    return scored.withColumn("toxic", F.col("score") >= REJECT_THRESHOLD)
