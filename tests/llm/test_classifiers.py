"""Test the quality and toxicity classifiers on held-out data. Junk and insults are synthetic."""

import random

import numpy as np
import pandas as pd
import pytest

from cabledger.llm import queries
from cabledger.llm.additive_model import AdditiveModel, BoostingConfig
from cabledger.llm.convnet import ConvNet, ConvNetConfig
from cabledger.llm.quality_classifier import (
    FEATURES,
    fit_quality,
    score_quality,
    extract_text_features,
)
from cabledger.llm.tokens import TokenizedTexts, plain_words
from cabledger.llm.toxicity import (
    CALIBRATION_SHARE,
    REJECT_THRESHOLD,
    find_best_threshold,
    fit_toxicity,
    score_toxicity,
)
from cabledger.llm.training import SampleLimits, sample_labelled_docs
from tests.llm.corpus import make_documents, labels, generate_text

SMALL_DESIGN = ConvNetConfig(table_rows=1 << 14)


def tokens(texts):
    return [
        SMALL_DESIGN.tokens(TokenizedTexts.of([text], plain_words())) for text in texts
    ]


def test_pairwise_interaction_term_learns_xor():
    features = np.random.default_rng(0).random((3000, 4))
    targets = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)
    for num_pairs, accuracy in ((0, 0.5), (1, 1.0)):
        model = AdditiveModel.fit(
            features[:2000], targets[:2000], BoostingConfig(pairs=num_pairs)
        )
        is_correct = (model.logits(features[2000:]) > 0) == targets[2000:]
        assert is_correct.mean() == pytest.approx(accuracy, abs=0.08)
    assert model.terms[-1].features == (1, 3)


def test_text_features_are_independent_of_batching():
    texts = ["go go THE end!\ngo go THE end!", "", "end! 😀", generate_text(0)]
    batch_features = extract_text_features(texts)
    np.testing.assert_array_equal(
        batch_features, np.vstack([extract_text_features([text]) for text in texts])
    )
    first_features = dict(zip(FEATURES, batch_features[0]))
    names = "words", "stutters", "stop_words", "repeated_words", "repeated_lines"
    assert [first_features[name] for name in names] == [8, 2 / 8, 2 / 8, 5 / 8, 1 / 2]


def test_gradients_match_finite_differences():
    net = ConvNet(SMALL_DESIGN, 0.1)
    texts = tokens([generate_text(0, 9), "one", ""])
    targets = np.array([1, 0, 1])
    net.table *= 50
    net.output += 0.1
    net.biases += 0.05

    def estimate_gradient(weights, index, step=1e-3):
        losses = []
        for delta in (step, -2 * step):
            weights[index] += delta
            losses.append(np.logaddexp(0, (1 - 2 * targets) * net.logits(texts)).mean())
        weights[index] += step
        return pytest.approx((losses[0] - losses[1]) / (2 * step), abs=2e-3)

    dense_gradients, embedding_rows, embedding_gradients = net.gradients(texts, targets)
    for weights, gradient in zip(net.dense_weights(), dense_gradients):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        assert gradient[index] == estimate_gradient(weights, index)
    token_id = texts[1][0, 0]
    assert embedding_gradients[
        embedding_rows == token_id, 2
    ].sum() == estimate_gradient(net.table, (token_id, 2))


def test_wide_filters_learn_word_order():
    phrases = ["rotten you", "you rotten"]
    texts = tokens(
        f"{generate_text(i, 6)} {phrases[i % 2]} {generate_text(-i - 1000, 6)}"
        for i in range(600)
    )
    targets = np.arange(600) % 2
    net = ConvNet.fit(texts[:500], targets[:500], SMALL_DESIGN)
    assert ((net.logits(texts[500:]) > 0) == targets[500:]).mean() > 0.95


def test_classifies_unseen_word_forms_by_stem():
    # Each word form occurs once. The two stems differ only in their sixth letter.
    stems = ["blockb", "blockh"]
    texts = tokens(f"{generate_text(i, 10)} {stems[i % 2]}{i}" for i in range(300))
    targets = np.arange(300) % 2
    net = ConvNet.fit(texts[:200], targets[:200], SMALL_DESIGN)
    assert ((net.logits(texts[200:]) > 0) == targets[200:]).mean() > 0.95


def test_threshold_is_regularized_towards_default():
    logits = np.array([-9.0, -6.0, -2.0, 3.0])
    targets = np.array([0, 0, 1, 1])
    assert find_best_threshold(logits, targets, default=-4) == -4
    assert find_best_threshold(logits, 0 * targets, default=0) == 0
    assert -0.5 < find_best_threshold(logits, targets, default=0) < 0
    assert (
        -3
        < find_best_threshold(np.tile(logits, 500), np.tile(targets, 500), default=0)
        < -2.9
    )


def test_detects_insults_in_each_language_at_any_position(spark):
    insults = {"en": "blockhead", "de": "dummkopf"}
    rng = random.Random(0)
    cases = [(rng.choice(list(insults)), i % 4 == 0) for i in range(400)]
    texts = [
        f"{generate_text(i, 30, language)} {insults[language] * is_toxic} {generate_text(i + 500, 30, language)}"
        for i, (language, is_toxic) in enumerate(cases)
    ]
    long_text = generate_text(1000, 40_000)
    cases += [("en", True), ("en", False), ("unknown", False), ("unknown", False)]
    docs = make_documents(
        spark, [*texts, f"{long_text} BLOCKHEAD!", long_text, "", None]
    )
    labels_df = labels(
        spark, "toxic", [int(is_toxic) for _, is_toxic in cases[:300]] + [None]
    )
    scored = sorted(score_toxicity(docs, fit_toxicity(docs, labels_df)).collect())
    assert [(row.language, row.toxic) for row in scored[300:]] == cases[300:]


def test_uses_all_labelled_texts_for_training_or_calibration(spark):
    num_docs = 20_000
    texts = [f"w{i}" for i in range(num_docs)]
    labels_df = labels(spark, "toxic", [i % 2 for i in range(num_docs)])
    config = ConvNetConfig(
        table_rows=1 << 20, stem_letters=(), dimensions=2, learning_rate=0.0
    )
    net = fit_toxicity(make_documents(spark, texts), labels_df, design=config).net
    token_ids = config.tokens(TokenizedTexts.of(texts, plain_words())).ravel()
    is_updated = net.table[token_ids, 1] != ConvNet(config, 0).table[token_ids, 1]
    assert is_updated.mean() == pytest.approx(1 - 1 / CALIBRATION_SHARE, abs=0.015)


def test_sharded_training_is_independent_of_partitioning(spark):
    targets = [int(i % 4 == 0) for i in range(700)]
    texts = [
        f"{generate_text(i, 20)} {'blockhead' * target}"
        for i, target in enumerate(targets)
    ]
    docs = make_documents(spark, texts)
    labels_df = labels(spark, "toxic", targets[:600])
    scores, repartitioned_scores = (
        fit_toxicity(df, labels_df, design=SMALL_DESIGN, shard_chars=20_000).score(
            texts[600:]
        )[0]
        for df in (docs, docs.repartition(5))
    )
    np.testing.assert_allclose(scores, repartitioned_scores, atol=1e-6)
    assert list(scores >= REJECT_THRESHOLD) == targets[600:]


def test_threshold_treats_sample_weights_as_repeated_examples():
    logits = np.array([-9.0, -6.0, -4.0, -2.0, 3.0])
    targets = np.array([0, 1, 0, 1, 1])
    for weights in ([9, 1, 30, 5, 5], [9, 30, 1, 5, 5]):
        expected = find_best_threshold(
            np.repeat(logits, weights), np.repeat(targets, weights), default=0
        )
        assert find_best_threshold(logits, targets, 0, np.array(weights)) == expected


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_scores_are_constant_without_labels(spark, fit, score):
    docs = make_documents(spark, [generate_text(0), "", None])
    scores = {
        row.score
        for row in score(docs, fit(docs, labels(spark, "y", []), "y")).collect()
    }
    assert len(scores) == 1 and 0 < scores.pop() < 0.7


def test_sample_respects_limits_without_truncating_texts(spark):
    docs = make_documents(
        spark, [f"{i:10}" for i in range(50)] * 2, ids=list(range(50)) * 2
    )
    labels_df = labels(spark, "y", [1, None] * 100)
    for limits, expected in (
        (SampleLimits(rows=20), 20),
        (SampleLimits(chars=125), 12),
    ):
        texts = [
            row.text
            for row in sample_labelled_docs(docs, labels_df, "y", limits).collect()
        ]
        assert len(set(texts)) == len(texts) == expected and all(
            int(t) % 2 == 0 for t in texts
        )


@pytest.mark.parametrize(
    ("query", "label", "share", "accuracy"),
    [
        (queries.quality_scores, "quality", 1 / 5, 0.99),
        (queries.toxicity_scores, "toxic", 1 / 3, 0.97),
    ],
)
def test_held_out_accuracy_on_large_sample(
    spark, large_archive, query, label, share, accuracy
):
    predictions = query(spark, large_archive).toArrow().to_pandas()
    assert predictions.score.between(0, 1).all()
    assert predictions.held_out.mean() == pytest.approx(share, abs=0.02)
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{large_archive}/labels.parquet")
    )
    assert (held_out.predicted == held_out[label]).mean() >= accuracy
