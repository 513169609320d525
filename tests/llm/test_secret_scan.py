"""Tests for secret scanning against a Python regex reference. All keys are fake test values."""

import math
import random
import re
from collections import defaultdict
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabledger.llm import randomness
from cabledger.llm.secret_scan import KNOWN_KINDS, scan_secrets
from tests.llm.corpus import collect_by_id, make_documents, generate_text

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def known_spans(text):
    rules = [
        (SECRET_ASSIGNMENT_PATTERN, 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (start, end, KNOWN_KINDS[rule_index])
        for start, rule_index, end in sorted(matches)
    ]


def compute_expected_discoveries(tokens):
    """Run the randomness tests and the Benjamini-Hochberg procedure without Spark."""
    strata, discoveries = defaultdict(list), set()
    for token in tokens:
        alphabet = next(
            alphabet
            for alphabet in randomness.ALPHABETS.values()
            if set(token) <= set(alphabet)
        )
        values, base, size = (
            np.array([*map(alphabet.index, token)]),
            len(alphabet),
            len(token),
        )
        scores = (values - (base - 1) / 2) / math.sqrt((base**2 - 1) / 12)
        statistic = base * (np.bincount(values) ** 2).sum() / size - size
        statistic += sum(
            (series[1:] @ series[:-1]) ** 2 / (size - 1)
            for series in (scores, np.sign(scores))
        )
        mean = base + 1 + randomness.ORDINARY_EXCESS * size
        variance = 1 - (base + 1) / (2 * mean)
        p_value = NormalDist((mean - variance) ** 0.5, variance**0.5).cdf(
            statistic**0.5
        )
        rounded_p_value = 2 ** (math.ceil(8 * math.log2(p_value)) / 8)
        strata[alphabet, int(2 * math.log2(size)), size < 20].append(
            (rounded_p_value, token)
        )
    for stratum in map(sorted, strata.values()):
        ranks = [
            rank
            for rank, entry in enumerate(stratum, 1)
            if entry[0] <= 0.05 * rank / len(stratum)
        ]
        discoveries |= {token for _, token in stratum[: max(ranks, default=0)]}
    return discoveries


def test_known_pattern_spans_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "Token=",
        "API_key' : \"",
        "ſecret:",
        "AKIA",
        "ABCDEF1",
        "0123abcd",
        " ",
        "😀",
        "-",
    ]
    texts = ["".join(rng.choices(fragments, k=i % 40)) for i in range(500)]
    texts += [None, "", "f" * 100_000, "0123456789abcdef " * 3000]
    actual = collect_by_id(scan_secrets(make_documents(spark, texts)))
    for i, text in enumerate(texts):
        assert [
            span for span in actual[i].spans if span.kind != "random"
        ] == known_spans(text)
    assert [actual[i].masked_text for i in range(500, 504)] == [
        None,
        "",
        "[HEX]",
        "[HEX] " * 3000,
    ]


def test_distinguishes_random_keys_from_long_benign_tokens(spark):
    rng = random.Random(1)
    encodings = ["upper_hex", "base32", "base62", "base64", "letters"] * 30
    keys = [
        "".join(rng.choices(randomness.ALPHABETS[name], k=40)) for name in encodings
    ]
    benign = [
        sep.join(generate_text(i, 6).split())
        for i in range(100)
        for sep in ("", "_", "/")
    ]
    benign += ["".join(generate_text(i, 7).title().split()) for i in range(100)]
    benign += [
        randomness.ALPHABETS["base62"],
        "Az" * 20,
        "8273649182736450918273645",
        "-" * 30,
    ]
    actual = collect_by_id(
        scan_secrets(make_documents(spark, [f"é {token} x" for token in keys + benign]))
    )
    is_detected = [actual[i].masked_text == "é [RANDOM] x" for i in range(len(actual))]
    assert sum(is_detected[: len(keys)]) >= 0.95 * len(keys)
    assert sum(is_detected[len(keys) :]) <= 0.05 * sum(is_detected)


def test_short_keys_are_detected_and_short_words_do_not_suppress_longer_keys(spark):
    rng = random.Random(2)
    key_specs = [
        (name, size)
        for name in ("upper_hex", "base32", "base62")
        for size in range(12, 20)
    ]
    key_specs = key_specs * 10 + [("letters", 21)] * 20
    keys = [
        "".join(rng.choices(randomness.ALPHABETS[name], k=size))
        for name, size in key_specs
    ]
    words = ["".join(generate_text(i, 12).split())[: 12 + i % 8] for i in range(3000)]
    actual = collect_by_id(scan_secrets(make_documents(spark, keys + words)))
    is_detected = [actual[i].masked_text == "[RANDOM]" for i in range(len(actual))]
    tokens = keys + words
    assert {
        token for token, hit in zip(tokens, is_detected) if hit
    } == compute_expected_discoveries(tokens)
    assert {len(key) for key, hit in zip(keys, is_detected) if hit} == {
        *range(12, 20),
        21,
    }
    assert {
        key for key, hit in zip(keys[240:], is_detected[240:]) if hit
    } == compute_expected_discoveries(keys[240:])
    assert sum(is_detected[len(keys) :]) <= 0.05 * sum(is_detected)


def test_randomness_statistics_match_known_values(spark):
    def apply_statistic(statistic, digits):
        return statistic(F.lit(digits), F.lit(16))

    result_df = spark.range(1).select(
        apply_statistic(randomness.uniformity, list(range(16))),
        apply_statistic(randomness.uniformity, [0] * 16),
        apply_statistic(randomness.runs, [0, 15] * 5),
        apply_statistic(randomness.serial_correlation, [15] * 5),
        *(randomness.normal_cdf(F.lit(score)) for score in (-3.0, 0.0, 1.0)),
    )
    expected = [0, 15 * 16, 3, 2 * 7.5**2 / 21.25, *map(NormalDist().cdf, (-3, 0, 1))]
    assert list(result_df.first()) == pytest.approx(expected, abs=2e-5)
