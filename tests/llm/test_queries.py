"""Tests for the columns that built-in queries derive from operator output on the sample corpus."""

from hashlib import sha256

import pandas as pd
import pytest

from cabledger.llm import queries
from cabledger.llm.__main__ import main
from tests.llm.corpus import collect_by_id
from tests.llm.test_personal_data import entity_spans
from tests.llm.test_quality_rules import compute_expected_counts
from tests.llm.test_secret_scan import known_spans


@pytest.fixture(scope="module")
def texts(sample_archive):
    return (
        pd.read_parquet(f"{sample_archive}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )


@pytest.mark.parametrize(
    ("query", "spans_of"),
    [
        (queries.secret_findings, known_spans),
        (queries.personal_data_findings, entity_spans),
    ],
)
def test_span_digests_and_counts_match_reference(
    spark, sample_archive, texts, query, spans_of
):
    actual = collect_by_id(query(spark, sample_archive))
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        expected = [
            f"{kind}:{start}:{end}" for start, end, kind in spans_of(texts[doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert sum(row[1:-2]) == len(expected) and set(expected) <= set(
            row.spans.split(",")
        )


def test_base_rules_take_precedence(spark, sample_archive, texts):
    actual = collect_by_id(queries.rule_verdicts(spark, sample_archive))
    for doc_id, text in texts.items():
        row = actual[doc_id]
        assert row[1:6] == compute_expected_counts(text) and not (
            row.base_failed and row.kept
        )
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )


def test_reports_license_for_documents_with_notice(
    spark, sample_archive, texts, tmp_path
):
    main(
        [
            "license_findings",
            "--data",
            sample_archive,
            "--save",
            str(tmp_path / "found"),
        ]
    )
    actual = collect_by_id(spark.read.parquet(str(tmp_path / "found")))
    expected = {doc_id for doc_id, text in texts.items() if "the MIT License" in text}
    assert (
        {doc_id for doc_id, row in actual.items() if "MIT" in row.licenses}
        == expected
        != set()
    )


def test_documents_with_full_benchmark_item_are_contaminated(
    spark, sample_archive, texts
):
    items = pd.read_parquet(f"{sample_archive}/benchmark.parquet").text
    expected = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = collect_by_id(queries.benchmark_leaks(spark, sample_archive))
    flagged = {doc_id for doc_id, row in actual.items() if row.contaminated}
    assert (
        actual.keys() == texts.keys()
        and expected <= flagged
        and len(flagged) < 1.2 * len(expected)
    )
