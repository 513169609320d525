"""Tests for span expressions against a Python reference, using random texts and spans."""

import random
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from cabledger.llm.expressions import binary_search_floor
from cabledger.llm.spans import CHUNK_CHARS, masked, drop_contained_spans, with_excerpts

SPANS_TYPE = "array<struct<start int, end int, kind string>>"


@pytest.fixture(scope="module")
def cases(spark):
    rng = random.Random(0)

    def generate_spans(length):
        starts = rng.choices(range(length), k=rng.randrange(20)) if length else []
        ends = (min(start + rng.choice([1, 5, 40, 600]), length) for start in starts)
        return [(start, end, rng.choice("ab")) for start, end in zip(starts, ends)]

    lengths = [
        0,
        1,
        7,
        CHUNK_CHARS - 1,
        CHUNK_CHARS,
        CHUNK_CHARS + 1,
        4 * CHUNK_CHARS,
    ] * 20
    rows = [
        ("".join(rng.choices("xyé😀 \r\n", k=n)), generate_spans(n), generate_spans(n))
        for n in lengths
    ]
    return spark.createDataFrame(
        rows, f"text string, spans {SPANS_TYPE}, others {SPANS_TYPE}"
    )


def test_binary_search_returns_last_index_among_duplicates(spark):
    rows = [
        ([i // 2 for i in range(size)], n) for size in range(18) for n in range(-1, 10)
    ]
    df = spark.createDataFrame(rows, "ordered array<int>, value int")
    for row in df.withColumn("at", binary_search_floor(df.ordered, df.value)).collect():
        assert row.at == bisect_right(row.ordered, row.value) - 1


def test_excerpts_match_text_slices(cases):
    def extract_excerpts(get_excerpt):
        return F.transform(
            "spans", lambda span: get_excerpt(span["start"], span["end"] + 3)
        )

    for row in cases.withColumn(
        "found", with_excerpts(cases.text, extract_excerpts)
    ).collect():
        assert row.found == [row.text[start : end + 3] for start, end, _ in row.spans]


def test_drops_only_spans_contained_in_another_span(cases):
    for row in cases.withColumn(
        "kept", drop_contained_spans(cases.spans, cases.others)
    ).collect():
        assert row.kept == [
            span
            for span in row.spans
            if not any(
                start <= span.start and span.end <= end for start, end, _ in row.others
            )
        ]


def test_masking_merges_overlapping_spans(cases):
    for row in cases.withColumn("masked", masked(cases.text, cases.spans)).collect():
        expected, cursor = "", 0
        for start, end, kind in sorted(row.spans):
            if start >= cursor:
                expected += f"{row.text[cursor:start]}[{kind.upper()}]"
            cursor = max(cursor, end)
        assert row.masked == expected + row.text[cursor:]
