"""Test the q-gram filter against a brute-force alignment of every passage with every text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cabledger.llm import decontamination
from cabledger.llm.decontamination import PassageIndex, MatchTolerance, find_leaks
from tests.llm.corpus import make_documents, generate_text


def min_edit_distance(passage, text):
    text_chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (text_chars != char))
        )
        costs = np.minimum.accumulate(row - offsets) + offsets
    return costs.min()


def make_benchmark_df(spark, texts):
    columns = [pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.string())]
    return spark.createDataFrame(pa.table(columns, ["item_id", "text"]))


@pytest.mark.parametrize("hits_at_once", [50, 1_000_000])
@pytest.mark.parametrize("tolerance", [MatchTolerance(), MatchTolerance(24, 20, 8, 3)])
def test_qgram_filter_has_no_false_negatives(monkeypatch, tolerance, hits_at_once):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(5)

    def generate_chars(count):
        return "".join(rng.choices("abcd", k=count))

    def make_noisy_quote(item):
        for _ in range(rng.randrange(len(item) // 3)):
            pos = rng.randrange(len(item))
            item = (
                item[:pos]
                + generate_chars(rng.randrange(2))
                + item[pos + rng.randrange(2) :]
            )
        return (
            generate_chars(rng.randrange(3) * 9)
            + item
            + generate_chars(rng.randrange(3) * 9)
        )

    items = [generate_chars(length) for length in (20, 31, 80, 81, 130)] + ["ab" * 45]
    texts = [make_noisy_quote(item) for item in items * 8]
    expected = {}
    for item_id, item in enumerate(items):
        width = min(len(item), tolerance.passage_chars)
        starts = range(len(item) - width + 1)
        for doc_id, text in enumerate(texts):
            edits = min(
                min_edit_distance(item[start : start + width], text) for start in starts
            )
            if edits <= tolerance.edits(width):
                expected[doc_id, item_id] = edits
    results = PassageIndex(items, tolerance).search(texts)
    assert {
        (doc_id, leak[0]): leak[3]
        for doc_id, leaks in enumerate(results)
        for leak in leaks
    } == expected
    assert (
        10 < len({doc_id for doc_id, _ in expected}) and len(set(expected.values())) > 3
    )


@pytest.mark.parametrize("edit", ["0", "", "{}0"])
@pytest.mark.parametrize("edits", [0, 4, 8, 9])
def test_finds_quotes_from_any_item_offset(edit, edits):
    # The benchmark item and its corrupted quotes are synthetic.
    item = "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyz", k=200))
    edit_positions = range(7, 8 * edits, 8)
    quotes = [
        "".join(
            edit.format(char) if pos in edit_positions else char
            for pos, char in enumerate(passage)
        )
        for passage in (item[start : start + 80] for start in range(121))
    ]
    results = PassageIndex([item], MatchTolerance()).search(quotes)
    assert [[leak[3] for leak in leaks] for leaks in results] == [
        [edits] if edits <= 8 else []
    ] * 121


def test_finds_obfuscated_partial_and_trailing_quotes_across_blocks(spark):
    items = [generate_text(seed, 40) for seed in range(3)] + [None, "", "Yes."]
    long_text = "😀 " + generate_text(10, 50_000)
    texts = [
        f"{long_text} {items[0]}",
        "***\n".join(items[1].upper().split()),
        f"{generate_text(11)} {items[2][:130]}",
        f"Yes. {items[0][:50]} {generate_text(12)}",
        None,
        "",
    ]
    docs = make_documents(spark, texts)
    duplicated_benchmark_df = make_benchmark_df(spark, items).union(
        make_benchmark_df(spark, items)
    )
    exact, obfuscated, partial = sorted(
        find_leaks(docs, duplicated_benchmark_df, block_chars=500).collect()
    )
    assert exact == (0, 0, len(long_text) + 1, len(texts[0]), 0, 1.0)
    assert obfuscated == (1, 1, 0, len(texts[1]), 0, 1.0)
    assert partial[:2] == (2, 2) and 0.4 < partial.coverage < 0.7


def test_finds_no_leaks_for_empty_benchmark(spark):
    assert (
        find_leaks(
            make_documents(spark, [generate_text(0)]), make_benchmark_df(spark, [])
        ).collect()
        == []
    )
