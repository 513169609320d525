"""Tests for source mixing against a slot-by-slot earliest-deadline-first simulation."""

from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pyarrow as pa
import pytest

from cabledger.llm import mixing
from cabledger.llm.mixing import mix_sources, compute_temperature_weights
from tests.llm.corpus import make_documents


def make_weights_df(spark, pairs):
    return spark.createDataFrame(pa.table(list(zip(*pairs)), ["source", "weight"]))


def make_corpus_df(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return make_documents(spark, [None] * len(sources), sources=sources)


def test_every_prefix_is_within_one_block_of_target_shares(spark):
    weights = {None: 1, "a": 1, "b": 1, "c": 2, "d": 7, "hot": 11}
    sizes = {None: 3, "a": 40, "b": 1, "c": 20, "d": 50, "hot": 400, "unwanted": 9}
    weight_rows = [*weights.items(), ("absent", 5), ("unwanted", 0), ("a", None)]
    mixture_df = mix_sources(
        make_corpus_df(spark, sizes),
        make_weights_df(spark, weight_rows),
        block_size=3,
        length=301,
    )
    rows = sorted(mixture_df.collect(), key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(301))
    assert all(row.source == rows[3 * row.slot].source for row in rows)
    assert {row["count"] for row in rows} == {"extra"}

    shares = {source: Fraction(weight, 23) for source, weight in weights.items()}
    block_counts = Counter()
    for slot, row in enumerate(rows[::3]):
        eligible = [
            source
            for source in shares
            if floor(block_counts[source] / shares[source]) <= slot
        ]
        next_source = min(
            eligible,
            key=lambda source: ceil((block_counts[source] + 1) / shares[source]),
        )
        assert (row.source, row.block) == (next_source, block_counts[next_source])
        block_counts[next_source] += 1
        assert all(
            abs(block_counts[source] - (slot + 1) * shares[source]) < 1
            for source in shares
        )

    for source, size in sizes.items():
        source_rows = [row for row in rows if row.source == source]
        assert [row.epoch for row in source_rows] == [
            i // size for i in range(len(source_rows))
        ]
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)


def test_order_depends_on_seed_not_partitioning(spark):
    def get_ordered_ids(docs, seed):
        mixture_df = mix_sources(
            docs, make_weights_df(spark, [("a", 1), ("b", 1)]), seed=seed
        )
        return [
            doc_id
            for _, doc_id in sorted(mixture_df.select("position", "doc_id").collect())
        ]

    docs = make_corpus_df(spark, {"a": 30, "b": 30})
    baseline = get_ordered_ids(docs, seed=1)
    assert sorted(baseline) == list(range(60))
    assert (
        get_ordered_ids(docs.repartition(5), seed=1)
        == baseline
        != get_ordered_ids(docs, seed=2)
    )


def test_temperature_weights_upsample_small_sources(spark):
    weights_df = compute_temperature_weights(
        make_corpus_df(spark, {"a": 81, None: 1}), resolution=10
    )
    assert dict(weights_df.collect()) == {"a": 9, None: 1}


def test_large_source_keeps_target_share_with_many_small_sources(spark):
    docs = make_corpus_df(
        spark, {"large": 2500} | {f"small {i}": 1 for i in range(5000)}
    )
    rows = mix_sources(docs, compute_temperature_weights(docs), block_size=1).collect()
    large_rows = [row for row in rows if row.source == "large"]
    share = 50 / 5050
    assert sorted(row.position for row in rows) == list(range(7500))
    assert abs(len(large_rows) - 7500 * share) < 1 and large_rows[
        0
    ].target_share == pytest.approx(share)


def test_shares_stay_within_one_block_for_very_large_period(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOTS_AT_ONCE", 70)
    weights = {"a": 10**9, "b": 3 * 10**9 + 1, "c": 10**8 + 7, "d": 1}
    docs = make_corpus_df(spark, dict.fromkeys(weights, 2))
    period = sum(weights.values())
    mixture_df = mix_sources(
        docs, make_weights_df(spark, weights.items()), block_size=1, length=200
    )
    rows = sorted(mixture_df.select("position", "source").collect())
    block_counts = Counter()
    assert [position for position, _ in rows] == list(range(200))
    for position, source in rows:
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - (position + 1) * weights[name] / period) < 1
            for name in weights
        )


def test_rejects_non_integer_weights(spark):
    with pytest.raises(ValueError, match="integers"):
        mix_sources(
            make_corpus_df(spark, {"a": 1}), make_weights_df(spark, [("a", 0.5)])
        )
