"""Test the Jaccard similarity join and its helpers against brute-force results."""

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabledger.llm import jaccard_join, queries, shared_keys, statements
from cabledger.llm.components import connected_components
from cabledger.llm.jaccard_join import cluster_by_jaccard
from cabledger.llm.partenum import PartEnum
from cabledger.llm.tokens import sizes_to_bounds, mix64
from tests.llm.corpus import make_documents, generate_text, run_sql


def brute_force_jaccard_join(texts):
    def get_shingles(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^ \t-\r]+", lowered)
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [get_shingles(text) for text in texts]
    adjacency = [
        [
            i
            for i, right in enumerate(shingle_sets)
            if left and 5 * len(left & right) >= 4 * len(left | right)
        ]
        for left in shingle_sets
    ]
    component_ids = list(range(len(shingle_sets)))
    for _ in shingle_sets:
        component_ids = [
            min((component_ids[j] for j in neighbours), default=i)
            for i, neighbours in enumerate(adjacency)
        ]
    return [
        (i, len(shingle_sets[i]), component_ids[i], max(len(neighbours) - 1, 0))
        for i, neighbours in enumerate(adjacency)
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.sampled_from([Fraction(4, 5), Fraction(1, 3), Fraction(19, 20), Fraction(1)]),
    st.integers(1, 300),
    st.floats(0, 1),
    st.integers(0, 2**40),
)
def test_sets_at_threshold_share_a_probe_in_any_order(
    threshold, overlap, split_ratio, seed
):
    num_differences = int(overlap / threshold) - overlap
    elements = mix64(seed + np.arange(overlap + num_differences))
    num_left_only = int(split_ratio * num_differences)
    sets = elements[: overlap + num_left_only], elements[num_left_only:]
    signatures = PartEnum(threshold).sign(
        np.concatenate(sets), sizes_to_bounds([*map(len, sets)])
    )
    set_ids = signatures.sets()
    values = signatures.values
    is_probe = signatures.probes(frequencies=values % 3)
    assert np.intersect1d(
        values[is_probe & (set_ids == 0)], values[is_probe & (set_ids == 1)]
    ).size
    is_nonempty = ~signatures.is_empty
    shared_signatures = np.intersect1d(
        values[is_nonempty & (set_ids == 0)], values[is_nonempty & (set_ids == 1)]
    )
    assert shared_signatures.size >= signatures.least_shared(2).max()


def test_finds_shared_keys_without_hot_key_skew(spark):
    task_inputs = [
        (np.array([7] * 50 + [1 << 35, 100 + task]), np.arange(52) + 100 * task)
        for task in range(4)
    ]
    task_inputs += [(np.array([7, 9, 9]), np.array([1000, 5, 5]))]
    packed = pa.Table.from_batches(
        [
            batch
            for task_input in task_inputs
            for batch in shared_keys.pack([task_input])
        ]
    )
    route_zero_owners = [
        row["owners"] for row in packed.to_pylist() if row["route"] == 0
    ]
    assert len(b"".join(route_zero_owners)) // 8 < 20
    key_counts_df = (
        shared_keys.find_shared_keys(spark.createDataFrame(packed))
        .groupBy("key")
        .count()
    )
    assert dict(key_counts_df.collect()) == {7: 201, 1 << 35: 4}


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(24), 24)
    edges = [
        *zip(path, path[1:]),
        *((99, leaf) for leaf in range(50, 70)),
        (80, 80),
        (99, 50),
    ]
    edge_table = pa.table(list(zip(*edges)), ["one", "other"])
    components_df = connected_components(spark.createDataFrame(edge_table), len(edges))
    expected = dict.fromkeys(range(1, 24), 0) | dict.fromkeys([*range(51, 70), 99], 50)
    assert dict(components_df.collect()) == expected


def test_clusters_and_degrees_match_brute_force_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_LOAD", 15_000)
    rng = random.Random(2)

    def replace_random_words(text, num_edits):
        words = text.split()
        for i in rng.sample(range(len(words)), num_edits):
            words[i] = f"edit{rng.randrange(3)}"
        return " ".join(words)

    long_text = generate_text(0, 30_000)
    boilerplate = generate_text(1, 60)
    texts = [None, "", " \n", None, "One two", "one\ttwo", "one two three", "É", "é"]
    texts += [
        long_text,
        replace_random_words(long_text, 300),
        replace_random_words(long_text, 900),
        *[generate_text(2)] * 20,
    ]
    texts += [
        replace_random_words(generate_text(3, 100), rng.randint(1, 4))
        for _ in range(90)
    ]
    texts += [
        f"{boilerplate} {generate_text(10 + extra_words, extra_words)}"
        for extra_words in range(1, 40)
    ]
    texts += [
        " ".join(generate_text(4).split()[:length])
        for length in (5, 8, 9, 12, 14, 20, 24, 30)
    ]
    rng.shuffle(texts)
    ids = [*range(len(texts)), *range(10), None]
    clusters_df = cluster_by_jaccard(
        make_documents(spark, [*texts, *texts[:10], long_text], ids)
    )
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_jaccard_join(texts)


def test_sample_corpus_clusters_match_reference_sql(spark, sample_archive):
    clusters_df = queries.near_duplicate_classes(spark, sample_archive)
    expected = run_sql(
        sample_archive, "documents", statements.NEAR_DUPLICATE_CLASSES_SQL
    )
    assert sorted(map(tuple, clusters_df.collect())) == expected


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"threshold": 1.1}, {"width": 0}]
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError, match="threshold"):
        cluster_by_jaccard(make_documents(spark, []), **options)
