"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets.
2. Shuffle the PartEnum signatures of all sets once to find the shared signatures.
3. Re-read only the sets with enough shared signatures, and use their rarest signatures as probes.
4. Group sets connected by probes into blocks of bounded size. Two blocks that share a probe form a
   *tile*. Each task intersects the sets in a tile and emits one row per set rather than per pair.
   Every pair belongs to a single tile, and large near-duplicate clusters span many tiles.
5. Compute connected components over the links found in the tiles.

Shingles are compared by 64-bit hashes and sets by 128-bit digests.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.llm.components import connected_components
from cabledger.llm.expressions import text_or_empty
from cabledger.llm.partenum import PartEnum
from cabledger.llm.shared_keys import PACKED_SCHEMA, key_bits, pack, find_shared_keys
from cabledger.llm.tasks import to_list_array, map_texts, iter_text_chunks
from cabledger.llm.tokens import TokenizedTexts, distinct, spaced_words
from cabledger.operators.saved import MaterializedResult, save

# Target block size in shingles. Each set adds a fixed overhead, which also bounds sets per block.
BLOCK_LOAD = 500_000
SET_LOAD = 1000
MATRIX_CELLS = 1_000_000


class _ShingleSets:
    """The shingle sets of a chunk of texts. A set's ``tag`` is the first half of its digest."""

    def __init__(self, texts: list[str], width: int):
        self.shingles, self.bounds = distinct(
            *TokenizedTexts.of(texts, spaced_words()).ngrams(width)
        )
        self.contents = [
            self.shingles[a:b].tobytes() for a, b in pairwise(self.bounds.tolist())
        ]
        self.digests = [
            blake2b(content, digest_size=16).digest() for content in self.contents
        ]
        self.tags = np.frombuffer(b"".join(self.digests), np.int64)[::2]


def _summarize_shingle_sets(
    texts_df: DataFrame, scheme: PartEnum, width: int
) -> DataFrame:
    def summarize_chunk(chunk: list[str]) -> tuple:
        sets = _ShingleSets(chunk, width)
        min_shared = scheme.sign(sets.shingles, sets.bounds).least_shared(len(chunk))
        return sets.digests, sets.tags, np.diff(sets.bounds), min_shared

    schema = "digest binary, tag long, n_shingles long, least_shared long"
    return map_texts(texts_df, summarize_chunk, schema).distinct()


def _find_shared_signatures(
    texts_df: DataFrame, scheme: PartEnum, width: int
) -> DataFrame:
    def iter_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, chunk in iter_text_chunks(batches):
            sets = _ShingleSets(chunk, width)
            signatures = scheme.sign(sets.shingles, sets.bounds)
            non_empty = ~signatures.is_empty
            yield signatures.values[non_empty], sets.tags[signatures.sets()[non_empty]]

    packed_df = texts_df.select("text").mapInArrow(
        lambda batches: pack(iter_signatures(batches)), PACKED_SCHEMA
    )
    return find_shared_keys(packed_df).toDF("signature", "tag")


def _find_candidates(sets_df: DataFrame, shared_df: DataFrame) -> MaterializedResult:
    """Return sets with enough shared signatures for a match, plus those signatures' frequencies."""
    frequent_signatures = save(
        shared_df.groupBy("signature").count().filter(F.col("count") > 2)
    )
    frequency = F.coalesce("count", F.lit(2)).alias("frequency")
    signatures_by_tag_df = (
        shared_df.join(frequent_signatures.rows, "signature", "left")
        .groupBy("tag")
        .agg(F.collect_set(F.struct("signature", frequency)).alias("shared"))
    )
    candidates = save(
        sets_df.join(signatures_by_tag_df, "tag", "left")
        .filter(F.zeroifnull(F.array_size("shared")) >= F.col("least_shared"))
        .select("doc_id", "digest", "copies", "n_shingles", "shared")
    )
    frequent_signatures.release()
    return candidates


def _build_probe_sets(
    texts_df: DataFrame, candidates_df: DataFrame, scheme: PartEnum, width: int
) -> DataFrame:
    """Return candidates with their ``shingles`` and the ``probes`` that another set may share."""

    def select_probes(chunk: list[str], shared: pa.ListArray) -> tuple:
        sets = _ShingleSets(chunk, width)
        signatures = scheme.sign(sets.shingles, sets.bounds)
        keys, counts = (
            np.append(column.to_numpy(), -1) for column in shared.flatten().flatten()
        )
        order = np.argsort(keys)
        key_idx = order[
            np.searchsorted(keys[order], signatures.values, side="right") - 1
        ]
        frequencies = np.where(keys[key_idx] == signatures.values, counts[key_idx], 1)
        frequencies[signatures.is_empty] = np.iinfo(np.int64).max
        is_probe = signatures.probes(frequencies) & (frequencies > 1)
        bounds = np.searchsorted(signatures.sets()[is_probe], np.arange(len(chunk) + 1))
        return (
            sets.digests,
            sets.contents,
            to_list_array(signatures.values[is_probe], bounds),
        )

    candidate_ids_df = save(candidates_df.select("doc_id")).as_lookup()
    candidate_texts_df = (
        texts_df.join(candidate_ids_df, "doc_id", "semi")
        .distinct()
        .join(candidates_df, "doc_id")
    )
    return (
        map_texts(
            candidate_texts_df,
            select_probes,
            "found binary, shingles binary, probes array<long>",
            ["shared"],
        )
        .filter((F.col("found") == F.col("digest")) & (F.size("probes") > 0))
        .drop("found")
    )


def _assign_blocks(probe_sets_df: DataFrame, doc_probes_df: DataFrame) -> DataFrame:
    """Assign sets connected by probes to the same ``block``, salting oversized components."""
    edges = save(doc_probes_df.select("doc_id", "first_holder").distinct())
    roots_df = connected_components(edges.rows, edges.count).toDF("doc_id", "root")
    components_df = probe_sets_df.join(roots_df, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("family")
    )
    n_blocks = F.ceil(F.sum(F.col("n_shingles") + SET_LOAD) / BLOCK_LOAD).alias("parts")
    oversized = save(
        components_df.groupBy("family").agg(n_blocks).filter(F.col("parts") > 1)
    )
    block = F.xxhash64("family", F.pmod(F.xxhash64("doc_id"), F.col("parts"))).alias(
        "block"
    )
    return components_df.join(oversized.as_lookup(), "family", "left").select(
        "doc_id", block
    )


def _assign_tiles(probe_sets_df: DataFrame) -> DataFrame:
    """Return each set and its ``block``, once per tile (a ``first``, ``second`` block pair).

    A set is assigned only to tiles whose other block contains one of its probes.
    """
    probes_df = probe_sets_df.select("doc_id", F.explode("probes").alias("probe"))
    shared_probes = save(
        probes_df.groupBy("probe")
        .agg(F.min("doc_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    doc_probes_df = probes_df.join(shared_probes.rows, "probe")
    blocks_df = save(
        doc_probes_df.select("doc_id", "probe").join(
            _assign_blocks(probe_sets_df, doc_probes_df), "doc_id"
        )
    ).rows
    other_blocks_df = blocks_df.select(
        "probe", F.col("block").alias("other")
    ).distinct()
    tile_key = F.least("block", "other").alias("first"), F.greatest(
        "block", "other"
    ).alias("second")
    return (
        blocks_df.join(save(other_blocks_df).rows, "probe")
        .select("doc_id", "block", *tile_key)
        .distinct()
    )


def intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of common elements."""
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sizes = np.zeros((len(left), len(right)), np.int64)

    def build_incidence(sets: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(sets), len(columns)), np.float32)
        for row, elements in zip(matrix, sets):
            in_range = elements[(elements >= columns[0]) & (elements <= columns[-1])]
            idx = np.searchsorted(columns, in_range)
            row[idx[columns[idx] == in_range]] = 1
        return matrix

    step = max(1, MATRIX_CELLS // max(sizes.shape))
    for start in range(0, len(common), step):
        columns = common[start : start + step]
        sizes += (
            build_incidence(left, columns) @ build_incidence(right, columns).T
        ).astype(np.int64)
    return sizes


def _label_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest node index in its connected component."""
    roots = np.arange(count)
    while not np.array_equal(roots[src], roots[dst]):
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the linked document count and local component root of each linked set in a tile."""
    rows = sorted({row["digest"]: row for row in tile.to_pylist()}.items())
    digests = pa.array([digest for digest, _ in rows], pa.binary())
    sets = [np.frombuffer(row["shingles"], np.uint64) for _, row in rows]
    sizes = np.array([*map(len, sets)])
    copies = np.array([row["copies"] for _, row in rows])
    left = np.flatnonzero([row["block"] == row["first"] for _, row in rows])
    right = np.flatnonzero([row["block"] == row["second"] for _, row in rows])
    intersection = intersection_sizes([sets[i] for i in left], [sets[i] for i in right])
    union = sizes[left, None] + sizes[right] - intersection
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    left_idx, right_idx = np.nonzero(
        np.triu(is_similar, 1) if left[0] == right[0] else is_similar
    )
    src, dst = left[left_idx], right[right_idx]

    links = np.zeros(len(rows), np.int64)
    np.add.at(links, src, copies[dst])
    np.add.at(links, dst, copies[src])
    roots = digests.take(_label_components(len(rows), src, dst))
    return pa.table({"digest": digests, "relative": roots, "links": links}).filter(
        links > 0
    )


def _find_similarity_links(probe_sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    schema = "digest binary, relative binary, links long"
    return (
        probe_sets_df.select("doc_id", "digest", "copies", "shingles")
        .join(_assign_tiles(probe_sets_df), "doc_id")
        .groupBy("first", "second")
        .applyInArrow(lambda tile: _link_tile(tile, threshold), schema)
    )


def _assign_components(sets_df: DataFrame, links: MaterializedResult) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each ``digest`` with duplicates or links."""
    edges_df = links.rows.select("digest", "relative")
    roots_df = connected_components(edges_df, links.count).toDF("digest", "root")
    link_counts_df = links.rows.groupBy("digest").agg(F.sum("links").alias("links"))
    n_links = F.zeroifnull("links") + F.col("copies") - 1
    linked_df = save(
        sets_df.join(link_counts_df, "digest", "left")
        .join(roots_df, "digest", "left")
        .select(
            "digest",
            "doc_id",
            n_links.alias("n_links"),
            F.nvl("root", "digest").alias("root"),
        )
        .filter(F.col("n_links") > 0)
    ).rows
    component_ids = save(
        linked_df.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return linked_df.join(component_ids.rows, "root").select(
        "digest", "component_id", "n_links"
    )


def cluster_by_jaccard(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Text is split on ASCII whitespace, and A-Z is lowercased. A document's shingle set contains its
    distinct n-grams of ``width`` words, or a single shingle of all its words if it is shorter. Two
    documents are linked if their Jaccard similarity is at least ``threshold``. ``n_links`` is the
    number of directly linked documents, and ``component_id`` is the smallest id in the connected
    component, including the document's own.

    Null texts and texts without words have an empty set and no links. Texts are never truncated.
    Rows with a null id are dropped, rows with the same id and set are deduplicated, and empty input
    gives empty output. Other columns are not read. Texts are scanned three times, so pass
    materialized input.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold lies above 0 and up to 1, and a shingle has words"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts_df = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", text_or_empty().alias("text")
    )

    summaries = save(
        _summarize_shingle_sets(texts_df, PartEnum(exact_threshold), width),
        shingles=F.sum("n_shingles"),
    )
    sets_df = (
        summaries.rows.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "tag", "n_shingles", "least_shared")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    scheme = PartEnum(
        exact_threshold,
        key_bits(int((summaries.figures["shingles"] or 0) / exact_threshold**2)),
    )
    shared_signatures = save(_find_shared_signatures(texts_df, scheme, width))
    candidates = _find_candidates(sets_df, shared_signatures.rows)
    shared_signatures.release()
    probe_sets = save(_build_probe_sets(texts_df, candidates.rows, scheme, width))
    candidates.release()
    links = save(_find_similarity_links(probe_sets.rows, exact_threshold))
    probe_sets.release()

    return summaries.rows.join(
        _assign_components(sets_df, links), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )
