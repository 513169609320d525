"""Detect benchmark items in documents, including edited or partially quoted items.

Texts are normalised by lowercasing and collapsing each run of non-alphanumeric characters to one
space. A *passage* starts at every character of an item, and a document leaks an item if one of its
substrings is within a small edit distance of a passage.

By the q-gram lemma, a passage of m characters shares at least m + 1 - q (k + 1) of its q-grams with
a substring that is k edits away, and these lie on at most k + 1 neighbouring diagonals of the dot
plot. Shared q-grams are therefore counted in a sliding window over overlapping diagonal bands, and
only passages that reach this threshold are aligned (Rasmussen, Stoye and Myers, 2006). The same
bound on shorter q-grams first prunes candidates that only share a phrase. The filter has no false
negatives.

The benchmark is broadcast in blocks of bounded size, and the documents are scanned once per block.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.llm.tasks import map_texts, split_by_size
from cabledger.llm.tokens import (
    SEPARATOR,
    sizes_to_bounds,
    code_points,
    bounds_to_run_ids,
    plain_words,
    concat_ranges,
    run_starts,
)

GRAM_RADIX = np.uint32(0x9E3779B1)
SHORT_Q = 3
HITS_AT_ONCE = 1_000_000
CHARS_PER_BATCH = 100_000
ALIGNMENTS_PER_BATCH = 4096


@dataclass(frozen=True)
class MatchTolerance:
    """Leak thresholds: ``passage_chars`` of an item must match with at most ``edit_percent`` edits.

    Shorter items must match in full. Items below ``min_chars``, such as a bare "yes", are not
    evidence of a leak. The edit budget is capped so that at least one q-gram stays intact.
    """

    passage_chars: int = 80
    edit_percent: int = 10
    min_chars: int = 20
    q: int = 8

    def __post_init__(self):
        if not 1 <= self.q <= self.min_chars <= self.passage_chars:
            raise ValueError("1 <= q <= min_chars <= passage_chars must hold")

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance for passages of the given lengths."""
        return np.minimum(length * self.edit_percent // 100, length // self.q - 1)


class _NormalizedTexts:
    """Texts normalised for matching. ``origins`` maps positions back to the original offsets."""

    def __init__(self, texts: Sequence[str]):
        points, self._text_starts = code_points(texts)
        codes = plain_words().take(points)
        keep_mask = codes != SEPARATOR
        keep_mask[1:] |= codes[:-1] != SEPARATOR
        self._kept = np.flatnonzero(keep_mask)
        self.codes = codes[self._kept]
        self.bounds = np.searchsorted(self._kept, self._text_starts)

    def origins(self, text: np.ndarray, pos: np.ndarray) -> np.ndarray:
        clipped_pos = np.clip(pos, self.bounds[text], self.bounds[text + 1] - 1)
        return self._kept[clipped_pos] - self._text_starts[text]

    def gram_slots(self, q: int, bits: int) -> np.ndarray:
        num_grams = max(len(self.codes) - q + 1, 0)
        hashes = np.zeros(num_grams, np.uint32)
        for i in range(q):
            hashes += self.codes[i : i + num_grams]
            hashes *= GRAM_RADIX
        return hashes >> np.uint32(32 - bits)


class PassageIndex:
    """An inverted q-gram index over the passages in a block of benchmark items."""

    def __init__(self, items: Sequence[str], tolerance: MatchTolerance):
        normalized = _NormalizedTexts(items)
        q = tolerance.q
        self.q, self.codes = q, normalized.codes
        self.item_starts = normalized.bounds[:-1]
        self.item_chars = np.diff(normalized.bounds) - 1
        is_eligible = self.item_chars >= tolerance.min_chars
        self.width = np.minimum(self.item_chars, tolerance.passage_chars)
        self.budget = tolerance.edits(self.width)
        self.least_hits = self.width + 1 - q * (self.budget + 1)
        self.band = max(int(tolerance.edits(tolerance.passage_chars)), 1)

        num_grams = np.where(is_eligible, self.item_chars - q + 1, 0)
        offsets = concat_ranges(self.item_starts, num_grams)
        self.bits = min((32 * len(offsets) + 1).bit_length(), 23)
        slots = normalized.gram_slots(q, self.bits)[offsets]
        order = np.argsort(slots)
        self.gram_offsets = offsets[order]
        self.gram_items = bounds_to_run_ids(sizes_to_bounds(num_grams))[order]
        self.slot_bounds = sizes_to_bounds(
            np.bincount(slots, minlength=1 << self.bits)
        ).astype(np.int32)
        self.is_used = np.diff(self.slot_bounds) > 0

    def _hits(self, texts: _NormalizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hit positions and their index entries in overlapping batches of bounded size."""
        slots = texts.gram_slots(self.q, self.bits)
        pos = np.flatnonzero(self.is_used.take(slots))
        slots = slots[pos]
        starts = self.slot_bounds.take(slots)
        sizes = self.slot_bounds[1:].take(slots) - starts
        for start, end in split_by_size(sizes, HITS_AT_ONCE):
            batch = slice(
                start, np.searchsorted(pos, pos[end - 1] + self.width.max() + self.band)
            )
            yield np.repeat(pos[batch], sizes[batch]), concat_ranges(
                starts[batch], sizes[batch]
            )

    def _in_dense_bands(self, pos: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Prefilter hits by their count per item and band. Hash collisions can only overcount."""
        item = self.gram_items[entry]
        mask = (1 << (2 * len(pos)).bit_length()) - 1
        bucket = (
            (pos - self.gram_offsets[entry]) // self.band + item * int(GRAM_RADIX)
        ) & mask
        counts = np.bincount(bucket, minlength=mask + 1)
        adjacent_counts = np.maximum(counts[bucket - 1], counts[(bucket + 1) & mask])
        return counts[bucket] + adjacent_counts >= self.least_hits[item]

    def _runs(
        self, texts: _NormalizedTexts, pos: np.ndarray, entry: np.ndarray
    ) -> np.ndarray:
        """Find runs of consecutive passages that meet the q-gram threshold within a band.

        Return rows of (text, item, lowest diagonal of the band, first passage, passage count).
        """
        item, offset = self.gram_items[entry], self.gram_offsets[entry]
        text = np.searchsorted(texts.bounds, pos, side="right") - 1
        strip = (pos - offset) // self.band
        # A band is two strips of diagonals wide, so each hit counts in two bands.
        hits = np.hstack([[offset, strip - shift, text, item] for shift in (0, 1)])
        offset, strip, text, item = hits[:, np.lexsort(hits[:3])]
        band = np.cumsum(run_starts(text, strip, item))

        # Passages starting in [start, end) contain a hit and enough of the hits that follow it.
        last_hit = np.arange(len(band)) + self.least_hits[item] - 1
        item_start = self.item_starts[item]
        width = self.width[item]
        start = np.maximum(
            offset.take(last_hit, mode="clip") + self.q - width, item_start
        )
        end = np.minimum(offset, item_start + self.item_chars[item] - width) + 1
        in_band = (last_hit < len(band)) & (band.take(last_hit, mode="clip") == band)
        valid_idx = np.flatnonzero(in_band & (start < end))

        is_run_start = run_starts(band[valid_idx])
        is_run_start[1:] |= start[valid_idx[1:]] > end[valid_idx[:-1]]
        first = valid_idx[is_run_start]
        last = valid_idx[np.roll(is_run_start, -1)]
        ranges = start[first], end[last] - start[first]
        return np.column_stack(
            [text[first], item[first], strip[first] * self.band, *ranges]
        )

    def _with_short_grams(
        self, texts: _NormalizedTexts, runs: np.ndarray
    ) -> np.ndarray:
        """Return (text, item, diagonal, start) rows for passages sharing enough short q-grams."""
        _, item, diagonal, start, counts = runs.T
        q = min(SHORT_Q, self.q)
        sizes = counts + self.width[item] - 1
        offsets = concat_ranges(start, sizes)
        codes = self.codes[offsets]
        pos = offsets + np.repeat(diagonal, sizes)
        is_hit = np.zeros(len(codes) - q + 1, bool)
        for shift in range(2 * self.band):
            char_matches = texts.codes.take(pos + shift, mode="clip") == codes
            is_hit |= reduce(
                np.logical_and, (char_matches[i : i + len(is_hit)] for i in range(q))
            )

        run = bounds_to_run_ids(sizes_to_bounds(counts))
        cum_hits = sizes_to_bounds(is_hit)
        window = concat_ranges(sizes_to_bounds(sizes)[:-1], counts)
        num_grams = self.width[item[run]] - q + 1
        keep_mask = (
            cum_hits[window + num_grams] - cum_hits[window]
            >= num_grams - q * self.budget[item[run]]
        )
        return np.column_stack([runs[run[keep_mask], :3], offsets[window[keep_mask]]])

    def _regions(self, texts: _NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield the candidate passages and bands to align, in batches of bounded size."""
        for pos, entry in self._hits(texts):
            is_dense = self._in_dense_bands(pos, entry)
            runs = self._runs(texts, pos[is_dense], entry[is_dense])
            for start, end in split_by_size(
                runs[:, -1] + self.width.max(), CHARS_PER_BATCH
            ):
                regions = self._with_short_grams(texts, runs[start:end])
                for offset in range(0, len(regions), ALIGNMENTS_PER_BATCH):
                    yield regions[offset : offset + ALIGNMENTS_PER_BATCH]

    def _align(self, texts: _NormalizedTexts, regions: np.ndarray) -> np.ndarray:
        """Return (text, item, passage, edits, start, end) for regions within the edit budget."""
        text, item, diagonal, passage = regions.T
        width = self.width[item]
        band_width = 2 * self.band
        origin = passage + diagonal
        pos = origin + np.arange(width.max() + band_width)[:, None]
        in_bounds = (pos >= texts.bounds[text]) & (pos < texts.bounds[text + 1] - 1)
        chars = np.where(
            in_bounds, texts.codes.take(pos, mode="clip"), np.iinfo(np.uint32).max
        )

        gaps = [1 << power for power in range((band_width - 1).bit_length())]
        costs = np.zeros(
            (band_width, len(regions)), np.min_scalar_type(width.max() + band_width)
        )
        for row in range(width.max()):
            new_costs = costs + (
                chars[row : row + band_width]
                != self.codes.take(passage + row, mode="clip")
            )
            np.minimum(new_costs[:-1], costs[1:] + 1, out=new_costs[:-1])
            for gap in gaps:
                np.minimum(new_costs[gap:], new_costs[:-gap] + gap, out=new_costs[gap:])
            np.copyto(costs, new_costs, where=row < width)
        edits = costs.min(axis=0)
        end = origin + width + costs.argmin(axis=0)
        span = texts.origins(text, end - width), texts.origins(text, end)
        return np.column_stack([text, item, passage, edits, *span])[
            edits <= self.budget[item]
        ]

    def search(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return each text's leaks as (item index, start, end, edits, coverage) tuples."""
        normalized = _NormalizedTexts(texts)
        batch_matches = [
            _select_best_matches(self._align(normalized, regions))
            for regions in self._regions(normalized)
        ]
        matches = _select_best_matches(
            np.concatenate([np.empty((0, 6), np.int64), *batch_matches])
        )
        group_starts = np.flatnonzero(run_starts(matches[:, 0], matches[:, 1]))
        leaks = [[] for _ in texts]
        for start, end in pairwise([*group_starts, len(matches)]):
            text, item = matches[start, :2]
            passages, edits, starts, ends = matches[start:end, 2:].T
            covered = (
                self.width[item] + np.minimum(np.diff(passages), self.width[item]).sum()
            )
            span = int(starts.min()), int(ends.max())
            leaks[text].append(
                (item, *span, int(edits.min()), covered / self.item_chars[item])
            )
        return leaks


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    """Keep the earliest match with the fewest edits per (text, item, passage), in key order."""
    sorted_matches = matches[np.lexsort(matches.T[::-1])]
    return sorted_matches[run_starts(*sorted_matches.T[:3])]


def _search_block(
    texts: DataFrame, items: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    block = items.collect()
    index = PassageIndex([item.text for item in block], tolerance)
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (index, [item.item_id for item in block])
    )

    def search(chunk: list[str]) -> list:
        index, ids = broadcast.value
        return [
            [
                [(ids[item], *rest) for item, *rest in leaks]
                for leaks in index.search(chunk)
            ]
        ]

    id_field = items.schema["item_id"].simpleString()
    schema = f"leaks array<struct<{id_field}, start long, end long, edits int, coverage double>>"
    return map_texts(texts, search, schema).select("doc_id", F.inline("leaks"))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    ``start`` and ``end`` are code point offsets spanning the best match of every matched passage,
    accurate to within its edit distance; ties go to the earliest match. ``edits`` is the minimum
    edit distance of any passage, and ``coverage`` is the fraction of the item that they cover.

    Null or empty texts and items never match, and long ones are not truncated. Duplicate documents
    produce duplicate rows, items are deduplicated, and null ids are preserved. The result is empty
    if either input is empty. Other columns are not read.
    """
    items = (
        benchmark.select("item_id", "text").filter(F.col("text").isNotNull()).distinct()
    )
    num_blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    texts = docs.select("doc_id", "text")
    leak_dfs = [
        _search_block(texts, items.filter(block_id == n), tolerance)
        for n in range(num_blocks)
    ]
    return reduce(lambda acc, df: acc.union(df), leak_dfs)
