"""Vectorized tokenization of texts into flat arrays of code points, words and word n-grams.

``bounds`` is an offsets array: the elements of text i are ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

SEPARATOR = 0
RADIX = 0x9E3779B97F4A7C15

# Unicode has no letters beyond its first four planes.
LETTER_PLANES_END = 0x40000


@cache
def spaced_words() -> np.ndarray:
    """Return a translation table that lowercases A-Z and maps ASCII whitespace to ``SEPARATOR``."""
    table = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    table[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    table[list(b" \t\n\v\f\r")] = SEPARATOR
    return table


@cache
def plain_words() -> np.ndarray:
    """Return a translation table that case-folds Unicode letters, marks and numbers.

    All other code points map to ``SEPARATOR``.
    """
    table = np.full(sys.maxunicode + 1, SEPARATOR, dtype=np.uint32)
    word_chars = [
        c
        for c in map(chr, range(LETTER_PLANES_END))
        if unicodedata.category(c)[0] in "LMN"
    ]
    table[list(map(ord, word_chars))] = [ord(char.casefold()[0]) for char in word_chars]
    return table


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-text bounds, with a newline after each text."""
    encoded = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(encoded, np.uint32), sizes_to_bounds(
        [len(text) + 1 for text in texts]
    )


def sizes_to_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run containing each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


@cache
def _radix_powers(bits: int) -> tuple[np.ndarray, ...]:
    radices = RADIX, pow(RADIX, -1, 1 << 64)
    return tuple(np.cumprod(np.full(1 << bits, radix, np.uint64)) for radix in radices)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word spans for a batch of texts. ``starts`` and ``ends`` index the concatenated code points."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray
    prefix_sums: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], translation_table: np.ndarray) -> TokenizedTexts:
        """Tokenize texts, splitting on characters that ``translation_table`` maps to ``SEPARATOR``."""
        raw_codes, text_starts = code_points(texts)
        codes = translation_table.take(raw_codes)
        word_boundaries = np.flatnonzero(np.diff(codes != SEPARATOR, prepend=False))
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        prefix_sums = np.zeros(len(codes) + 1, np.uint64)
        powers, _ = _radix_powers(len(prefix_sums).bit_length())
        np.cumsum(codes * powers[: len(codes)], out=prefix_sums[1:])
        return cls(
            starts, ends, np.searchsorted(starts, text_starts), text_starts, prefix_sums
        )

    def hashes(self, prefix_len: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_len`` characters."""
        ends = (
            self.ends
            if prefix_len is None
            else np.minimum(self.ends, self.starts + prefix_len)
        )
        _, inverse_powers = _radix_powers(len(self.prefix_sums).bit_length())
        sums = self.prefix_sums[ends] - self.prefix_sums[self.starts]
        return mix64(sums * inverse_powers[self.starts])

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word n-gram hashes and their per-text bounds.

        A text with at least one but fewer than ``n`` words produces a single padded n-gram.
        """
        word_counts = np.diff(self.bounds)
        padded_starts = self.bounds[:-1] + np.arange(len(word_counts)) * n
        padded = np.zeros(len(self.starts) + (len(word_counts) + 1) * n, np.uint64)
        padded[concat_ranges(padded_starts, word_counts)] = self.hashes()
        ngram_hashes = padded[:-n].copy()
        for offset in range(1, n):
            ngram_hashes *= np.uint64(RADIX)
            ngram_hashes += padded[offset : offset - n]
        sizes = np.maximum(word_counts - n + 1, np.minimum(word_counts, 1))
        return mix64(
            ngram_hashes[concat_ranges(padded_starts, sizes)]
        ), sizes_to_bounds(sizes)


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct values in ascending order, with the updated bounds."""
    sorted_values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        sorted_values[start:end].sort()
    unique_indices = np.flatnonzero(
        run_starts(sorted_values, bounds_to_run_ids(bounds))
    )
    return sorted_values[unique_indices], np.searchsorted(unique_indices, bounds)
