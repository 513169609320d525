"""Detect license texts and notices in documents, ignoring case, punctuation and layout.

Each template is reduced to a few fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003),
which keeps the minimum hash in each sliding window of word trigrams. An inverted index maps a
document's trigrams to templates and alignment diagonals. Where enough fingerprints fall on nearby
diagonals, a banded local alignment determines which template words are present.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cabledger.llm.license_templates import TEMPLATES
from cabledger.llm.tasks import map_texts
from cabledger.llm.tokens import TokenizedTexts, plain_words

GRAM_WORDS = 3
WINNOW_WINDOW = 4
MIN_FINGERPRINT_SHARE = 0.1

# Maximum number of words inserted or deleted between two fingerprints of the same match.
ALIGNMENT_BAND = 12
MATCH_SCORE, EDIT_COST = 2, 1
PREFILTER_BITS = 18
OPENING_END_MARKER = "¶"
MATCH_SCHEMA = "start long, end long, license string, words int, coverage double"


class Match(NamedTuple):
    """A license match with its code point span, matched word count and template coverage."""

    start: int
    end: int
    license: str
    words: int
    coverage: float


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the position of the minimum hash in each ``window``, taking the rightmost on ties."""
    reversed_windows = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(
        np.arange(len(reversed_windows)) + window - 1 - reversed_windows.argmin(axis=1)
    )


def align(template: Sequence, text: Sequence, low: int, high: int) -> dict[int, int]:
    """Find the best Smith-Waterman local alignment on diagonals ``low`` through ``high``.

    Return a mapping from each matched word's position in the template to its position in the text.
    """
    cells: dict[tuple[int, int], tuple[int, tuple[int, int]]] = {}
    empty_cell = (0, None)
    for row, word in enumerate(template):
        for column in range(max(row + low, 0), min(row + high + 1, len(text))):
            diag, up, left = (row - 1, column - 1), (row - 1, column), (row, column - 1)
            if word == text[column]:
                cells[row, column] = cells.get(diag, empty_cell)[0] + MATCH_SCORE, diag
                continue
            score, prev_cell = max(
                (cells.get(pos, empty_cell)[0], pos) for pos in (diag, up, left)
            )
            if score > EDIT_COST:
                cells[row, column] = score - EDIT_COST, prev_cell
    alignment = {}
    cell = max(cells, key=lambda pos: cells[pos][0], default=None)
    while cell in cells:
        if template[cell[0]] == text[cell[1]]:
            alignment[cell[0]] = cell[1]
        cell = cells[cell][1]
    return alignment


@dataclass(frozen=True)
class _Template:
    license: str
    words: list[int]
    key_phrases: list[range]
    fingerprints: dict[int, int]
    whole_words: int

    @classmethod
    def parse(cls, name: str, text: str, full_text: str) -> _Template:
        words = TokenizedTexts.of([text], plain_words())
        if len(words.starts) < GRAM_WORDS:
            raise ValueError(f"a template of {name} has fewer than {GRAM_WORDS} words")
        phrase_spans = (match.span() for match in re.finditer(r"\{[^}]*\}", text))
        ngrams, _ = words.ngrams(GRAM_WORDS)
        # Keep more trigrams for short notices, or a single changed word could prevent a match.
        offsets = winnow(ngrams, min(WINNOW_WINDOW, len(ngrams) // 10 + 1))
        return cls(
            license=name,
            words=words.hashes().tolist(),
            key_phrases=[
                range(*np.searchsorted(words.starts, span)) for span in phrase_spans
            ],
            fingerprints=dict(zip(offsets.tolist(), ngrams[offsets].tolist())),
            whole_words=len(TokenizedTexts.of([full_text], plain_words()).starts),
        )

    def has_key_phrases(self, alignment: Mapping[int, int]) -> bool:
        return all(
            pos in alignment
            and alignment[pos] - pos == alignment[phrase[0]] - phrase[0]
            for phrase in self.key_phrases
            for pos in phrase
        )


def _chain_hits(
    hits: Sequence[tuple[int, int]], max_gap: int
) -> list[list[tuple[int, int]]]:
    """Group (text position, template offset) hits into collinear chains."""
    chains, active = [], []
    for position, offset in hits:
        active = [chain for chain in active if position - chain[-1][0] <= max_gap]
        drifts = [
            (abs(position - offset - chain[-1][0] + chain[-1][1]), i)
            for i, chain in enumerate(active)
            if chain[-1][0] < position and chain[-1][1] < offset
        ]
        drift, nearest_idx = min(drifts, default=(ALIGNMENT_BAND + 1, 0))
        if drift <= min(ALIGNMENT_BAND, max_gap // 2):
            active[nearest_idx].append((position, offset))
        else:
            chains.append([(position, offset)])
            active.append(chains[-1])
    return chains


def _remove_overlaps(matches: Sequence[Match]) -> list[Match]:
    """Resolve overlaps by keeping the highest ``words * coverage``, then sort by start offset."""
    covered = bytearray(max((match.end for match in matches), default=0))
    selected = []
    for match in sorted(
        matches, key=lambda match: (-match.words * match.coverage, match)
    ):
        if 1 not in covered[match.start : match.end]:
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            selected.append(match)
    return sorted(selected)


class LicenseIndex:
    """Inverted index from fingerprints to their positions in the templates."""

    def __init__(self, templates: Mapping[str, Sequence[str]], min_coverage: float):
        self.min_coverage = min_coverage
        self.templates = [
            _Template.parse(name, text, full_text)
            for name in templates
            for full_text in templates[name]
            for text in sorted({full_text, full_text.partition(OPENING_END_MARKER)[0]})
        ]
        self.places = defaultdict(list)
        for template_idx, template in enumerate(self.templates):
            for offset, fingerprint in template.fingerprints.items():
                self.places[fingerprint].append((template_idx, offset))
        self.sieve = np.zeros(1 << PREFILTER_BITS, bool)
        self.sieve[
            [fingerprint >> (64 - PREFILTER_BITS) for fingerprint in self.places]
        ] = True

    def _hits(
        self, words: TokenizedTexts
    ) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Map each (text, template) pair to the positions of their shared fingerprints in both."""
        ngrams, bounds = words.ngrams(GRAM_WORDS)
        candidates = np.flatnonzero(
            self.sieve[ngrams >> np.uint64(64 - PREFILTER_BITS)]
        )
        text_indices = np.searchsorted(bounds, candidates, side="right") - 1
        positions = candidates - bounds[text_indices] + words.bounds[text_indices]
        hits = defaultdict(list)
        for text_idx, position, ngram in zip(
            text_indices.tolist(), positions.tolist(), ngrams[candidates].tolist()
        ):
            for template_idx, offset in self.places.get(ngram, ()):
                hits[text_idx, template_idx].append((position, offset))
        return hits

    def _matches(self, words: TokenizedTexts) -> Iterator[tuple[int, Match]]:
        hashes = words.hashes()
        for (text_idx, template_idx), hits in self._hits(words).items():
            template = self.templates[template_idx]
            length = len(template.words)
            for chain in _chain_hits(hits, length):
                if len(chain) < MIN_FINGERPRINT_SHARE * len(template.fingerprints):
                    continue
                diagonals = [position - offset for position, offset in chain]
                margin = min(ALIGNMENT_BAND, length // 2)
                low = min(diagonals) - margin
                high = max(diagonals) + margin
                start, end = np.clip(
                    [low, high + length], *words.bounds[text_idx : text_idx + 2]
                ).tolist()
                window_hashes = hashes[start:end].tolist()
                alignment = align(
                    template.words, window_hashes, low - start, high - start
                )
                if len(
                    alignment
                ) / length >= self.min_coverage and template.has_key_phrases(alignment):
                    coverage = len(alignment) / template.whole_words
                    positions = [start + position for position in alignment.values()]
                    span = (
                        words.starts[min(positions)],
                        words.ends[max(positions)],
                    ) - words.text_starts[text_idx]
                    yield text_idx, Match(
                        *span.tolist(), template.license, len(alignment), coverage
                    )

    def scan(self, texts: Sequence[str]) -> list[list[Match]]:
        """Return the matches in each text, sorted by start offset."""
        matches_by_text = [[] for _ in texts]
        for text_idx, match in self._matches(TokenizedTexts.of(texts, plain_words())):
            matches_by_text[text_idx].append(match)
        return [_remove_overlaps(matches) for matches in matches_by_text]


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``, as :class:`Match` structs sorted by start.

    A match must cover at least ``min_coverage`` of a template, or of its opening section up to
    ``OPENING_END_MARKER``. The reported ``coverage`` is always relative to the full template, so it
    is lower when only the opening is present.

    Ties between overlapping matches are broken by start offset and then by license. Null and empty
    texts have no matches, and texts are never truncated. Duplicate rows and null ids are preserved,
    and empty input gives empty output. Other columns are not read, and no shuffle is needed.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("the least coverage lies above 0 and up to 1")
    index = docs.sparkSession.sparkContext.broadcast(
        LicenseIndex(templates, min_coverage)
    )
    schema = f"matches array<struct<{MATCH_SCHEMA}>>"
    return map_texts(
        docs.select("doc_id", "text"), lambda texts: [index.value.scan(texts)], schema
    )
