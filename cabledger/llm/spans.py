"""Column expressions for finding, formatting and masking text spans.

A span is a struct of ``start``, ``end`` and ``kind``. Offsets are zero-based code point positions,
and ``end`` is exclusive.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabledger.llm.expressions import binary_search_floor, let, prefix_scan

CHUNK_CHARS = 256

Excerpt = Callable[[Column, Column], Column]
"""A function that returns the substring of a fixed text between a start and an end offset."""


def span(match: Column, kind: Column) -> Column:
    """Build a span from a match, or from any struct with ``start`` and ``end`` fields."""
    return F.struct(
        match["start"].alias("start"), match["end"].alias("end"), kind.alias("kind")
    )


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    Spark does not report match offsets, so they are computed as a cumulative sum of the lengths of
    the matches and the gaps between them. ``pattern`` must not match the empty string.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        match_structs = F.zip_with(
            values,
            prefix_scan(segment_lengths, operator.add),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(values) > 0, match_structs).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


@dataclass(frozen=True)
class Detector:
    """A regex for one kind of span, with a predicate that validates each match.

    Every match must contain one of the ``clues``, so texts with none skip the slower regex search.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = F.isnotnull
    clues: tuple[str, ...] = ("",)

    def spans(self, text: Column) -> Column:
        """Return spans of valid matches, ordered by start. Rejected matches are not rescanned."""
        valid_matches = F.filter(
            matches(text, self.pattern), lambda match: self.accepts(match["value"])
        )
        match_spans = F.transform(
            valid_matches, lambda match: span(match, F.lit(self.kind))
        )
        passes_prefilter = reduce(operator.or_, map(text.contains, self.clues))
        return F.when(passes_prefilter, match_spans).otherwise(F.array())


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def drop_contained_spans(spans: Column, other_spans: Column) -> Column:
    """Drop the spans that are fully contained in any of ``other_spans``."""

    def build_index(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        return F.struct(sorted_spans["start"].alias("starts"), max_ends.alias("reach"))

    def filter_uncontained(index: Column) -> Column:
        def is_uncontained(s: Column) -> Column:
            max_end = F.get(
                index["reach"], binary_search_floor(index["starts"], s["start"])
            )
            return F.coalesce(max_end < s["end"], F.lit(True))

        return F.filter(spans, is_uncontained)

    return let(let(F.sort_array(other_spans), build_index), filter_uncontained)


def with_excerpts(text: Column, body: Callable[[Excerpt], Column]) -> Column:
    """Return ``body(excerpt)``, where an excerpt's cost depends on its length, not its offset.

    ``substring`` scans code points from the start of the text, which is too slow to repeat for
    thousands of spans, so the text is split once into fixed-size chunks.
    """

    def apply_body(chunks: Column) -> Column:
        def excerpt(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                (offset / CHUNK_CHARS).cast("int") for offset in (start, end)
            )
            covering_chunks = F.transform(
                F.sequence(first_chunk, last_chunk), lambda i: F.get(chunks, i)
            )
            return F.substring(
                F.array_join(covering_chunks, ""), start % CHUNK_CHARS + 1, end - start
            )

        return body(excerpt)

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0), apply_body
    )


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def kind_label(kind: Column, covered: Column) -> Column:
    """Return the default placeholder for a masked span: its kind only, such as ``[EMAIL]``."""
    return F.concat(F.lit("["), F.upper(kind), F.lit("]"))


def masked(
    text: Column, spans: Column, label: Callable[[Column, Column], Column] = kind_label
) -> Column:
    """Replace each span with the result of calling ``label`` on its kind and the text it covers.

    Overlapping spans are merged and take the first span's label.
    """

    def replace_spans(
        sorted_spans: Column, max_ends: Column, excerpt: Excerpt
    ) -> Column:
        def build_segment(s: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            replacement = label(s["kind"], excerpt(s["start"], s["end"]))
            return F.when(
                s["start"] >= prev_end,
                F.concat(excerpt(prev_end, s["start"]), replacement),
            )

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: with_excerpts(
                text, partial(replace_spans, sorted_spans, max_ends)
            ),
        )

    return F.when(
        F.size(spans) > 0, let(F.sort_array(spans), mask_sorted_spans)
    ).otherwise(text)
