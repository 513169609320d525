"""Heuristic text quality filters: a table of thresholds compiled into a single projection.

Words are split on ASCII whitespace and lines on ``\\n``. Applying the rules requires no shuffle and
no UDFs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.llm.expressions import let, text_or_empty, total
from cabledger.llm.stop_words import ALL_STOP_WORDS

REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count, or on that count as a percentage of the ``per`` count.

    The rule is skipped when ``per`` is below ``evidence``, as ratios over small counts are noisy.
    """

    name: str
    count: str
    per: str | None = None
    low: float = 0
    high: float = inf
    evidence: int = 1

    def is_broken(self, counts: Column) -> Column:
        """Check whether a struct of counts violates the bounds."""
        if self.per is None:
            return ~counts[self.count].between(self.low, self.high)
        denominator = counts[self.per]
        in_range = (100 * counts[self.count]).between(
            self.low * denominator, self.high * denominator
        )
        return (denominator >= self.evidence) & ~in_range


BASE_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeated_passages", "n_repeat_words", per="n_words", high=20),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", low=200, high=1200),
    Rule("symbols", "n_symbols", per="n_words", high=10),
    Rule("capitals", "n_capitals", per="word_chars", high=40),
    Rule("stop_words", "n_stop_words", per="n_words", low=3, evidence=50),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=30, evidence=4),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=90, evidence=4),
    Rule("cut_off_lines", "n_cut_off_lines", per="n_lines", high=30, evidence=4),
)


def _duplicate_window_starts(windows: Column) -> Column:
    """Return the positions of windows that occur more than once, in ascending order.

    Numbers sort several times faster than structs, so each window is encoded as a hash with its
    position in the low bits. Sorting makes equal windows adjacent; neighbours are compared in full.
    """

    def sort_starts_by_hash(mask: Column) -> Column:
        sort_keys = F.transform(
            windows,
            lambda window, i: F.xxhash64(window).bitwiseOR(mask).bitwiseXOR(mask - i),
        )
        return F.transform(
            F.sort_array(sort_keys), lambda key: key.bitwiseAND(mask).cast("int")
        )

    def find_duplicates(starts_by_hash: Column) -> Column:
        def has_duplicate(start: Column, i: Column) -> Column:
            prev_window, next_window = (
                windows[F.get(starts_by_hash, i + offset)] for offset in (-1, 1)
            )
            return (windows[start] == prev_window) | (windows[start] == next_window)

        return F.sort_array(F.filter(starts_by_hash, has_duplicate))

    position_mask = (
        F.pow(F.lit(2), F.ceil(F.log2(F.size(windows) + 1))).cast("long") - 1
    )
    return let(let(position_mask, sort_starts_by_hash), find_duplicates)


def _count_words_in_repeats(windows: Column) -> Column:
    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return total(F.transform(starts, count_newly_covered))

    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats, let(_duplicate_window_starts(windows), count_covered_words)
    ).otherwise(0)


def _windows(words: Column) -> Column:
    def build_window(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    last_start = F.size(words) - REPEAT_WINDOW
    return F.when(
        last_start >= 0, F.transform(F.sequence(F.lit(0), last_start), build_window)
    ).otherwise(F.array())


def _is_bullet(line: Column) -> Column:
    return F.left(F.ltrim(line), F.lit(2)).isin("- ", "* ", "• ")


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line)
    return trimmed.endswith("...") | trimmed.endswith("…")


def text_counts(text: Column, stop_words: Sequence[str] = ALL_STOP_WORDS) -> Column:
    """Return a struct of all counts that rules can reference. Blank lines are not counted.

    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by five-word windows that occur more than once, including the first occurrence.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts_by_name = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(_windows(words), _count_words_in_repeats),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(list(stop_words)))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(F.filter(lines, _is_bullet)),
            "n_cut_off_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts_by_name.items())
        )

    words_and_lines = F.struct(
        F.array_remove(F.split(text, r"\s+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    return let(
        words_and_lines, lambda parts: build_counts(parts["words"], parts["lines"])
    )


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the :func:`text_counts`, ``broken_rules`` (names) and ``kept`` per row.

    Null or empty text has zero counts. Each row is evaluated independently on its full text, so
    duplicate rows and null IDs are preserved, and empty input gives empty output. Other columns are
    not read.
    """
    counts = F.col("counts")
    violations = [F.when(rule.is_broken(counts), rule.name) for rule in rules]
    broken_rules = F.array_compact(F.array(*violations).cast("array<string>"))
    return docs.select(
        "doc_id", text_counts(text_or_empty(), stop_words).alias("counts")
    ).select(
        "doc_id",
        "counts.*",
        broken_rules.alias("broken_rules"),
        (F.size(broken_rules) == 0).alias("kept"),
    )
