"""Detection of keys and passwords using known patterns and randomness tests.

The tests in ``randomness`` assign a p-value to each token of at least 12 characters, the length of
the shortest known pattern. The Benjamini-Hochberg procedure then sets corpus-wide thresholds,
stratified by encoding and length band so that a large number of long words cannot hide the few keys
of another length. It runs on a histogram of the p-values that is aggregated map-side, so no text is
shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.llm.expressions import let, text_or_empty
from cabledger.llm.randomness import detect_encoding, ordinary_p_value
from cabledger.llm.spans import Detector, masked, matches, drop_contained_spans, span

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _assigns_long_value(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= 12


DETECTORS = (
    Detector("assign", ASSIGNMENT_PATTERN, _assigns_long_value, clues=(":", "=")),
    Detector("access", "AKIA[A-Z0-9]{14,}", clues=("AKIA",)),
    Detector("hex", "[0-9a-f]{16,}"),
)
KNOWN_KINDS = tuple(detector.kind for detector in DETECTORS)
RANDOM_KIND = "random"

CANDIDATE_PATTERN = r"[\w+/-]{12,}"
BANDS_PER_DOUBLING = 2

# Words are far more common below this length, so the length band that contains it is split here.
LONG_TOKEN_MIN_LENGTH = 20

# P-values are binned into log-scale grades. They are rounded up, so the binning is conservative.
GRADES_PER_HALVING = 8
MAX_GRADE = 64 * GRADES_PER_HALVING


def _score_tokens(text: Column) -> Column:
    """Return the non-decimal candidate tokens with their ``stratum`` and p-value ``grade``."""

    def score_token(token: Column) -> Column:
        p_value = ordinary_p_value(token["value"], token["encoding"])
        length_band = F.floor(F.log2(F.length(token["value"])) * BANDS_PER_DOUBLING)
        grade = F.least(
            F.floor(-F.log2(p_value) * GRADES_PER_HALVING), F.lit(MAX_GRADE)
        )
        stratum = F.concat_ws(
            "/",
            token["encoding"],
            length_band,
            F.length(token["value"]) >= LONG_TOKEN_MIN_LENGTH,
        )
        return token.withField("stratum", stratum).withField("grade", grade)

    candidates = F.transform(
        matches(text, CANDIDATE_PATTERN),
        lambda token: token.withField("encoding", detect_encoding(token["value"])),
    )
    return F.transform(
        F.filter(candidates, lambda token: token["encoding"] != "decimal"), score_token
    )


def compute_grade_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the lowest significant grade of each stratum that has one (at most ~500 entries)."""
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(F.desc("grade")))
    p_value = F.pow(F.lit(0.5), F.col("grade") / GRADES_PER_HALVING)
    critical_value = false_discovery_rate * rank / F.sum("count").over(stratum_window)
    thresholds = (
        docs.select(F.inline(_score_tokens(text_or_empty())))
        .groupBy("stratum", "grade")
        .count()
        .withColumn("is_discovery", p_value <= critical_value)
        .filter("is_discovery")
        .groupBy("stratum")
        .agg(F.min("grade"))
    )
    return dict(thresholds.collect())


def secret_spans(text: Column, thresholds: dict[str, int]) -> Column:
    """Return the spans of known-pattern matches and of random tokens not contained in them."""
    threshold_map = F.create_map(
        *(F.lit(part) for entry in sorted(thresholds.items()) for part in entry)
    )
    random_tokens = F.filter(
        _score_tokens(text),
        lambda token: token["grade"]
        >= threshold_map.cast("map<string,int>")[token["stratum"]],
    )
    random_spans = F.transform(
        random_tokens, lambda token: span(token, F.lit(RANDOM_KIND))
    )
    known_spans = F.concat(*(detector.spans(text) for detector in DETECTORS))
    spans_by_kind = let(
        known_spans,
        lambda spans: F.concat(spans, drop_contained_spans(random_spans, spans)),
    )
    keyed_spans = F.transform(
        spans_by_kind, lambda s, i: F.struct(s["start"], i, s.alias("span"))
    )
    return F.sort_array(keyed_spans)["span"]


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return ``doc_id``, ``spans`` (ordered by start, then kind) and ``masked_text`` per row.

    The kinds are ``assign``, ``access``, ``hex`` and ``random``, and spans of different kinds may
    overlap. Null or empty text has no spans and is unchanged. Texts are scanned in full regardless
    of length. Duplicate rows and null IDs are preserved, and empty input gives empty output. Other
    columns are not read.
    """
    spans = secret_spans(
        text_or_empty(), compute_grade_thresholds(docs, false_discovery_rate)
    )
    return docs.select("doc_id", "text", spans.alias("spans")).select(
        "doc_id", "spans", masked(F.col("text"), F.col("spans")).alias("masked_text")
    )
