"""Masking personal data, and the terms that would give it away again.

The protected entities are the e-mail and IP addresses, card and phone numbers found in the corpus.
Masking one is not enough if a surname or a street beside it occurs with hardly anyone else. So, as
in C-sanitisation (Sánchez and Batet, 2016), a term's *disclosure* of an entity is the share of the
entity's information content that the term conveys::

    disclosure = PMI(entity; term) / IC(entity) = log(P(entity | term) / P(entity)) / -log P(entity)

Probabilities are shares of all documents. A term and an entity co-occur in a document that holds
both, however far apart. Two things keep the pairs few and lose none: entities that stand in just
the same texts, like the addresses of a directory, are judged as one, and no term is paired with an
entity that it is too frequent to reveal.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.llm.expressions import binary_search_floor, let, text_or_empty, total
from cabledger.llm.spans import (
    Detector,
    Excerpt,
    kind_label,
    masked,
    matches,
    drop_contained_spans,
    filter_by_kind,
    span,
    with_excerpts,
)
from cabledger.operators.saved import save

TERM_CHAR_CLASS = r"\p{L}\p{M}\p{N}"


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _extract_digits(match: Column) -> Column:
    return F.regexp_extract_all(match, F.lit("[0-9]"), 0).cast("array<int>")


def _is_card(match: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    checksum = total(F.transform(F.reverse(_extract_digits(match)), luhn_term))
    return F.size(_extract_digits(match)).between(16, 19) & (checksum % 10 == 0)


def _is_phone(match: Column) -> Column:
    return F.size(_extract_digits(match)).between(8, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep the search linear
# and prevent stack overflows on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)
ENTITY_KINDS = tuple(detector.kind for detector in DETECTORS)
GENERALISED, REMOVED = "generalised", "removed"


@dataclass(frozen=True)
class RedactionPolicy:
    """Disclosure risk thresholds at which a term is generalised or removed.

    A term must co-occur with the entity in at least ``min_texts`` distinct texts, because a single
    co-occurrence is not evidence, however often it is duplicated. ``broader_terms`` maps lowercase
    terms to their replacements; other terms generalise to ``[NUMBER]``, ``[NAME]`` or ``[TERM]``.
    """

    generalise_from: float = 0.8
    remove_from: float = 0.95
    min_texts: int = 2
    broader_terms: Mapping[str, str] = field(default_factory=dict)


def entity_spans(text: Column) -> Column:
    """Return the spans of all entities, ordered by kind and then start offset."""
    spans = F.concat(*(detector.spans(text) for detector in DETECTORS))
    return F.when(text.rlike("[0-9@]"), spans).otherwise(F.array())


def _distinct_terms(text: Column) -> Column:
    raw_terms = F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"[{TERM_CHAR_CLASS}]+"), 0)
    )
    return F.array_distinct(F.transform(raw_terms, lambda term: F.lower(term)))


def _text_key() -> Column:
    return F.unhex(F.md5(text_or_empty()))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text and ``entity``, with the text's row count as ``copies``."""
    text = text_or_empty()

    def build_entity_key(entity: Column, excerpt: Excerpt) -> Column:
        mention = F.lower(excerpt(entity["start"], entity["end"]))
        is_number = entity["kind"].isin("card", "phone")
        value = F.when(is_number, F.regexp_replace(mention, "[^0-9]", "")).otherwise(
            mention
        )
        return F.concat_ws(":", entity["kind"], value)

    def extract_entity_keys(entities: Column) -> Column:
        def build_distinct_keys(excerpt: Excerpt) -> Column:
            return F.array_distinct(
                F.transform(entities, lambda s: build_entity_key(s, excerpt))
            )

        return F.when(F.size(entities) > 0, with_excerpts(text, build_distinct_keys))

    return (
        docs.select("text", _text_key().alias("text_key"))
        .select(
            "text_key",
            F.explode(let(entity_spans(text), extract_entity_keys)).alias("entity"),
        )
        .groupBy("text_key", "entity")
        .agg(F.count("*").alias("copies"))
    )


def _filter_recurring_mentions(mentions: DataFrame, min_texts: int) -> DataFrame:
    """Keep entities in at least ``min_texts`` texts and add their document count, ``with_entity``.

    Entities with the same set of texts, compared by 128-bit digest, collapse to one representative.
    """
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "text_key")) for seed in range(2))
    )
    entities = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            F.count("*").alias("texts"),
            digest.alias("set"),
        )
        .filter(F.col("texts") >= min_texts)
        .groupBy("set", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("set")
    )
    return mentions.join(save(entities).as_lookup(), "entity")


def _disclosure_risk(cooccurrence_count: Column, doc_count: int) -> Column:
    # Add one so that the information content stays positive if an entity is in every document.
    information_content = F.log((doc_count + 1) / F.col("with_entity"))
    return 1 + F.log(cooccurrence_count / F.col("with_term")) / information_content


def _find_cooccurrences(
    docs: DataFrame, min_texts: int, is_candidate: Column
) -> DataFrame:
    """Return one row per distinct text, recurring ``entity`` and ``term`` that could reveal it."""
    mentions = save(
        _filter_recurring_mentions(save(_extract_mentions(docs)).rows, min_texts)
    )
    term = F.explode(_distinct_terms(text_or_empty())).alias("term")
    doc_frequencies = (
        docs.select(term)
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
        .filter(F.col("with_term") >= min_texts)
    )
    # Prune early: a term too frequent to reveal a text's most frequent entity reveals no other.
    max_entity_counts = mentions.rows.groupBy("text_key").agg(
        F.max("with_entity").alias("with_entity")
    )
    candidate_terms = (
        docs.select("text", _text_key().alias("text_key"))
        .join(save(max_entity_counts).as_lookup(), "text_key")
        .select("text_key", "with_entity", term)
        .join(save(doc_frequencies).as_lookup(), "term")
        .filter(is_candidate)
        .select("text_key", "term", "with_term")
        .distinct()
    )
    return (
        save(candidate_terms)
        .rows.join(mentions.as_lookup(), "text_key")
        .filter(is_candidate)
    )


def _classify_revealing_terms(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the ``verdicts``, sorted by term, for each ``text_key`` that has revealing terms."""
    doc_count = docs.count()
    risk_threshold = min(policy.generalise_from, policy.remove_from)
    risk_upper_bound = _disclosure_risk(F.least("with_entity", "with_term"), doc_count)
    cooccurrences = _find_cooccurrences(
        docs, policy.min_texts, risk_upper_bound >= risk_threshold
    )
    revealing_pairs = (
        cooccurrences.groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= policy.min_texts)
        .select(
            "entity",
            "term",
            _disclosure_risk(F.col("with_both"), doc_count).alias("disclosure"),
        )
        .filter(F.col("disclosure") >= risk_threshold)
    )
    verdict = F.when(F.max("disclosure") >= policy.remove_from, REMOVED).otherwise(
        GENERALISED
    )
    return (
        cooccurrences.join(save(revealing_pairs).as_lookup(), ["entity", "term"])
        .groupBy("text_key", "term")
        .agg(verdict.alias("verdict"))
        .groupBy("text_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("term", "verdict"))).alias("verdicts")
        )
    )


def _all_spans(text: Column, verdicts: Column) -> Column:
    def lookup_verdict(term: Column, sorted_terms: Column) -> Column:
        floor_entry = F.get(verdicts, binary_search_floor(sorted_terms, term))
        return let(
            floor_entry, lambda entry: F.when(entry["term"] == term, entry["verdict"])
        )

    def label_terms(sorted_terms: Column) -> Column:
        terms = matches(text, f"[{TERM_CHAR_CLASS}]+")
        return F.transform(
            terms,
            lambda match: span(
                match, lookup_verdict(F.lower(match["value"]), sorted_terms)
            ),
        )

    def filter_revealing(term_spans: Column) -> Column:
        return F.concat(
            filter_by_kind(term_spans, GENERALISED), filter_by_kind(term_spans, REMOVED)
        )

    def append_term_spans(entities: Column) -> Column:
        term_spans = drop_contained_spans(
            let(let(verdicts["term"], label_terms), filter_revealing), entities
        )
        return F.when(verdicts.isNull(), entities).otherwise(
            F.concat(entities, term_spans)
        )

    return let(entity_spans(text), append_term_spans)


def _replacement(
    broader_terms: Mapping[str, str], kind: Column, covered: Column
) -> Column:
    term_map = F.create_map(
        *(F.lit(part) for entry in broader_terms.items() for part in entry)
    )

    def generalise(term: Column) -> Column:
        placeholder = F.when(term.rlike(r"\p{N}"), "[NUMBER]").when(
            term.rlike(r"^\p{Lu}"), "[NAME]"
        )
        return F.coalesce(
            term_map.cast("map<string,string>")[F.lower(term)],
            placeholder,
            F.lit("[TERM]"),
        )

    generalised_term = let(covered, generalise)
    return F.when(kind == GENERALISED, generalised_term).otherwise(
        kind_label(kind, covered)
    )


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    with_spans: bool = True,
) -> DataFrame:
    """Mask PII in ``text``, optionally adding the masked ``spans`` as offsets into the original.

    Spans are ordered by kind (``ENTITY_KINDS``, then generalised and removed terms) and then by
    start offset. A term that reveals an entity is masked throughout every text containing both.
    Texts without an entity, including null and empty ones, are unchanged. Texts are scanned in full
    regardless of length. Duplicate rows are preserved, and empty input gives empty output. Only
    ``text`` is read; other columns pass through, except that ``with_spans`` overwrites an existing
    ``spans`` column.
    """
    verdicts = save(_classify_revealing_terms(docs.select("text"), policy)).as_lookup()
    text, spans = F.col("text"), F.col("spans")
    masked_text = masked(text, spans, partial(_replacement, policy.broader_terms))
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": masked_text
    }
    if with_spans:
        columns["spans"] = spans
    passthrough = F.struct("*").withField("text", F.lit(""))
    return (
        docs.select(passthrough.alias("row"), "text", _text_key().alias("text_key"))
        .join(verdicts, "text_key", "left")
        .withColumn("spans", _all_spans(text_or_empty(), F.col("verdicts")))
        .select(*(column.alias(name) for name, column in columns.items()))
    )
