"""Queries that run each corpus operator with production parameters on a folder of Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.llm import personal_data, secret_scan
from cabledger.llm.decontamination import find_leaks
from cabledger.llm.jaccard_join import cluster_by_jaccard
from cabledger.llm.license_scan import scan_licenses
from cabledger.llm.mixing import mix_sources, compute_temperature_weights
from cabledger.llm.quality_classifier import fit_quality, score_quality
from cabledger.llm.quality_rules import BASE_RULES, apply_rules
from cabledger.llm.spans import format_spans, filter_by_kind, span
from cabledger.llm.toxicity import fit_toxicity, score_toxicity
from cabledger.llm.warc.pages import archive_pages, list_pages
from cabledger.sources.scratch import create_scratch_folder

GOOD_QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _summarize_spans(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    spans = F.col("spans")
    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(spans, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.8 over five-word shingles."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, with the span and coverage of every match."""
    matches = F.col("matches")
    coverages = F.transform(matches, lambda match: F.round(match["coverage"], 3))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size(matches).cast("long").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct(matches["license"])), ",").alias(
            "licenses"
        ),
        format_spans(
            F.transform(matches, lambda match: span(match, match["license"]))
        ).alias("spans"),
        F.array_join(coverages, ",").alias("coverages"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files in the shared scratch folder and list the files' contents."""
    folder = str(create_scratch_folder(spark))
    archive_pages(read_table(spark, data_dir, "pages"), folder)
    return list_pages(spark, folder)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (
        (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document and list the matches as ``item_id:start:end``."""
    docs = read_table(spark, data_dir, "documents")
    spans = F.sort_array(
        F.collect_set(F.struct("start", "end", F.col("item_id").alias("kind")))
    )
    leaks = (
        find_leaks(docs, read_table(spark, data_dir, "benchmark"))
        .groupBy("doc_id")
        .agg(spans.alias("spans"), F.max("coverage").alias("coverage"))
    )
    joined = docs.select("doc_id").join(leaks, "doc_id", "left")
    return joined.select(
        "doc_id",
        F.col("spans").isNotNull().alias("contaminated"),
        F.zeroifnull(F.array_size("spans")).cast("long").alias("n_items"),
        F.zeroifnull("coverage").alias("coverage"),
        F.coalesce(format_spans(F.col("spans")), F.lit("")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, folds=3)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = F.col("toxic").cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "language"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it fails a base rule and whether all rules pass."""
    base_rules = F.lit([rule.name for rule in BASE_RULES])
    return apply_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document read order, weighting each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_temperature_weights(docs))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of known-pattern matches, plus all spans."""
    findings = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return _summarize_spans(findings, secret_scan.KNOWN_KINDS)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data: counts and a digest of the entities, and all spans."""
    findings = personal_data.sanitise(read_table(spark, data_dir, "documents"))
    return _summarize_spans(findings, personal_data.ENTITY_KINDS)


QUERIES = (
    near_duplicate_classes,
    license_findings,
    archived_pages,
    quality_scores,
    benchmark_leaks,
    rule_verdicts,
    toxicity_scores,
    source_mixture,
    secret_findings,
    personal_data_findings,
)
