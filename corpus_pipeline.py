"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.

The filters match on ``doc_id``, so rows with a null ID cannot be checked and are dropped. Null and
empty texts are evaluated like any other, but never count as duplicates. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.llm.decontamination import find_leaks
from cabledger.llm.jaccard_join import cluster_by_jaccard
from cabledger.llm.mixing import mix_sources, compute_temperature_weights
from cabledger.llm.personal_data import sanitise
from cabledger.llm.queries import read_table
from cabledger.llm.toxicity import fit_toxicity, score_toxicity
from cabledger.operators.saved import save


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    rejected_ids = save(rejected_df.select("doc_id")).as_lookup()
    valid_df = docs.filter(F.col("doc_id").isNotNull())
    return valid_df.join(
        rejected_ids, valid_df["doc_id"] == rejected_ids["doc_id"], "anti"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop all documents it flags."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_rejected(docs, score_toxicity(docs, model).filter("toxic"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster and deduplicate by ``doc_id``."""
    near_duplicates_df = cluster_by_jaccard(docs).filter(
        F.col("doc_id") != F.col("component_id")
    )
    canonical_df = _exclude_rejected(docs, near_duplicates_df)
    duplicates = save(
        docs.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if not duplicates.count:
        return canonical_df
    duplicate_ids = duplicates.as_lookup()
    deduped_df = canonical_df.join(duplicate_ids, "doc_id", "semi").dropDuplicates(
        ["doc_id"]
    )
    return canonical_df.join(
        duplicate_ids, canonical_df["doc_id"] == duplicate_ids["doc_id"], "anti"
    ).unionByName(deduped_df)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return _exclude_rejected(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked and ``n_chars`` counted anew."""
    masked_df = sanitise(docs, with_spans=False)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a training mixture, weighting each source by the square root of its size.

    The result has as many samples as there are documents, indexed by ``position``.
    """
    return mix_sources(docs, compute_temperature_weights(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = save(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.release()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
