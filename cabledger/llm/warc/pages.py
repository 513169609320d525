"""Write web pages to WARC files with payload deduplication, and list the archived pages."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.llm.tasks import prepare_executors
from cabledger.llm.warc.source import COLUMNS, WarcDataSource, build_schema
from cabledger.operators.saved import save

PAGE_ID_HEADER = "Page-ID"
HTTP_RESPONSE = "application/http; msgtype=response"
HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REGISTERED_SETTING = "spark.cabledger.warcRegistered"


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source with the session and enable filter pushdown."""
    prepare_executors(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    if not spark.conf.get(REGISTERED_SETTING, None):
        spark.dataSource.register(WarcDataSource)
        spark.conf.set(REGISTERED_SETTING, "true")


def read_warc(
    spark: SparkSession, path: str, columns: Collection[str] = COLUMNS
) -> DataFrame:
    """Read WARC records from a file, or recursively from all archives in a folder.

    Spark 4.1 retains only the filters most recently pushed down to a Python data source. An
    always-true predicate forces each query to push down its own filters. A query that scans the
    records twice, such as a union or self-join, must still call this function once per scan.
    """
    register(spark)
    schema = build_schema(dict.fromkeys([*columns, "content_length"]))
    records = spark.read.format("warc").schema(schema).load(path)
    return records.filter("content_length >= 0").select(*columns)


def _record_id(page_id: Column, digest: Column) -> Column:
    md5_hex = F.md5(F.concat_ws(":", page_id, digest))
    uuid3_substitution = (
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )
    return F.regexp_replace(md5_hex, *uuid3_substitution)


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 100) -> None:
    """Append one WARC record per (``page_id``, ``url``, ``html``) row to the archives in a folder.

    The payload is the full UTF-8 encoded HTML, or empty if the HTML is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a ``response``,
    and those with higher ids as ``revisit`` records that refer to it. Rows with a null id are always
    responses, and rows with a null URL have no target URI. Duplicate rows are preserved, and empty
    input creates the folder but writes no files. Other columns are not read.
    """
    register(pages.sparkSession)
    payload = (
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload")
    )
    page_id = F.col("page_id")
    digest = F.col("digest")
    payload_size = F.length("payload")
    hashed_pages = pages.select("page_id", "url", payload).withColumn(
        "digest", F.sha2("payload", 256)
    )
    duplicate_digests = save(
        hashed_pages.filter(payload_size >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .filter(F.col("first") < F.col("last"))
    )
    is_revisit = page_id > F.col("first")
    extra_headers = {
        PAGE_ID_HEADER: page_id.cast("string"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
    }
    records = hashed_pages.join(duplicate_digests.as_lookup(), "digest", "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page_id, digest).alias("record_id"),
        F.col("url").cast("string").alias("target_uri"),
        F.when(is_revisit, _record_id(F.col("first"), digest)).alias("refers_to"),
        F.concat(F.lit("sha256:"), digest).alias("payload_digest"),
        F.lit(HTTP_RESPONSE).alias("content_type"),
        F.map_from_arrays(
            F.lit(list(extra_headers)), F.array(*extra_headers.values())
        ).alias("headers"),
        F.format_string(HTTP_HEAD, payload_size).cast("binary").alias("http_head"),
        F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(folder)


def list_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Size and SHA-256 digest are recomputed from the stored payload. A revisit record reports the size
    and digest of the original response, with that response's page id in ``refers_to``.
    """
    page_id = F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id")
    responses = save(
        read_warc(spark, folder, ["record_type", "record_id", "headers", "payload"])
        .filter(F.col("record_type") == "response")
        .select(
            page_id,
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            "record_id",
        )
    ).rows
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = (
        read_warc(spark, folder, ["record_type", "refers_to", "headers"])
        .filter(F.col("record_type") == "revisit")
        .select(page_id, "record_type", F.col("refers_to").alias("record_id"))
        .join(save(originals).rows, "record_id", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("record_id")
