"""Ingest monthly files as they arrive in the landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cabledger.plans.ingest import ingest_pending_files
from cabledger.plans.runs import run_arrivals
from cabledger.sources.files import Location
from cabledger.sources.landing import FILE_NAME_PATTERN, LandedFile
from cabledger.sources.warehouse import Warehouse
from cabledger.streaming.runner import ANY_FILE_AGE, for_each_batch

FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def stream_landed_file_names(landing: Location) -> DataFrame:
    """Stream the ``name`` of each landed file without reading its contents.

    Streaming the rows would require a fixed schema, but the files are subject to schema drift.
    """
    return (
        landing.spark.readStream.format("binaryFile")
        .schema(FILE_LISTING_SCHEMA)
        .options(recursiveFileLookup=True, pathGlobFilter="*.parquet", **ANY_FILE_AGE)
        .load(str(landing))
        .select(
            F.regexp_extract("path", f"/({FILE_NAME_PATTERN})(/[^/]+)?$", 1).alias(
                "name"
            )
        )
        .filter("name <> ''")
    )


def watch_landing(
    warehouse: Warehouse, landing: Location, marts: bool = True
) -> DataStreamWriter:
    """Ingest each incoming file unless the same or a newer revision of its month is already loaded.

    If ``marts`` is true, also rebuild those months in the fact and summary tables and run the
    data quality checks.
    """

    def ingest_batch(file_names_df: DataFrame, _batch_id: int) -> None:
        files = [
            LandedFile.named(row.name) for row in file_names_df.distinct().collect()
        ]
        if not marts:
            ingest_pending_files(warehouse, landing, files)
        elif files:
            run_arrivals(warehouse, landing, files)

    return for_each_batch(
        stream_landed_file_names(landing), warehouse, "landing", ingest_batch
    )
