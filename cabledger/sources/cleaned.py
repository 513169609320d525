"""Read and write cleaned partitions (``year=YYYY/month=M``), which keep their source file's schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.months import Month
from cabledger.operators.conform import conform_by_name, create_empty_df
from cabledger.schema import Schema
from cabledger.sources.files import Location, parquet_writer
from cabledger.sources.layouts import group_paths_by_schema
from cabledger.sources.partitions import PARTITION_SCHEMA, with_partition_columns

DATA_FILE_GLOB = "*.parquet"


def write_cleaned_month(rows: DataFrame, cleaned: Location, month: Month) -> None:
    """Overwrite only the given month's partition, even if ``rows`` is empty."""
    parquet_writer(rows).mode("overwrite").save(str(cleaned / month.folder))


def write_cleaned_history(rows: DataFrame, cleaned: Location) -> None:
    """Write multiple months of cleaned rows to a new partitioned dataset in one pass."""
    writer = parquet_writer(with_partition_columns(rows, "pickup_datetime"))
    writer.mode("errorifexists").partitionBy(*PARTITION_SCHEMA).save(str(cleaned))


def read_cleaned_months(
    cleaned: Location, months: Sequence[Month], schema: Schema
) -> DataFrame:
    """Read the given months, conformed to ``schema``. Missing or empty partitions yield no rows.

    Adds the ``year`` and ``month`` partition columns and ``opens_file``, which flags each file's first
    row. Spark cannot read files with conflicting types together, so there is one scan per schema.
    """
    schema = {**schema, **PARTITION_SCHEMA, "opens_file": "boolean"}
    folders = [cleaned / month.folder for month in sorted(set(months))]

    def scan(paths: list[str]) -> DataFrame:
        reader = cleaned.spark.read.options(
            basePath=str(cleaned), pathGlobFilter=DATA_FILE_GLOB
        )
        flagged = reader.parquet(*paths).withColumn(
            "opens_file", F.expr("_metadata.row_index = 0")
        )
        return conform_by_name(flagged, schema)

    scans = [scan(paths) for paths in group_paths_by_schema(folders, DATA_FILE_GLOB)]
    return reduce(DataFrame.union, scans or [create_empty_df(cleaned.spark, schema)])
