"""Helpers for reading the trip feed and running a stream over all available data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cabledger.operators.conform import standardize_columns
from cabledger.schema import LANDED_SCHEMA, to_ddl
from cabledger.sources.files import Location
from cabledger.sources.warehouse import Warehouse

FEED_SCHEMA = {**LANDED_SCHEMA, "file_month": "string"}

# By default, Spark ignores files more than a week older than the newest file it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def read_feed(input_dir: Location, max_batch_bytes: int = 256 * 1024**3) -> DataFrame:
    """Stream trip rows from the Parquet files that arrive in ``input_dir``.

    ``file_month`` may be a column in the files or a ``file_month=YYYY-MM`` partition directory.
    """
    reader = input_dir.spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, **ANY_FILE_AGE
    )
    return standardize_columns(
        reader.schema(to_ddl(FEED_SCHEMA)).parquet(str(input_dir))
    )


def for_each_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that checkpoints in the warehouse, next to the job's tables.

    Spark reruns an unfinished batch after a restart, so ``process_batch`` must be idempotent.
    """
    checkpoint_dir = warehouse.root / "stream_checkpoints" / job_name
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", str(checkpoint_dir)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the job last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
