"""Replay an archive through a streaming job, simulating incremental file arrival."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cabledger.schema import LANDED_COLUMN_NAMES
from cabledger.sources.files import Location, WorkFolder, parquet_writer
from cabledger.sources.scratch import create_scratch_folder
from cabledger.sources.warehouse import Warehouse
from cabledger.streaming.feeds import FeedJob
from cabledger.streaming.runner import run_available_now, read_feed


def in_order(names: Sequence[str], num_batches: int) -> list[Sequence[str]]:
    """Split ``names`` into consecutive batches of roughly equal size."""
    bounds = [len(names) * i // num_batches for i in range(num_batches + 1)]
    return [names[start:end] for start, end in zip(bounds, bounds[1:])]


def replay_files(
    staging_dir: WorkFolder,
    batches: Sequence[Sequence[str]],
    build_writer: Callable[[Location], DataStreamWriter],
) -> None:
    """Move each batch into a scratch input directory, then resume the job from its checkpoint."""
    with create_scratch_folder(staging_dir.spark) as input_dir:
        for names in batches:
            for name in names:
                (staging_dir / name).move_to(input_dir / name)
            run_available_now(build_writer(input_dir))


def replay_rows(
    warehouse: Warehouse, archived_df: DataFrame, job: FeedJob, num_batches: int = 3
) -> DataFrame:
    """Replay archived rows through a job in batches, in file order, and return its result."""
    input_df = archived_df.select(
        "file_month", *(LANDED_COLUMN_NAMES[name] for name in job.columns)
    )

    def build_writer(input_dir: Location) -> DataStreamWriter:
        return job.track(warehouse, read_feed(input_dir))

    with create_scratch_folder(warehouse.spark) as staging_dir:
        parquet_writer(input_df).mode("append").partitionBy("file_month").save(
            str(staging_dir)
        )
        partitions = [
            name for name in staging_dir.names() if name.startswith("file_month=")
        ]
        replay_files(staging_dir, in_order(partitions, num_batches), build_writer)
    return job.result(warehouse)
