"""Materialization of intermediate results that are reused or need their lineage truncated.

Results are written as Parquet to the cluster's shared folder, so they survive executor loss.
``DataFrame.checkpoint`` would too, but it retains the optimizer's size estimate, which is squared
on every iteration of a self-join loop. Reading from files gives the optimizer the actual size.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cabledger.operators.joins import broadcast_limit, estimate_hash_table_bytes
from cabledger.sources.files import WorkFolder, parquet_writer
from cabledger.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    fits_broadcast: bool
    figures: Mapping[str, Any]
    folder: WorkFolder

    def release(self) -> None:
        """Delete the backing files. Call only when no pending action depends on them."""
        self.folder.remove()

    def as_lookup(self) -> DataFrame:
        """Return the DataFrame for a join, with a broadcast hint if it fits the broadcast limit."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows

    def in_tasks_of(self, rows_per_task: int) -> DataFrame:
        """Coalesce the DataFrame, targeting ``rows_per_task`` rows per partition."""
        return self.rows.coalesce(self.count // rows_per_task + 1)


def save(rows: DataFrame, **aggregates: Column) -> MaterializedResult:
    """Materialize ``rows``, collecting ``aggregates`` into ``figures`` without an extra job."""
    spark = rows.sparkSession
    observation = Observation()
    folder = create_scratch_folder(spark)
    aggregates.update(
        saved_rows=F.count("*"), saved_bytes=estimate_hash_table_bytes(rows)
    )
    observed_df = rows.observe(
        observation, *(column.alias(name) for name, column in aggregates.items())
    )
    parquet_writer(observed_df).mode("append").save(str(folder))
    metrics = observation.get
    return MaterializedResult(
        rows=spark.read.schema(rows.schema).parquet(str(folder)),
        count=metrics.pop("saved_rows"),
        fits_broadcast=metrics.pop("saved_bytes") <= broadcast_limit(spark),
        figures=metrics,
        folder=folder,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Leaves no files, so it is safe for every micro-batch."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
