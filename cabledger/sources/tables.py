"""Parquet tables in the Spark catalog, with support for writing monthly partitions.

All writes resolve columns by name. Tables assume a single writer and have no snapshot isolation:
a concurrent reader may see a mix of old and new partitions.
"""

import logging
import secrets
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cabledger.dictionary import build_table_columns_ddl
from cabledger.months import Month
from cabledger.operators.conform import conform_by_name, create_empty_df
from cabledger.schema import Schema, to_ddl
from cabledger.sources.files import (
    PARQUET_OPTIONS,
    Location,
    WorkFolder,
    parquet_writer,
    configure_writes,
)
from cabledger.sources.partitions import (
    PARTITION_KEY,
    PARTITION_SCHEMA,
    Months,
    month_to_partition_path,
    partition_filter,
    partition_path_to_month,
    partition_key_to_month,
    with_partition_columns,
)

log = logging.getLogger(__name__)

# Hadoop commits all completed task output under a write's attempt ID, which Spark leaves at 0.
# Without a unique ID, an append would also commit files left behind by a crashed append.
ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


def _create_table(
    name: str, location: Location, schema: Schema, partition_clause: str = ""
) -> None:
    """Register an external table in the catalog, preserving files written by earlier sessions."""
    options = {**PARQUET_OPTIONS, "partitionOverwriteMode": "dynamic"}
    options_sql = ", ".join(
        f"'{option}' = '{value}'" for option, value in options.items()
    )
    location.make_folder()
    location.spark.sql(
        f"CREATE TABLE {name} ({build_table_columns_ddl(schema)}) USING parquet"
        f" OPTIONS ({options_sql}) {partition_clause} LOCATION :folder",
        args={"folder": str(location)},
    )


def _insert(df: DataFrame, table: "Table | MonthlyTable", overwrite: bool) -> None:
    configure_writes(df.sparkSession)
    df.write.insertInto(table.name, overwrite)
    table.spark.catalog.refreshTable(table.name)


class Table:
    """A small unpartitioned table that is always overwritten in full."""

    def __init__(self, name: str, location: Location, schema: Schema):
        self.spark = location.spark
        self.name = name
        self.location = location
        self.schema = dict(schema)
        if not self.spark.catalog.tableExists(name):
            _create_table(name, location, self.schema)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        _insert(conform_by_name(df, self.schema), self, overwrite=True)


class MonthlyTable:
    """A table partitioned by the ``year`` and ``month`` of its ``month_column``.

    The partition directories are the source of truth: partitions missing from the catalog are
    recovered on initialization. The ``before_change`` callback receives the months a write is
    about to modify, or None if it may modify any month.
    """

    def __init__(
        self,
        name: str,
        location: Location,
        schema: Schema,
        month_column: str,
        before_change: Callable[[Months | None], None] = lambda months: None,
    ):
        self._before_change = before_change
        self.spark = location.spark
        self.name = name
        self.location = location
        self.month_column = month_column
        self._added_columns = location / "_added_columns.json"
        self._last_rewrite = location / "_last_rewrite.json"
        self.schema = {**schema, **self._added_columns.read_note()}
        if not self.spark.catalog.tableExists(name):
            full_schema = {**self.schema, **PARTITION_SCHEMA}
            _create_table(name, location, full_schema, self._layout_sql())
        if location.holds("year=*"):
            self.spark.catalog.recoverPartitions(name)

    def _layout_sql(self) -> str:
        return "PARTITIONED BY (year, month)"

    def read_partitions(self, months: Months | None = None) -> DataFrame:
        """Read the given months (default: all), including the partition columns."""
        df = self.spark.table(self.name)
        return df if months is None else df.filter(partition_filter(months))

    def read(self, months: Months | None = None) -> DataFrame:
        """Read the given months (default: all), excluding the partition columns."""
        return self.read_partitions(months).drop(*PARTITION_SCHEMA)

    def stored_months(self) -> set[Month | None]:
        """Return the months that have a partition, even an empty one, without scanning data."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {partition_path_to_month(path) for (path,) in partitions}

    def append(self, df: DataFrame) -> int:
        """Append ``df`` without deduplicating and return the number of rows written."""
        self.finish_rewrite()
        self._before_change(None)
        observation = Observation()
        self._add_files(
            self._partitioned(df).observe(observation, F.count("*").alias("rows"))
        )
        return observation.get["rows"]

    def _add_files(self, partitioned_df: DataFrame) -> None:
        writer = parquet_writer(partitioned_df).option(
            ATTEMPT_OPTION, secrets.randbits(31)
        )
        writer.mode("append").partitionBy(*PARTITION_SCHEMA).save(str(self.location))
        self.spark.catalog.recoverPartitions(self.name)

    def replace_months(self, df: DataFrame, months: Months | None) -> int:
        """Overwrite ``months`` (all if None) with ``df`` and return the number of rows written.

        Target months with no input rows are emptied. A row outside ``months`` fails the write
        before the table is modified.
        """
        if months is None:
            return self.overwrite(df)
        out_of_range_error = F.raise_error(
            F.lit(f"a row lies outside the months to replace in {self.name}")
        )
        validated_year = F.when(partition_filter(months), F.col("year")).otherwise(
            out_of_range_error
        )
        return self._replace(
            self._partitioned(df).withColumn("year", validated_year), months
        )

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the entire table with ``df`` and return the number of rows written."""
        self._before_change(None)
        return self._replace(self._partitioned(df), self.stored_months())

    def delete_months(self, months: Months) -> None:
        """Truncate only the given months by overwriting them with an empty DataFrame."""
        self.finish_rewrite()
        self._before_change(months)
        for month in months:
            partition_dir = self.location / month_to_partition_path(month)
            if partition_dir.exists():
                create_empty_df(self.spark, self.schema).write.parquet(
                    str(partition_dir), mode="overwrite"
                )
        self.spark.catalog.refreshTable(self.name)

    def add_column(self, name: str, data_type: str) -> None:
        """Add a column without rewriting data files. It is null for existing rows."""
        if self.schema.get(name) == data_type:
            return
        if (name, data_type) not in self.read().dtypes:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl({name: data_type})})"
            )
        # Persist the column: without a metastore, each session recreates the table from this file.
        self._added_columns.write_note(
            {**self._added_columns.read_note(), name: data_type}
        )
        self.schema[name] = data_type

    def rewrite_months(
        self,
        df: DataFrame,
        change_id: str | None = None,
        arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Overwrite the partitions present in ``df``, which is derived from those same partitions.

        Such a write is not safe to retry, because a failure while Spark swaps the files loses its
        input. The rows are therefore staged first, so :meth:`finish_rewrite` can recover from an
        interrupted swap. For idempotency, the write is skipped if ``change_id`` matches that of
        the last rewrite. ``arrange`` distributes the staged rows across the output files.
        """
        self.finish_rewrite()
        if change_id and change_id == self._last_rewrite.read_note().get("change_id"):
            return
        self._before_change(None)
        staging_dir = WorkFolder(self.location, "_rewrite")
        parquet_writer(self._partitioned(df)).save(str(staging_dir / "rows"))
        rewrite_state = {"change_id": change_id, "unfinished": staging_dir.name}
        self._last_rewrite.write_note(rewrite_state)
        self._swap_in(arrange(self._saved_rows(rewrite_state)), rewrite_state)
        staging_dir.remove()

    def finish_rewrite(self) -> None:
        """Complete an interrupted rewrite, if there is one.

        Every write calls this first. Jobs that act on the table's data must call it before reading.
        """
        rewrite_state = self._last_rewrite.read_note()
        if rewrite_state.get("unfinished"):
            self._swap_in(
                self._partitioned(self._saved_rows(rewrite_state)), rewrite_state
            )
            staging_dir = self.location / rewrite_state["unfinished"]
            log.warning(
                "finished an interrupted rewrite; %s is no longer needed", staging_dir
            )

    def _saved_rows(self, rewrite_state: dict[str, Any]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl({**self.schema, **PARTITION_SCHEMA}))
        return reader.parquet(f"{self.location}/{rewrite_state['unfinished']}/rows")

    def _swap_in(
        self, partitioned_df: DataFrame, rewrite_state: dict[str, Any]
    ) -> None:
        self._overwrite_partitions(partitioned_df)
        self._last_rewrite.write_note({**rewrite_state, "unfinished": None})

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return with_partition_columns(
            conform_by_name(df, self.schema), self.month_column
        )

    def _replace(self, partitioned_df: DataFrame, months: Months) -> int:
        self.finish_rewrite()
        self._before_change(months)
        rows_written, months_written = self._overwrite_partitions(partitioned_df)
        # Dynamic partition overwrite skips partitions with no input rows, so truncate those here.
        self.delete_months(set(months) - months_written)
        return rows_written

    def _overwrite_partitions(
        self, partitioned_df: DataFrame
    ) -> tuple[int, set[Month | None]]:
        """Overwrite the partitions in the input and return the row count and months written."""
        observation = Observation()
        observed_df = partitioned_df.observe(
            observation,
            F.count("*").alias("rows"),
            F.collect_set(F.expr(PARTITION_KEY)).alias("months"),
        )
        _insert(observed_df, self, overwrite=True)
        metrics = observation.get
        return metrics["rows"], {
            partition_key_to_month(key) for key in metrics["months"]
        }


class BucketedTable(MonthlyTable):
    """An append-only monthly table, bucketed by ``keys`` so joins on them do not shuffle it.

    The bucket count is fixed at creation to the session's ``spark.sql.shuffle.partitions``.
    """

    def __init__(
        self,
        name: str,
        location: Location,
        schema: Schema,
        month_column: str,
        keys: Sequence[str],
    ):
        metadata_file = location / "_buckets.json"
        if not metadata_file.exists():
            if location.holds("year=*"):
                raise ValueError(f"{location} was not written in buckets")
            shuffle_partitions = location.spark.conf.get("spark.sql.shuffle.partitions")
            metadata_file.write_note({"buckets": int(shuffle_partitions)})
        self.keys = list(keys)
        self.buckets = metadata_file.read_note()["buckets"]
        super().__init__(name, location, schema, month_column)

    def _layout_sql(self) -> str:
        bucket_clause = (
            f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self.buckets} BUCKETS"
        )
        return f"{super()._layout_sql()} {bucket_clause}"

    def _add_files(self, partitioned_df: DataFrame) -> None:
        attempt_property = f"'{ATTEMPT_OPTION}' = '{secrets.randbits(31)}'"
        partitioned_df.sparkSession.sql(
            f"ALTER TABLE {self.name} SET SERDEPROPERTIES ({attempt_property})"
        )
        partitioned_df.sparkSession.catalog.refreshTable(self.name)
        _insert(partitioned_df, self, overwrite=False)
