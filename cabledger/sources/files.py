"""Directory listing, small JSON state files and Parquet writes on any file system Spark supports.

PySpark has no API for the first two, so they use Hadoop's ``FileSystem`` in the session's JVM.
"""

from __future__ import annotations

import json
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Parquet's size statistics add overhead to every value written, and Spark never reads them.
PARQUET_OPTIONS = {"compression": "snappy", "parquet.size.statistics.enabled": "false"}

# Unless a task can keep one writer open per output partition, Spark first sorts all its rows,
# uncompressed, in memory. This limit covers two years of months; only rows beyond it are sorted.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 25


def configure_writes(spark: SparkSession) -> None:
    """Apply the write settings that can only be set at session level.

    Time-zone-aware timestamps are written as microseconds instead of INT96. Concurrent file writers
    are enabled to avoid a sort, unless the session already sets its own limit.
    """
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    if spark.conf.get(OPEN_FILES_SETTING, None) is None:
        spark.conf.set(OPEN_FILES_SETTING, str(OPEN_FILES))


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured with this library's standard Parquet options."""
    configure_writes(df.sparkSession)
    return df.write.format("parquet").options(**PARQUET_OPTIONS)


class Location:
    """A file or folder, given as a path or as a Hadoop URI such as ``s3a://bucket/trips``."""

    def __init__(self, spark: SparkSession, uri: str, parent: Location | None = None):
        """If ``parent`` is given, resolve ``uri`` relative to it and reuse its file system."""
        self.spark = spark
        if parent:
            self._files = parent._files
            self._uri = f"{parent._uri.rstrip('/')}/{uri}"
        else:
            path = self._java("org.apache.hadoop.fs.Path")(str(uri))
            self._files = path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            )
            self._uri = self._files.makeQualified(path).toString()

    def _java(self, name: str) -> Any:
        return getattr(self.spark._jvm, name)

    @cached_property
    def _path(self) -> Any:
        return self._java("org.apache.hadoop.fs.Path")(self._uri)

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, name, parent=self)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in the folder matches a glob pattern."""
        glob_filter = self._java("org.apache.hadoop.fs.GlobFilter")(pattern)
        return (
            self.exists() and len(self._files.listStatus(self._path, glob_filter)) > 0
        )

    def parquet_schemas(self, pattern: str) -> dict[str, str]:
        """Return schema strings keyed by path, for this file or each matching file in this folder.

        Only footers are read, in parallel. Hidden files are skipped, as in Spark.
        """
        glob_filter = self._java("org.apache.hadoop.fs.GlobFilter")(f"[!_.]{pattern}")
        entries = (
            self._files.listStatus(self._path, glob_filter) if self.exists() else []
        )
        files = [entry for entry in entries if entry.isFile()]
        reader = self._java("org.apache.parquet.hadoop.ParquetFileReader")
        footers = reader.readAllFootersInParallel(
            self._files.getConf(), files, True
        ).toArray()
        return {
            str(footer.getFile()): str(
                footer.getParquetMetadata().getFileMetaData().getSchema()
            )
            for footer in footers
        }

    def move_to(self, target: Location) -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_note(self) -> dict[str, Any]:
        """Read this file as a JSON object, or return an empty dict if it does not exist."""
        if not self.exists():
            return {}
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, data: dict[str, Any]) -> None:
        """Write ``data`` to this file as JSON."""
        self.write_bytes(json.dumps(data, indent=1).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file atomically, so that an interruption never leaves a partial file."""
        temp_path = self._path.suffix(f".{uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context_class = self._java("org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(temp_path.toUri(), self._files.getConf())
        context.rename(temp_path, self._path, options)


class WorkFolder(Location):
    """A uniquely named temporary folder under ``parent``; the only kind this library deletes.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}_{uuid4().hex}"
        super().__init__(parent.spark, self.name, parent)
        self.make_folder()

    def __enter__(self) -> WorkFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Schedule the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._path)
