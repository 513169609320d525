"""Warehouse run history: the timing, loaded files and final status of each run."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame

from cabledger.schema import Schema, to_ddl
from cabledger.sources.files import Location

FILE_METRICS_SCHEMA: Schema = {
    "name": "string",
    "rows_read": "bigint",
    "rows_kept": "bigint",
    "rows_removed": "bigint",
    "rows_loaded": "bigint",
}

RUNS_SCHEMA: Schema = {
    "job": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "status": "string",
    "files": f"array<struct<{to_ddl(FILE_METRICS_SCHEMA)}>>",
    "problems": "array<string>",
}


class RunLog:
    """A run log stored as a directory with one small JSON file per run."""

    def __init__(self, table: str, folder: Location):
        self._table = table
        self._folder = folder

    @contextmanager
    def entry(self, job: str) -> Iterator[dict[str, Any]]:
        """Log the enclosed block as a run, yielding an entry for it to set the final ``status`` on.

        If the block raises, the run is logged as ``aborted``. If the application crashes, the
        status remains ``running``.
        """
        log_file = self._folder / f"{job}_{uuid4().hex}.json"
        entry = {"job": job, "started_at": _utc_now_iso(), "status": "running"}
        log_file.write_note(entry)
        try:
            yield entry
        except Exception as error:
            entry.update(
                status="aborted", problems=[f"{type(error).__name__}: {error}"]
            )
            raise
        finally:
            log_file.write_note({**entry, "ended_at": _utc_now_iso()})

    def read(self) -> DataFrame:
        """Read all logged runs through an external table over the log directory."""
        spark = self._folder.spark
        self._folder.make_folder()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} ({to_ddl(RUNS_SCHEMA)}) USING json"
            " OPTIONS (multiLine true, pathGlobFilter '*.json') LOCATION :folder",
            args={"folder": str(self._folder)},
        )
        spark.catalog.refreshTable(self._table)
        return spark.table(self._table)


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()
