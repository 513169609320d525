"""Access to the landing folder, where the publisher's monthly files arrive.

A month first arrives as ``yellow_tripdata_YYYY-MM.parquet``, and later revisions as
``yellow_tripdata_YYYY-MM_revN.parquet``. Each delivery is a single Parquet file or, for a large
month, a folder of part files that is moved into place once complete. Part files may have different
schemas.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType

from cabledger.months import Month
from cabledger.operators.conform import (
    conform_by_name,
    create_empty_df,
    standardize_columns,
    union_with_schema_merge,
)
from cabledger.schema import (
    LANDED_COLUMN_NAMES,
    REQUIRED_COLUMNS,
    REQUIRED_TIMESTAMPS,
    BASE_TRIP_SCHEMA,
)
from cabledger.session import map_concurrently
from cabledger.sources.files import Location, WorkFolder, parquet_writer
from cabledger.sources.layouts import group_paths_by_schema

FILE_NAME_PATTERN = (
    r"yellow_tripdata_([0-9]{4}-(?:0[1-9]|1[0-2]))(?:_rev(0|-?[1-9][0-9]*))?\.parquet"
)


@dataclass(frozen=True)
class LandedFile:
    """One delivery of a month's data. ``revision`` is None for the initial delivery."""

    month: Month
    revision: int | None = None

    @classmethod
    def named(cls, name: str) -> LandedFile | None:
        """Parse a file name, returning None if it does not match the naming pattern."""
        match = re.fullmatch(FILE_NAME_PATTERN, name)
        if not match:
            return None
        return cls(Month.parse(match[1]), int(match[2]) if match[2] else None)

    @property
    def name(self) -> str:
        suffix = "" if self.revision is None else f"_rev{self.revision}"
        return f"yellow_tripdata_{self.month}{suffix}.parquet"

    @property
    def recency(self) -> float:
        """Sort key within a month: any revision is newer than the initial delivery."""
        return -math.inf if self.revision is None else self.revision


def list_landed_files(landing: Location) -> list[LandedFile]:
    """List all deliveries in the landing folder, ignoring files with unrecognized names."""
    return [file for file in map(LandedFile.named, landing.names()) if file]


def get_latest_revisions(files: Iterable[LandedFile]) -> dict[Month, LandedFile]:
    """Return the latest file for each month, in month order."""
    return {
        file.month: file
        for file in sorted(files, key=lambda file: (file.month, file.recency))
    }


def read_raw_parts(landing: Location, file: LandedFile) -> list[DataFrame]:
    """Read a delivery's raw rows as one DataFrame per distinct part-file schema."""
    source = landing / file.name
    if not source.exists():
        raise FileNotFoundError(f"{source} has not landed")
    path_groups = group_paths_by_schema([source])
    if not path_groups:
        raise ValueError(f"{source} holds no Parquet file")
    return [landing.spark.read.parquet(*paths) for paths in path_groups]


def read_landed_file(landing: Location, file: LandedFile) -> DataFrame:
    """Read and validate a delivery, standardizing known column names and merging part schemas."""
    parts = map(standardize_columns, read_raw_parts(landing, file))
    return union_with_schema_merge(
        [_validate_schema(part, landing / file.name) for part in parts],
        BASE_TRIP_SCHEMA,
    )


def _validate_schema(rows: DataFrame, source: Location) -> DataFrame:
    types = {field.name: field.dataType for field in rows.schema}
    for name in REQUIRED_COLUMNS:
        if name not in types:
            raise ValueError(
                f"{source} lacks the required column {LANDED_COLUMN_NAMES[name]}"
            )
        if not isinstance(
            types[name],
            TimestampNTZType if name in REQUIRED_TIMESTAMPS else NumericType,
        ):
            actual_type = types[name].simpleString()
            raise ValueError(
                f"{source} holds the required column {LANDED_COLUMN_NAMES[name]} as {actual_type}"
            )
    return rows


def read_landed_files(landing: Location, files: Iterable[LandedFile]) -> DataFrame:
    """Union ``files``, conformed to the base trip schema plus ``file_month`` and ``revision``."""
    schema = {"file_month": "string", "revision": "int", **BASE_TRIP_SCHEMA}

    def read(file: LandedFile) -> DataFrame:
        metadata_columns = {
            "file_month": F.lit(str(file.month)),
            "revision": F.lit(file.revision),
        }
        return conform_by_name(
            read_landed_file(landing, file).withColumns(metadata_columns), schema
        )

    spark = landing.spark
    return reduce(
        DataFrame.union,
        map_concurrently(spark, read, files),
        create_empty_df(spark, schema),
    )


def land_files(rows: DataFrame, landing: Location) -> list[LandedFile]:
    """Write archived rows to the landing folder, one delivery per ``file_month`` and ``revision``.

    All files are written in one pass, without a shuffle, and each appears only when complete.
    """
    has_revision = "revision" in rows.columns
    partition_columns = ["file_month", "revision"] if has_revision else ["file_month"]
    with WorkFolder(landing, "_unpacking") as temp_folder:
        parquet_writer(rows).mode("append").partitionBy(*partition_columns).save(
            str(temp_folder)
        )
        folders = {}
        for month, month_folder in _list_partitions(temp_folder, "file_month").items():
            revision_folders = (
                _list_partitions(month_folder, "revision")
                if has_revision
                else {None: month_folder}
            )
            for revision, folder in revision_folders.items():
                folders[
                    LandedFile(
                        Month.parse(month), int(revision) if has_revision else None
                    )
                ] = folder
        for file, folder in folders.items():
            folder.move_to(landing / file.name)
    return list(folders)


def _list_partitions(folder: Location, column: str) -> dict[str, Location]:
    prefix = f"{column}="
    names = [name for name in folder.names() if name.startswith(prefix)]
    return {name.removeprefix(prefix): folder / name for name in names}
