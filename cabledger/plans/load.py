"""Loading of cleaned monthly folders into the trips table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import first_of_month_sql
from cabledger.months import Month
from cabledger.sources.cleaned import read_cleaned_months
from cabledger.sources.files import Location
from cabledger.sources.tables import MonthlyTable

log = logging.getLogger(__name__)

IN_FOLDER_MONTH = (
    f"{first_of_month_sql('pickup_datetime')} <=> make_date(year, month, 1)"
)


@dataclass(frozen=True)
class LoadReport:
    """The number of rows and non-empty files loaded from a month's folder."""

    month: Month
    rows_loaded: int
    files_loaded: int

    def __str__(self) -> str:
        return f"{self.month}: {self.rows_loaded} rows loaded from {self.files_loaded} files"


def audit_folders(cleaned_dir: Location, months: Sequence[Month]) -> DataFrame:
    """Count the rows and non-empty files in each month's folder, with zeros if it has no data."""
    source_df = read_cleaned_months(
        cleaned_dir, months, {"pickup_datetime": "timestamp_ntz"}
    )
    month_starts = F.lit([str(month) for month in months]).cast("array<date>")
    return (
        cleaned_dir.spark.range(1, numPartitions=1)
        .select(F.explode(month_starts).alias("start"))
        .selectExpr("year(start) AS year", "month(start) AS month")
        .join(
            _count_rows_and_files(source_df).drop("rows_outside"),
            ["year", "month"],
            "left",
        )
        .fillna(0)
    )


def load_months(
    table: MonthlyTable,
    cleaned_dir: Location,
    months: Sequence[Month],
    append: bool = False,
) -> list[LoadReport]:
    """Overwrite each month partition with its cleaned folder in a single write.

    A missing or empty folder leaves its partition empty. A folder with pickups outside its month
    is rejected before any write, because reloading it would duplicate those rows. With ``append``,
    existing rows are kept and previously loaded folders are appended again.
    """
    source_df = read_cleaned_months(cleaned_dir, months, table.schema)
    reports = {month: LoadReport(month, 0, 0) for month in sorted(months)}
    for stats in _count_rows_and_files(source_df).collect():
        month = Month(stats.year, stats.month)
        if stats.rows_outside:
            raise ValueError(
                f"{cleaned_dir / month.folder} holds {stats.rows_outside} pickups outside {month}"
            )
        reports[month] = LoadReport(month, stats.rows_loaded, stats.files_loaded)
    if append:
        table.append(source_df)
    else:
        table.replace_months(source_df, months)
    for report in reports.values():
        log.info("%s", report)
    return list(reports.values())


def _count_rows_and_files(source_df: DataFrame) -> DataFrame:
    return source_df.groupBy("year", "month").agg(
        F.count("*").alias("rows_loaded"),
        F.count_if("opens_file").alias("files_loaded"),
        F.expr(f"count_if(NOT ({IN_FOLDER_MONTH}))").alias("rows_outside"),
    )
