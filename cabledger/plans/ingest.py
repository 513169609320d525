"""Ingestion of landed files into the trips table, with load status tracked in the ledger.

The ledger marks a month as unfinished while it may be only partially loaded, so a restarted job
knows which months to reload.
"""

import logging
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from cabledger.months import Month
from cabledger.operators.cleaning import Rules
from cabledger.operators.conform import conform_by_name
from cabledger.plans.load import LoadReport, load_months
from cabledger.plans.transform import (
    ObservedCleaning,
    TransformReport,
    require_one_file_per_month,
    transform_file,
)
from cabledger.quality.editions import screen_editions
from cabledger.session import map_concurrently
from cabledger.sources.files import Location
from cabledger.sources.landing import LandedFile, list_landed_files
from cabledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class IngestReport(NamedTuple):
    """Transform and load metrics for one ingested file."""

    file: LandedFile
    transform: TransformReport
    rows_loaded: int


def transform_and_load(
    warehouse: Warehouse, landing: Location, file: LandedFile
) -> IngestReport:
    """Clean a file into its month's cleaned folder, then overwrite that trips partition."""
    transform_report = transform_file(landing, warehouse.cleaned, file, warehouse.rules)
    load_report = load_cleaned(warehouse, warehouse.cleaned, file)
    return IngestReport(file, transform_report, load_report.rows_loaded)


def load_cleaned(
    warehouse: Warehouse, cleaned: Location, file: LandedFile
) -> LoadReport:
    """Overwrite a month partition of the trips table with the cleaned output of ``file``."""
    with warehouse.ledger.loading([file]):
        (report,) = load_months(warehouse.trips, cleaned, [file.month])
    return report


def ingest_files(
    warehouse: Warehouse, landing: Location, files: Sequence[LandedFile]
) -> list[IngestReport]:
    """Clean the files and overwrite their month partitions of the trips table in a single write.

    Skipping the intermediate cleaned folders means each row is read and written once rather than
    twice, so prefer this for bulk loads.
    """
    if not files:
        return []
    table = warehouse.trips
    cleanings = map_concurrently(
        warehouse.spark,
        lambda file: ObservedCleaning(landing, file, warehouse.rules),
        require_one_file_per_month(files),
    )
    conformed_dfs = [
        conform_by_name(cleaning.rows, table.schema) for cleaning in cleanings
    ]
    with warehouse.ledger.loading(files):
        table.replace_months(
            reduce(DataFrame.union, conformed_dfs), [file.month for file in files]
        )
    reports = [cleaning.report() for cleaning in cleanings]
    return [
        IngestReport(file, report, report.rows_kept)
        for file, report in zip(files, reports)
    ]


def ingest_pending_files(
    warehouse: Warehouse,
    landing: Location,
    candidate_files: Iterable[LandedFile],
    batch_size: int = 12,
) -> list[IngestReport]:
    """Load each month's latest candidate revision, unless it or a newer one is already loaded.

    Revisions are never mixed within a month. Progress is recorded after each batch, so a restart
    skips completed months and reloads only the interrupted batch.
    """
    pending_files = warehouse.ledger.due(candidate_files)
    reports = []
    for start in range(0, len(pending_files), batch_size):
        reports += ingest_files(
            warehouse, landing, pending_files[start : start + batch_size]
        )
    return reports


def ingest_new_revisions(warehouse: Warehouse, landing: Location) -> list[Month]:
    """Load all pending files in the landing folder and return the months that changed."""
    reports = ingest_pending_files(warehouse, landing, list_landed_files(landing))
    return [report.file.month for report in reports]


def get_valid_revisions(editions: DataFrame, rules: Rules) -> set[LandedFile]:
    """Return the file revisions in ``editions`` that pass validation without warnings.

    Loading only these prevents a misnamed or truncated file from overwriting a valid partition.
    """
    valid_files = set()
    for result in screen_editions(editions, rules).collect():
        file = LandedFile(Month.parse(result.file_month), result.revision)
        if result.warning:
            log.warning("%s is held back: %s", file.name, result.warning)
        else:
            valid_files.add(file)
    return valid_files


def unload_month(warehouse: Warehouse, month: Month) -> None:
    """Remove a pickup month from the trips table. A later backfill would load it again."""
    warehouse.ledger.forget(month)
    warehouse.trips.delete_months([month])
