"""Whole runs, each of which ends with rebuilt marts and their checks.

Every run is entered in the warehouse's run log, and is safe to start again after a stop. A failed
check marks the run as failed but leaves all tables in place, so that the rows can be examined.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame

from cabledger.months import Month
from cabledger.plans.checking import CheckReport, check_marts
from cabledger.plans.ingest import (
    IngestReport,
    ingest_pending_files,
    get_valid_revisions,
    transform_and_load,
)
from cabledger.plans.publish import build_marts
from cabledger.plans.zones import replace_zones
from cabledger.sources.files import Location
from cabledger.sources.landing import (
    LandedFile,
    list_landed_files,
    get_latest_revisions,
    read_landed_files,
)
from cabledger.sources.partitions import Months
from cabledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """The files that a run loaded, and the results of its checks."""

    ingested: Sequence[IngestReport]
    checks: CheckReport

    @property
    def passed(self) -> bool:
        return self.checks.passed


def logged(run: Callable[..., RunReport]) -> Callable[..., RunReport]:
    """Enter each call in the run log of the warehouse that is its first argument."""

    @wraps(run)
    def logged_run(warehouse: Warehouse, *args: object, **options: object) -> RunReport:
        with warehouse.run_log.entry(run.__name__) as entry:
            report = run(warehouse, *args, **options)
            entry["status"] = "passed" if report.passed else "failed"
            entry["files"] = [
                _get_file_metrics(ingested) for ingested in report.ingested
            ]
            entry["problems"] = report.checks.problems
        return report

    return logged_run


def _get_file_metrics(ingested: IngestReport) -> dict[str, str | int]:
    return {
        "name": ingested.file.name,
        "rows_read": ingested.transform.rows_read,
        "rows_kept": ingested.transform.rows_kept,
        "rows_removed": ingested.transform.rows_removed,
        "rows_loaded": ingested.rows_loaded,
    }


@logged
def run_month(
    warehouse: Warehouse,
    landing: Location,
    day: date,
    zones: DataFrame | None = None,
    incremental: bool = False,
) -> RunReport:
    """The monthly run: load the newest file of ``day``'s month, rebuild the marts and check them.

    The file is loaded even if it was before, which picks up one that was corrected in place. Given
    ``zones`` replace the lookup. With ``incremental`` only this month of the marts is rebuilt,
    unless the lookup is replaced, which can change any month. Either way the checks answer for the
    whole marts, and their outcome is kept in the history under this month.
    """
    month = Month.of(day)
    newest = get_latest_revisions(list_landed_files(landing)).get(
        month, LandedFile(month)
    )
    ingested = transform_and_load(warehouse, landing, newest)
    if zones is not None:
        replace_zones(warehouse, zones)
    months = [month] if incremental and zones is None else None
    build_marts(warehouse, months)
    return RunReport([ingested], check_marts(warehouse, months, run_month=month))


@logged
def backfill(
    warehouse: Warehouse,
    landing: Location,
    first: Month,
    last: Month,
    months_per_step: int = 1,
    screen: bool = False,
) -> RunReport:
    """Load every landed month from ``first`` to ``last``, then rebuild and check the marts.

    Each month is committed and recorded on its own, so a restart skips all finished ones. Months
    that have not landed are left as they are. With ``screen``, files that look misnamed or cut
    short are held back.
    """
    wanted = set(first.through(last))
    offered = [file for file in list_landed_files(landing) if file.month in wanted]
    for month in sorted(wanted - {file.month for file in offered}):
        log.warning("%s has not landed", month)
    if screen:
        due_months = {file.month for file in warehouse.ledger.due(offered)}
        editions = [file for file in offered if file.month in due_months]
        offered = get_valid_revisions(
            read_landed_files(landing, editions), warehouse.rules
        )
    ingested = ingest_pending_files(warehouse, landing, offered, months_per_step)
    return RunReport(ingested, _build_and_check(warehouse))


@logged
def run_arrivals(
    warehouse: Warehouse, landing: Location, files: Sequence[LandedFile]
) -> RunReport:
    """Load those of the arrived ``files`` that are due, rebuild their months and check the marts.

    The months of all the files are rebuilt, because an earlier attempt may have stopped between
    loading a file and building its marts.
    """
    ingested = ingest_pending_files(warehouse, landing, files)
    return RunReport(
        ingested, _build_and_check(warehouse, {file.month for file in files})
    )


@logged
def rebuild(warehouse: Warehouse, zones: DataFrame | None = None) -> RunReport:
    """Rebuild and check all marts from the trips table as it stands, with any new ``zones``."""
    if zones is not None:
        replace_zones(warehouse, zones)
    return RunReport([], _build_and_check(warehouse))


def _build_and_check(warehouse: Warehouse, months: Months | None = None) -> CheckReport:
    build_marts(warehouse, months)
    return check_marts(warehouse, months)
