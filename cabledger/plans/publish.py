"""Building the marts from the trips table."""

import logging

from cabledger.operators.marts import fact_trips, monthly_summary
from cabledger.sources.partitions import Months
from cabledger.sources.warehouse import FACTS_TABLE, SUMMARY_TABLE, Warehouse

log = logging.getLogger(__name__)


def build_facts(warehouse: Warehouse, months: Months | None = None) -> None:
    """Publish the staging view and rebuild the fact table, in full or only for ``months``."""
    if not warehouse.zones.location.holds("*.parquet"):
        log.warning("no zone lookup has been loaded, so all zone names will be null")
    warehouse.trips.finish_rewrite()
    warehouse.publish_staging()
    row_count = warehouse.facts.replace_months(
        fact_trips(warehouse.staging(months)), months
    )
    log.info("%s: %d rows written", FACTS_TABLE, row_count)


def build_summary(warehouse: Warehouse, months: Months | None = None) -> None:
    """Rebuild the monthly summary from the fact table, in full or only for ``months``."""
    row_count = warehouse.summary.replace_months(
        monthly_summary(warehouse.facts.read(months)), months
    )
    log.info("%s: %d rows written", SUMMARY_TABLE, row_count)


def build_marts(warehouse: Warehouse, months: Months | None = None) -> None:
    """Rebuild the staging view, fact table and monthly summary.

    Each fact or summary row depends on a single month. As long as the zone lookup is unchanged,
    an incremental rebuild of the changed ``months`` is equivalent to a full refresh.
    """
    build_facts(warehouse, months)
    build_summary(warehouse, months)
