"""Load the zone lookup and restate the marts when it is revised."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cabledger.functions.clock import month_start
from cabledger.functions.money import money_sum, money_sum_or_zero
from cabledger.operators.cleaning import get_plausible_trips
from cabledger.operators.labelling import join_zones
from cabledger.operators.saved import save
from cabledger.plans.publish import build_marts
from cabledger.schema import ROUTE_KEYS
from cabledger.sources.files import Location
from cabledger.sources.warehouse import Warehouse
from cabledger.sources.zone_csv import read_zone_csv, get_valid_zones

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SeedReport:
    """Result of loading a lookup file. The header counts as an invalid line."""

    zones_loaded: int
    invalid_lines: int
    repeated_ids: tuple[int, ...]

    def __str__(self) -> str:
        return f"{self.zones_loaded} zones loaded, {self.invalid_lines} invalid lines skipped"


def replace_zones(warehouse: Warehouse, zones: DataFrame) -> tuple[int, ...]:
    """Overwrite the lookup table and return any duplicate ids.

    Duplicates are kept but logged as a warning, because their trips are counted once per entry.
    """
    warehouse.check_book.forget(None)
    warehouse.zones.overwrite(zones)
    duplicates = (
        warehouse.zones.read()
        .groupBy("location_id")
        .count()
        .filter("count > 1")
        .collect()
    )
    duplicate_ids = tuple(sorted(row.location_id for row in duplicates))
    if duplicate_ids:
        log.warning(
            "the zone lookup lists these ids more than once: %s", list(duplicate_ids)
        )
    return duplicate_ids


def seed_zones(warehouse: Warehouse, csv: Location) -> SeedReport:
    """Overwrite the lookup table with a CSV file's valid lines and report how many were skipped."""
    line_counts = Observation()
    parsed = read_zone_csv(csv).observe(
        line_counts,
        F.expr("count_if(is_valid) AS valid"),
        F.expr("count_if(NOT is_valid) AS invalid"),
    )
    duplicate_ids = replace_zones(warehouse, get_valid_zones(parsed))
    report = SeedReport(
        line_counts.get["valid"], line_counts.get["invalid"], duplicate_ids
    )
    log.info("%s", report)
    return report


def restate_zones(warehouse: Warehouse, csv: Location) -> DataFrame:
    """Load a new lookup, rebuild all marts, and return monthly borough totals before and after.

    As in the marts, a trip counts once per combination of matching pickup and drop-off entries.
    Totals are computed from the trips table because the previous marts may have been stale.
    """
    old_zones = save(warehouse.zones.read()).rows
    seed_zones(warehouse, csv)
    build_marts(warehouse)
    route_totals = save(
        get_plausible_trips(warehouse.trips.read(), warehouse.rules)
        .groupBy(month_start("pickup_datetime").alias("trip_month"), *ROUTE_KEYS)
        .agg(F.count("*").alias("trips"), money_sum("total_amount").alias("revenue"))
    )
    before, after = (
        join_zones(route_totals.rows, zones).withColumnsRenamed(
            {"trips": f"trips_{suffix}", "revenue": f"revenue_{suffix}"}
        )
        for suffix, zones in (("before", old_zones), ("after", warehouse.zones.read()))
    )
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("trip_month", "pu_borough")
        .agg(
            F.zeroifnull(F.sum("trips_before")).alias("trips_before"),
            F.zeroifnull(F.sum("trips_after")).alias("trips_after"),
            money_sum_or_zero("revenue_before").alias("revenue_before"),
            money_sum_or_zero("revenue_after").alias("revenue_after"),
        )
    )
