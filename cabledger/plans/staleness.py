"""Detect and rebuild mart months that are out of sync with the trips table.

Loads, deletes, late-trip merges and lookup updates all leave the marts stale until the next build.
Instead of relying on a change log, this module compares the stored marts with the expected build
output: facts by checksum, and the summary measure by measure. The comparison scans the tables but
does not shuffle or write any trip rows.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.functions.keys import group_key
from cabledger.months import Month
from cabledger.operators.marts import (
    ROUNDED_MEASURES,
    build_unrounded_summary,
    fact_trips,
)
from cabledger.plans.publish import build_marts
from cabledger.schema import SUMMARY_SCHEMA, SUMMARY_KEYS
from cabledger.sources.partitions import count_rows_by_month
from cabledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ROUNDING_TOLERANCE = 0.005

# Floating-point tolerances: sums of doubles vary slightly with the order of summation.
ABSOLUTE_NOISE, RELATIVE_NOISE = 1e-7, 1e-13


def find_stale_months(warehouse: Warehouse) -> set[Month | None]:
    """Return months whose facts differ from staging, or whose summary differs from the facts."""
    facts = warehouse.facts.read()
    stale_facts = _find_checksum_mismatch_months(
        facts, fact_trips(warehouse.publish_staging())
    )
    stale_summary = _find_summary_mismatch_months(
        warehouse.summary.read(), build_unrounded_summary(facts)
    )
    return set(count_rows_by_month(stale_facts.union(stale_summary), "trip_month"))


def rebuild_stale_months(warehouse: Warehouse) -> set[Month | None]:
    """Rebuild only the stale months of the marts and return those months."""
    stale_months = find_stale_months(warehouse)
    log.info("%d months of the marts are stale", len(stale_months))
    if stale_months:
        build_marts(warehouse, stale_months)
    return stale_months


def _find_checksum_mismatch_months(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare monthly sums of row hashes, which ignore row order but reflect duplicates."""

    def compute_checksums(df: DataFrame, sign: int) -> DataFrame:
        row_hash = group_key(0, df.columns).cast("decimal(28, 0)")
        return df.groupBy("trip_month").agg((sign * F.sum(row_hash)).alias("checksum"))

    return (
        compute_checksums(stored, 1)
        .union(compute_checksums(expected, -1))
        .groupBy("trip_month")
        .agg(F.sum("checksum").alias("difference"))
        .filter("difference <> 0")
        .select("trip_month")
    )


def _find_summary_mismatch_months(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return months where a group lacks exactly one row per side or differs beyond tolerance."""

    def is_within_tolerance(measure: str) -> Column:
        low, high = F.min(measure), F.max(measure)
        tolerance = ROUNDING_TOLERANCE if measure in ROUNDED_MEASURES else 0
        is_close = high - low <= tolerance + ABSOLUTE_NOISE + RELATIVE_NOISE * F.abs(
            low
        )
        return (F.count(measure) == 0) | (
            (F.count(measure) == 2) & ((low == high) | is_close)
        )

    measures = [name for name in SUMMARY_SCHEMA if name not in SUMMARY_KEYS]
    is_paired = (F.count("*") == 2) & (F.count_if("is_stored") == 1)
    return (
        stored.withColumn("is_stored", F.lit(True))
        .unionByName(expected.withColumn("is_stored", F.lit(False)))
        .groupBy(*SUMMARY_KEYS)
        .agg(
            F.least(is_paired, *map(is_within_tolerance, measures)).alias("is_current")
        )
        .filter("NOT is_current")
        .select("trip_month")
    )
