"""Maintain SCD Type 2 zone history, so that lookup updates need not restate past results.

A version is effective from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Null is unbounded.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import timestamp_ntz_lit
from cabledger.functions.money import money_sum, money_sum_or_zero
from cabledger.operators.saved import save
from cabledger.schema import ZONE_HISTORY_SCHEMA, ZONES_SCHEMA
from cabledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def is_effective_at(timestamp: Column) -> Column:
    """Check whether a version is effective at a timestamp. Null is treated as the earliest time."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= timestamp)
    return has_started.eqNullSafe(True) & ~(F.col("valid_to") <= timestamp).eqNullSafe(
        True
    )


def merge_zone_history(
    warehouse: Warehouse, zones: DataFrame, valid_from: datetime | None
) -> int:
    """Merge a lookup snapshot with unique ids and return the number of versions opened or closed.

    Changed and removed zones have their versions closed, new versions are inserted, and nothing is
    deleted. A snapshot that matches the history as of ``valid_from`` is a no-op. Any other must be
    later than all recorded changes; only the first may use None, meaning an unbounded start.
    """
    table = warehouse.zone_history
    table.finish_rewrite()
    history = table.read()
    as_of = (
        timestamp_ntz_lit(valid_from)
        if valid_from
        else F.lit(None).cast("timestamp_ntz")
    )
    if not zones.groupBy("location_id").count().filter("count > 1").isEmpty():
        raise ValueError("an edition of the history lists each id once")
    diff = save(
        history.filter(is_effective_at(as_of))
        .withColumn("was_listed", F.lit(True))
        .unionByName(
            zones.select(*ZONES_SCHEMA, F.lit(False).alias("was_listed")), True
        )
        .groupBy(*ZONES_SCHEMA)
        .agg(
            F.max("valid_from").alias("valid_from"),
            F.bool_and("was_listed").alias("ends"),
            (~F.bool_or("was_listed")).alias("begins"),
        ),
        changes=F.expr("count_if(begins OR ends)"),
    )
    if change_count := diff.figures["changes"]:
        is_out_of_order = as_of.isNull() | (
            F.greatest("valid_from", "valid_to") >= as_of
        )
        if not history.filter(is_out_of_order).isEmpty():
            raise ValueError(
                f"the zone history already reaches up to or beyond {valid_from}"
            )
        validity_columns = {
            "valid_from": F.when(F.col("begins"), as_of).otherwise(F.col("valid_from")),
            "valid_to": F.when(F.col("ends"), as_of),
        }
        merged_versions = diff.rows.withColumns(validity_columns).select(
            *ZONE_HISTORY_SCHEMA
        )
        table.rewrite_months(
            history.filter(~is_effective_at(as_of)).unionByName(merged_versions)
        )
    diff.release()
    log.info("%d zone versions begin or end", change_count)
    return change_count


def trips_by_version(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Return pickups, drop-offs and pickup revenue for each zone version's validity period.

    Trips are pre-aggregated by id and ``era`` (the interval between consecutive history changes),
    so the history is joined to aggregates rather than individual trips.
    """
    change_times = (
        history.select(F.explode(F.array("valid_from", "valid_to"))).dropna().distinct()
    )
    boundaries = [timestamp_ntz_lit(ts) for (ts,) in change_times.collect()]
    null_ts = F.lit(None).cast("timestamp_ntz")
    interval_start = F.greatest(
        null_ts, null_ts, *(F.when(F.col("time") >= ts, ts) for ts in boundaries)
    )
    totals = (
        trips.selectExpr("""stack(2,
                pu_location_id, pickup_datetime, true, total_amount,
                do_location_id, dropoff_datetime, false, NULL
            ) AS (id, time, is_pickup, amount)""")
        .groupBy("id", interval_start.alias("era"))
        .agg(
            F.expr("count_if(is_pickup) AS pickups"),
            F.expr("count_if(NOT is_pickup) AS dropoffs"),
            money_sum("amount").alias("revenue"),
        )
    )
    join_condition = (F.col("location_id") == F.col("id")) & is_effective_at(
        F.col("era")
    )
    return (
        history.join(totals, join_condition, "left")
        .groupBy(*ZONE_HISTORY_SCHEMA)
        .agg(
            F.zeroifnull(F.sum("pickups")).alias("pickups"),
            F.zeroifnull(F.sum("dropoffs")).alias("dropoffs"),
            money_sum_or_zero("revenue").alias("revenue"),
        )
    )
