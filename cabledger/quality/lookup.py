"""Preview the impact of a zone lookup revision before applying it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.functions.money import money_sum_or_zero

# Evaluated in order; the first matching condition determines an id's change type.
CHANGE_CONDITIONS = {
    "repeated": "entries_after > 1",
    "added": "entries_before IS NULL",
    "removed": "entries_after IS NULL",
    "moved": "NOT borough_before <=> borough_after",
    "renamed": "NOT zone_before <=> zone_after",
}


def revision_impact(
    trips: DataFrame, zones: DataFrame, revised: DataFrame
) -> DataFrame:
    """Return each id whose entry changes in ``revised``, with the affected trips and revenue.

    For duplicate ids, the alphabetically first borough and zone name are chosen independently.
    """
    when_clauses = " ".join(
        f"WHEN {sql} THEN '{change}'" for change, sql in CHANGE_CONDITIONS.items()
    )
    changed_zones = (
        _aggregate_zone_entries(zones, "before")
        .join(_aggregate_zone_entries(revised, "after"), "location_id", "full")
        .withColumn("change", F.expr(f"CASE {when_clauses} END"))
        .filter("change IS NOT NULL")
        .drop("entries_before", "entries_after")
    )
    unpivot_expr = "stack(2, pu_location_id, true, do_location_id, false) AS (location_id, is_pickup)"
    trip_totals = (
        trips.selectExpr(unpivot_expr, "total_amount")
        .groupBy("location_id")
        .agg(
            F.expr("count_if(is_pickup) AS pickups"),
            F.expr("count_if(NOT is_pickup) AS dropoffs"),
            money_sum_or_zero(F.expr("IF(is_pickup, total_amount, NULL)")).alias(
                "pickup_revenue"
            ),
        )
    )
    return changed_zones.join(trip_totals, "location_id", "left").fillna(
        0, trip_totals.columns[1:]
    )


def _aggregate_zone_entries(zones: DataFrame, suffix: str) -> DataFrame:
    return zones.groupBy("location_id").agg(
        F.count("*").alias(f"entries_{suffix}"),
        F.min("borough").alias(f"borough_{suffix}"),
        F.min("zone_name").alias(f"zone_{suffix}"),
    )
