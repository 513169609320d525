"""Build the staging, fact and monthly summary datasets from clean trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.functions.measures import tip_pct
from cabledger.functions.money import money_sum, round_columns
from cabledger.operators.cleaning import (
    DEFAULT_RULES,
    Rules,
    all_conditions_met_sql,
    get_plausible_trips,
)
from cabledger.operators.labelling import (
    BOTH_ENDS,
    LABELS_SQL,
    Mean,
    aggregate_trips,
    with_labels,
    with_zones,
    zone_columns_sql,
)
from cabledger.schema import FACTS_SCHEMA, STAGING_COLUMNS, SUMMARY_SCHEMA, SUMMARY_KEYS

SUMMARY_MEANS = {
    "avg_trip_distance_miles": Mean("trip_distance"),
    "avg_trip_duration_minutes": Mean("trip_duration_minutes"),
    "avg_fare": Mean("fare_amount"),
    "avg_tip": Mean("tip_amount"),
    "avg_tip_pct": Mean("tip_pct"),
    "avg_total_amount": Mean("total_amount"),
    "avg_cost_per_mile": Mean("cost_per_mile"),
}
ROUNDED_MEASURES = ("total_revenue", *SUMMARY_MEANS)


def stage_trips(
    trips: DataFrame, zones: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the plausible trips, enriched with labels and zone names."""
    return with_zones(with_labels(get_plausible_trips(trips, rules)), zones).select(
        *STAGING_COLUMNS
    )


def stage_trips_sql(
    trips_table: str, zones_table: str, month_sql: str, rules: Rules
) -> str:
    """Return :func:`stage_trips` as SQL for a view, which reflects later changes to both tables.

    ``month_sql`` derives ``trip_month`` from the partition columns to enable partition pruning.
    The query has no join hint: Spark checks the lookup's size each time the view is read.
    """
    derived_columns = {**LABELS_SQL, "trip_month": month_sql}
    select_list = ", ".join(
        f"{derived_columns.get(name, name)} AS {name}" for name in STAGING_COLUMNS
    )
    joins = " ".join(
        f"LEFT JOIN (SELECT {', '.join(zone_columns_sql(prefix))} FROM {zones_table})"
        f" USING ({prefix}_location_id)"
        for prefix in BOTH_ENDS
    )
    return f"SELECT {select_list} FROM {trips_table} {joins} WHERE {all_conditions_met_sql(rules.staging())}"


def with_tip_pct(trips: DataFrame) -> DataFrame:
    """Add each trip's tip as a percentage of its fare."""
    return trips.withColumn("tip_pct", tip_pct())


def fact_trips(staged_trips: DataFrame) -> DataFrame:
    """Build one fact row per staged trip, adding ``tip_pct`` and dropping the three flat charges."""
    return with_tip_pct(staged_trips).select(*FACTS_SCHEMA)


def monthly_summary(trips: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Aggregate ten measures by month, vendor, payment type and pickup borough.

    Means ignore nulls. ``zones`` is required only if the trips do not yet have a borough column.
    """
    return build_unrounded_summary(trips, zones).withColumns(
        round_columns(*ROUNDED_MEASURES)
    )


def build_unrounded_summary(
    trips: DataFrame, zones: DataFrame | None = None
) -> DataFrame:
    """Compute :func:`monthly_summary` without rounding the measures."""
    totals = aggregate_trips(
        trips,
        zones,
        SUMMARY_KEYS,
        trip_count=F.count("*"),
        total_passengers=F.sum("passenger_count"),
        total_revenue=money_sum("total_amount"),
        **SUMMARY_MEANS,
    )
    return totals.select(*SUMMARY_SCHEMA)
