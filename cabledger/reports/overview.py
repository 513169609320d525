"""Overview reports on the trips table, the fact table and the monthly summary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import first_of_month
from cabledger.functions.money import money_sum, round_2, round_columns
from cabledger.operators.labelling import Mean, aggregate_trips


def trips_per_month(trips_table: DataFrame) -> DataFrame:
    """Count trips table rows per pickup month, including those that fail staging validation."""
    return (
        trips_table.groupBy(first_of_month("pickup_datetime").alias("month"))
        .agg(F.count("*").alias("trips"))
        .withColumn("month", F.col("month").cast("timestamp_ntz"))
        .orderBy(F.asc_nulls_last("month"))
    )


def revenue_by_payment(summary: DataFrame) -> DataFrame:
    """Return revenue, average fare and average tip percentage by month and payment type.

    The summary is not re-aggregated: each month and payment type has a row per vendor and borough.
    """
    return summary.select(
        "trip_month", "payment_type_desc", "total_revenue", "avg_fare", "avg_tip_pct"
    ).orderBy(F.asc_nulls_last("trip_month"), "payment_type_desc")


def vendor_tips(summary: DataFrame) -> DataFrame:
    """Rank vendors by average tip percentage, with their total revenue.

    The percentage is an unweighted mean of the summary's group means, so it ignores group size.
    """
    return (
        summary.groupBy("vendor_name")
        .agg(
            round_2(F.avg("avg_tip_pct")).alias("avg_tip_pct"),
            money_sum("total_revenue").alias("total_revenue"),
        )
        .orderBy(F.desc("avg_tip_pct"), "vendor_name")
    )


def borough_fares(trips: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Return the trip count, mean fare and mean tip percentage per pickup borough."""
    means = {"avg_fare": Mean("fare_amount"), "avg_tip_pct": Mean("tip_pct")}
    return _summarize_by_trip_count_desc(trips, zones, ["pu_borough"], **means)


def busiest_pickup_zones(
    trips: DataFrame, zones: DataFrame | None = None, top: int = 20
) -> DataFrame:
    """Return the zones with the most pickups. Zones with the same borough and name are merged."""
    keys = ["pu_borough", "pu_zone"]
    return _summarize_by_trip_count_desc(
        trips, zones, keys, avg_fare=Mean("fare_amount")
    ).limit(top)


def top_zone_pairs(
    trips: DataFrame, zones: DataFrame | None = None, top: int = 20
) -> DataFrame:
    """Return the zone name pairs with the most trips. Each direction is counted separately."""
    keys = ["pu_zone", "do_zone"]
    return _summarize_by_trip_count_desc(
        trips, zones, keys, avg_total=Mean("total_amount")
    ).limit(top)


def _summarize_by_trip_count_desc(
    trips: DataFrame, zones: DataFrame | None, keys: Sequence[str], **means: Mean
) -> DataFrame:
    return (
        aggregate_trips(trips, zones, keys, trips=F.count("*"), **means)
        .withColumns(round_columns(*means))
        .orderBy(F.desc("trips"), *map(F.asc_nulls_last, keys))
    )
