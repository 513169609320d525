"""Monthly warehouse row counts and totals that operators use to verify a run."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.functions.money import money_sum, money_sum_or_zero, round_2, nan_to_null
from cabledger.sources.partitions import PARTITION_SCHEMA, Months, partition_start
from cabledger.sources.warehouse import Warehouse


def _aggregate_by_month(
    partitioned_df: DataFrame, count_alias: str, *metrics: Column
) -> DataFrame:
    return (
        partitioned_df.groupBy(*PARTITION_SCHEMA)
        .agg(
            partition_start().alias("trip_month"),
            F.count("*").alias(count_alias),
            *metrics,
        )
        .drop(*PARTITION_SCHEMA)
    )


def summarize_trips_by_month(
    warehouse: Warehouse, months: Months | None = None
) -> DataFrame:
    """Return the row count and revenue for each month of the trips table."""
    revenue = money_sum_or_zero("total_amount").alias("total_revenue")
    return _aggregate_by_month(
        warehouse.trips.read_partitions(months), "table_rows", revenue
    )


def summarize_charges_by_month(
    warehouse: Warehouse, charges_by_alias: Mapping[str, str]
) -> DataFrame:
    """Return monthly row, passenger and charge totals. A charge with no values is null, not 0."""
    return _aggregate_by_month(
        warehouse.trips.read_partitions(),
        "table_rows",
        F.sum("passenger_count").alias("total_passengers"),
        *(
            money_sum(nan_to_null(charge)).alias(name)
            for name, charge in charges_by_alias.items()
        ),
    )


def marts_stock(warehouse: Warehouse, months: Months | None = None) -> DataFrame:
    """Return monthly row counts for the trips and fact tables, along with fact revenue."""
    revenue = money_sum("total_amount").alias("revenue")
    trips = _aggregate_by_month(warehouse.trips.read_partitions(months), "table_rows")
    facts = _aggregate_by_month(
        warehouse.facts.read_partitions(months), "fact_rows", revenue
    )
    return (
        trips.unionByName(facts, allowMissingColumns=True)
        .groupBy("trip_month")
        .agg(
            F.zeroifnull(F.sum("table_rows")).alias("table_rows"),
            F.zeroifnull(F.sum("fact_rows")).alias("fact_rows"),
            round_2(money_sum_or_zero("revenue")).alias("total_revenue"),
        )
    )


def editions_stock(warehouse: Warehouse, months: Months | None = None) -> DataFrame:
    """Return each loaded month's current revision with its row count and revenue (0 if empty)."""
    revisions = warehouse.ledger.editions()
    if months is not None:
        revisions = revisions.filter(
            F.col("file_month").isin([str(month) for month in months])
        )
    return (
        revisions.withColumn("trip_month", F.to_timestamp_ntz("file_month"))
        .join(summarize_trips_by_month(warehouse, months), "trip_month", "left")
        .fillna(0, ["table_rows", "total_revenue"])
        .select("file_month", "revision", "table_rows", "total_revenue")
    )
