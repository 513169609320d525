"""A stored sample of trips, stratified so that small boroughs are well represented."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.functions.money import money_mean
from cabledger.operators.saved import save
from cabledger.schema import FACTS_SCHEMA
from cabledger.sources.tables import Table
from cabledger.sources.warehouse import Warehouse

DEFAULT_DOWNSAMPLE_FACTOR = 100
MIN_STRATUM_SAMPLE_SIZE = 1000

SAMPLE_SCHEMA = {**FACTS_SCHEMA, "borough_trips": "bigint", "weight": "double"}


def sample_table(warehouse: Warehouse) -> Table:
    """Return the table of sampled facts, with each row's borough trip count and sampling weight."""
    return warehouse.table("sampled_trips", SAMPLE_SCHEMA)


def stratified_sample(
    facts: DataFrame,
    one_in: int = DEFAULT_DOWNSAMPLE_FACTOR,
    at_least: int = MIN_STRATUM_SAMPLE_SIZE,
    seed: int = 2024,
) -> DataFrame:
    """Sample about ``1 / one_in`` of the trips, stratified by pickup borough.

    Small boroughs are oversampled to about ``at_least`` trips, or kept in full if they have fewer.
    Each row, including duplicates, is sampled independently and represents ``weight`` trips. Random
    values are generated before the join so that task retries are deterministic.
    """
    strata = save(
        facts.groupBy(F.col("pu_borough").alias("stratum"))
        .agg(F.count("*").alias("borough_trips"))
        .withColumn(
            "weight",
            F.expr(f"greatest(1, least({one_in}, borough_trips / {at_least}))"),
        )
    )
    return (
        facts.withColumn("draw", F.rand(seed))
        .join(strata.as_lookup(), F.expr("pu_borough <=> stratum"))
        .filter("draw * weight < 1")
        .drop("draw", "stratum")
    )


def estimate_borough_fares(sample_df: DataFrame) -> DataFrame:
    """Estimate the average fare per borough. Weights are equal within one, so the mean is unweighted."""
    return sample_df.groupBy("pu_borough").agg(
        F.max("borough_trips").alias("trips"),
        F.count("*").alias("sampled_trips"),
        money_mean("fare_amount").alias("avg_fare"),
    )


def resample_borough_fares(
    warehouse: Warehouse,
    facts: DataFrame,
    one_in: int = DEFAULT_DOWNSAMPLE_FACTOR,
    at_least: int = MIN_STRATUM_SAMPLE_SIZE,
) -> DataFrame:
    """Overwrite the stored trip sample and estimate each borough's average fare from it."""
    table = sample_table(warehouse)
    table.overwrite(stratified_sample(facts, one_in, at_least))
    return estimate_borough_fares(table.read())
