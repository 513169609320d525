"""Query entry points that run the models on an archive.

Predictive models are trained on trips before a cutoff date and applied to the remaining holdout
set, so their results reflect out-of-sample performance.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.functions.clock import timestamp_ntz_lit
from cabledger.models import (
    boroughs,
    demand,
    destinations,
    duration,
    oddities,
    tariff,
    tips,
    zone_kinds,
)
from cabledger.months import Month
from cabledger.operators.cleaning import clean_trips, get_plausible_trips
from cabledger.operators.labelling import DROPOFF, PICKUP, with_zones
from cabledger.sources.archive import Archive

HOLDOUT_START = datetime(2024, 11, 1)


def _train_test_split(
    trips: DataFrame, held_out_from: datetime
) -> tuple[DataFrame, DataFrame]:
    is_training = F.col("pickup_datetime") < timestamp_ntz_lit(held_out_from)
    return trips.filter(is_training), trips.filter(~is_training)


def fit_meter_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's base fare, price per mile and price per minute."""
    return tariff.fit_tariff(Archive(spark, data_dir).trips())


def predict_trip_duration(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict each holdout trip's duration from features available at pickup."""
    training, holdout = _train_test_split(
        Archive(spark, data_dir).trips(PICKUP, DROPOFF), held_out_from
    )
    return duration.predict_duration(duration.fit_duration(training), holdout)


def predict_generous_tip(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the probability that each holdout card trip is tipped at least 20% of its fare."""
    training, holdout = _train_test_split(
        Archive(spark, data_dir).trips(PICKUP), held_out_from
    )
    return tips.predict_generosity(tips.fit_generosity(training), holdout)


def predict_dropoff_zones(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the top three drop-off zones for each holdout trip."""
    archive = Archive(spark, data_dir)
    training, holdout = _train_test_split(archive.trips(), held_out_from)
    model = destinations.fit_destinations(training, archive.zones())
    return destinations.predict_destinations(model, holdout)


def infer_dropoff_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the drop-off borough for trips whose drop-off id does not map to one."""
    trips = Archive(spark, data_dir).trips(PICKUP, DROPOFF)
    return boroughs.infer_boroughs(boroughs.fit_boroughs(trips), trips)


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, month: str = "2024-12"
) -> DataFrame:
    """Forecast every zone's hourly pickups for one month from the preceding months."""
    archive = Archive(spark, data_dir)
    return demand.forecast_month(archive.trips(), archive.zones(), Month.parse(month))


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the pickup zones into four clusters by their hourly demand profiles."""
    return zone_kinds.cluster_zones(Archive(spark, data_dir).trips())


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip for meter faults and fraud that the fixed validation thresholds miss."""
    trips = Archive(spark, data_dir).trips(PICKUP, DROPOFF)
    return oddities.score_trips(oddities.fit_norms(trips), trips)


def check_scores_against_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall of the anomaly scores on faults found by inspectors."""
    archive = Archive(spark, data_dir)
    norms = oddities.fit_norms(archive.trips(PICKUP, DROPOFF))
    inspected_trips = get_plausible_trips(
        clean_trips(archive.landed("inspected_trips"))
    )
    return oddities.compare_with_inspections(
        norms, with_zones(inspected_trips, archive.zones())
    )
