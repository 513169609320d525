"""Predefined approximate queries over an archive."""

from pyspark.sql import DataFrame, SparkSession

from cabledger.estimates import sample, sketches
from cabledger.operators.labelling import DROPOFF, PICKUP
from cabledger.sources.archive import Archive
from cabledger.sources.warehouse import Warehouse


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of fare, distance and duration by month and borough."""
    return sketches.trip_quantiles(Archive(spark, data_dir).trips(PICKUP))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's most frequent routes, with approximate counts."""
    return sketches.frequent_routes(Archive(spark, data_dir).trips())


def approx_route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct routes and route-hours from stored sketches."""
    trips = Archive(spark, data_dir).trips()
    return sketches.update_coverage(Warehouse.scratch(spark), trips, months=None)


def approx_borough_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each borough's average fare from a stored sample."""
    facts = Archive(spark, data_dir).trips(PICKUP, DROPOFF)
    return sample.resample_borough_fares(Warehouse.scratch(spark), facts)
