"""Query entry points that run the network analyses on an archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabledger.network.balance import balance_routes
from cabledger.network.communities import travel_districts
from cabledger.network.paths import fastest_paths
from cabledger.network.rank import flow_rank
from cabledger.network.regions import catchment_regions
from cabledger.sources.archive import Archive


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by their weighted PageRank in the trip graph."""
    archive = Archive(spark, data_dir)
    return flow_rank(archive.trips(), archive.zones())


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel times between zones, including pairs with no direct trips."""
    archive = Archive(spark, data_dir)
    return fastest_paths(archive.trips(), archive.zones())


def zone_catchment_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into regions by connecting each zone to its most frequent destination."""
    archive = Archive(spark, data_dir)
    return catchment_regions(archive.trips(), archive.zones())


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of zones that partition the trip graph better than the boroughs do."""
    archive = Archive(spark, data_dir)
    return travel_districts(archive.trips(), archive.zones())


def balance_route_matrix(
    spark: SparkSession, data_dir: str, later_from: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Fit the earlier period's route matrix to the later totals and compare it with the actuals."""
    archive = Archive(spark, data_dir)
    return balance_routes(archive.trips(), archive.zones(), later_from)
