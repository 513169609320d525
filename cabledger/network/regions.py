"""Catchment regions: connected components of the graph linking zones to their main destinations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.network.links import build_zone_links
from cabledger.operators.saved import MaterializedResult, save

GROWTH_PER_PASS = 8


def catchment_regions(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each lookup zone's main destination and region, identified by its smallest zone id.

    Each zone has at most one outgoing edge, so all walks within a region reach the same cycle.
    Each pass multiplies the length of every zone's walk, until it reaches the number of zones.
    """
    destination_window = Window.partitionBy("origin").orderBy(
        F.desc("trips"), "destination"
    )
    main_destinations = (
        build_zone_links(trips, zones)
        .withColumn("place", F.row_number().over(destination_window))
        .filter("place = 1")
        .selectExpr("origin AS location_id", "destination AS main_destination")
    )
    walks = save(
        zones.select("location_id")
        .distinct()
        .join(main_destinations, "location_id", "left")
        .selectExpr(
            "*",
            "nvl(main_destination, location_id) AS end",
            "location_id AS least_seen",
        )
    )
    walk_length = 1
    while walk_length < walks.count:
        extended_walks = walks.rows
        for _ in range(GROWTH_PER_PASS - 1):
            extended_walks = _extend_walks(extended_walks, walks)
        walks = save(extended_walks)
        walk_length = walk_length * GROWTH_PER_PASS
    # Every walk ends on its region's cycle, and a walk from there visits exactly the cycle's nodes.
    region_window = Window.partitionBy("least_seen")
    return _extend_walks(
        walks.rows.withColumn("least_seen", F.col("end")), walks
    ).select(
        "location_id",
        "main_destination",
        F.min("location_id").over(region_window).alias("region_id"),
        F.count("*").over(region_window).alias("region_zones"),
    )


def _extend_walks(
    walks: DataFrame, materialized_walks: MaterializedResult
) -> DataFrame:
    """Extend each walk with the materialized walk that starts at its last node."""
    extensions = materialized_walks.as_lookup().select(
        "location_id", "end", "least_seen"
    )
    return walks.join(
        extensions.toDF("end", "further_end", "least_further"), "end"
    ).selectExpr(
        "location_id",
        "main_destination",
        "further_end AS end",
        "least(least_seen, least_further) AS least_seen",
    )
