"""Build the edges of the trip graph between zones in the lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.schema import ROUTE_KEYS

# Iterative passes run many times, so size their task count to the data to limit overhead.
ZONES_PER_TASK = 2_000
LINKS_PER_TASK = 1_000_000


def filter_known_routes(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep the ``routes`` whose pickup and dropoff ids are both in the zone lookup."""
    for join_key in ROUTE_KEYS:
        routes = routes.join(
            zones.select(F.col("location_id").alias(join_key)), join_key, "semi"
        )
    return routes


def build_zone_links(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count ``trips`` by ``origin`` and ``destination``, excluding self-loops and unknown zones."""
    route_counts = (
        trips.filter("pu_location_id <> do_location_id").groupBy(*ROUTE_KEYS).count()
    )
    return filter_known_routes(route_counts, zones).selectExpr(
        "pu_location_id AS origin", "do_location_id AS destination", "count AS trips"
    )


def add_self_loops(edges: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a zero-trip self-loop for each zone so that joins do not drop any zone."""
    self_loops = zones.selectExpr(
        "location_id AS origin", "location_id AS destination", "0L AS trips"
    )
    return edges.unionByName(self_loops)
