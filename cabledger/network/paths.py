"""All-pairs shortest paths between zones, by travel time over observed routes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.functions.measures import trip_seconds
from cabledger.network.links import filter_known_routes
from cabledger.operators.order_statistics import values_at_ranks
from cabledger.operators.saved import save
from cabledger.schema import ROUTE_KEYS

HOPS_PER_PASS = 4
SOURCES_PER_TASK = 40


def fastest_paths(trips: DataFrame, zones: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return the shortest travel time for each reachable zone pair, breaking ties by fewest hops.

    An edge is a route with at least ``min_trips`` trips, weighted by their lower median duration.
    Runs Bellman-Ford from all zones at once, until another hop improves no path.
    """
    interzone_trips = trips.filter("pu_location_id <> do_location_id").withColumn(
        "seconds", trip_seconds()
    )
    medians = values_at_ranks(
        interzone_trips, ROUTE_KEYS, "seconds", {"median": "(n + 1) DIV 2"}
    )
    route_edges = filter_known_routes(
        medians.filter(F.col("n") >= min_trips), zones
    ).selectExpr(
        "pu_location_id AS target",
        "true AS improved",
        "do_location_id AS next",
        "median",
    )
    # Only newly improved paths are extended along edges. Self-loops carry every path forward.
    self_loops = zones.selectExpr(
        "location_id AS target",
        "explode(array(true, false)) AS improved",
        "location_id AS next",
    )
    edges = save(
        route_edges.unionByName(self_loops, allowMissingColumns=True),
        zones=F.count_if(~F.col("improved")),
    )
    # Encode cost as seconds * cost_scale + hops. A shortest path has fewer hops than there are
    # zones, so a plain minimum orders by time first and hop count second.
    cost_scale = edges.figures["zones"] + 1
    edge_cost = F.zeroifnull(F.col("median") * cost_scale + 1)
    weighted_edges = edges.as_lookup().withColumn("leg_cost", edge_cost).drop("median")
    direct_paths = edges.rows.filter("median IS NOT NULL").selectExpr(
        "target AS source", "next AS target", "improved", "median"
    )
    paths = direct_paths.withColumn("cost", edge_cost).drop("median")
    any_improved = True
    while any_improved:
        # Partition by source to avoid a shuffle between hops.
        paths = paths.repartition(math.ceil(cost_scale / SOURCES_PER_TASK), "source")
        for _ in range(HOPS_PER_PASS):
            paths = _relax_edges(paths, weighted_edges)
        materialized = save(paths, improving=F.count_if("improved"))
        paths = materialized.rows
        any_improved = materialized.figures["improving"]
    return paths.join(direct_paths, ["source", "target"], "left").selectExpr(
        "source AS from_location_id",
        "target AS to_location_id",
        f"cost DIV {cost_scale} AS path_seconds",
        f"CAST(cost % {cost_scale} AS INT) AS legs",
        "median AS direct_seconds",
    )


def _relax_edges(paths: DataFrame, edges: DataFrame) -> DataFrame:
    min_cost_sql = "min(cost + leg_cost)"
    prev_cost_sql = "min(IF(leg_cost = 0, cost, NULL))"
    return (
        paths.join(edges, ["target", "improved"])
        .filter("source <> next")
        .groupBy("source", F.col("next").alias("target"))
        .agg(
            F.expr(f"{min_cost_sql} AS cost"),
            F.expr(f"NOT {min_cost_sql} <=> {prev_cost_sql} AS improved"),
        )
    )
