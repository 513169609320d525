"""Weighted PageRank of zones: the stationary distribution of a random walk on the trip graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.network.fixed_point import solve_fixed_point
from cabledger.network.links import add_self_loops, build_zone_links
from cabledger.operators.saved import save

STEPS_PER_PASS = 4


def flow_rank(
    trips: DataFrame, zones: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each lookup zone's inbound and outbound trip counts and PageRank. Scores sum to 1.

    Solves ``rank = 1 + damping * sum(incoming contributions)``. Uniformly redistributing the rank
    of dangling nodes (zones with no outbound trips) only scales that solution, so the final
    normalization accounts for it. A pass's residual also bounds the relative error of every rank.
    """
    transition_prob = F.try_divide(
        "trips", F.sum("trips").over(Window.partitionBy("origin"))
    )
    edges = save(
        add_self_loops(build_zone_links(trips, zones), zones).withColumn(
            "share", transition_prob
        )
    )
    transitions = edges.as_lookup().selectExpr(
        "origin AS zone", "destination", "nvl(share, 0) AS share"
    )
    updated_rank = F.expr(f"1 + {damping} * sum(share * value) AS value")

    def propagate_ranks(ranks: DataFrame) -> DataFrame:
        return (
            ranks.join(transitions, "zone")
            .groupBy(F.expr("destination AS zone"))
            .agg(updated_rank)
        )

    initial_ranks = zones.selectExpr("location_id AS zone", "1D AS value").distinct()
    ranks = solve_fixed_point(initial_ranks, propagate_ranks, STEPS_PER_PASS, tolerance)
    trip_counts = (
        edges.rows.selectExpr(
            "stack(2, destination, trips, 0L, origin, 0L, trips) AS (zone, arriving, leaving)"
        )
        .groupBy("zone")
        .agg(F.sum("arriving").alias("trips_in"), F.sum("leaving").alias("trips_out"))
    )
    return trip_counts.join(ranks, "zone").select(
        F.col("zone").alias("location_id"),
        "trips_in",
        "trips_out",
        (F.col("value") / ranks.agg(F.sum("value")).scalar()).alias("score"),
    )
