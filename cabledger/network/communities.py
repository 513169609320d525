"""Detect travel districts, communities of densely connected zones, by maximizing modularity.

This is a parallel variant of the Louvain method (Blondel et al., 2008). Passes alternate between
moving single zones and whole communities to the adjacent community with the highest modularity
gain. Simultaneous moves can conflict, so a pass is accepted only if modularity increases, and is
otherwise retried with only its higher-gain moves. The single best move always improves modularity.

A graph partition has one row per ``zone``, with its ``strength`` (weighted degree: trips in both
directions) and its ``community``.
"""

import math
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.network.links import LINKS_PER_TASK, build_zone_links
from cabledger.operators.saved import MaterializedResult, save

MIN_GAIN = 1e-10

# For each attempt at a pass, the fraction of the best gain that other moves need to be applied.
DAMPING_LEVELS = (0, 0.25, math.inf)


class MoveUnit(NamedTuple):
    """The id and weight columns of the unit being moved: a zone or a whole community."""

    name: str
    weight: str


ZONE = MoveUnit("zone", "strength")
COMMUNITY = MoveUnit("community", "community_strength")


def travel_districts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each connected zone with its trips in both directions and its community's smallest id.

    The search starts from singleton communities. If the result is no better than grouping by
    borough, it restarts from the boroughs and from their intersection with the first result.
    """
    search = _CommunitySearch(build_zone_links(trips, zones))
    best = search.climb(search.singles.rows)
    boroughs = zones.groupBy(F.expr("location_id AS zone")).agg(
        F.min("borough").alias("borough")
    )
    by_borough, by_intersection = (
        best.rows.join(boroughs, "zone").withColumn("community", _min_zone_by(*keys))
        for keys in (["borough"], ["borough", "community"])
    )
    if (
        _get_modularity(best)
        < _get_modularity(search.assess(by_borough, ZONE)) + MIN_GAIN
    ):
        best = max(
            search.climb(by_borough), search.climb(by_intersection), key=_get_modularity
        )
    return best.rows.select(
        F.col("zone").alias("location_id"),
        F.col("strength").alias("link_trips"),
        _min_zone_by("community").alias("community_id"),
    )


def _min_zone_by(*keys: str) -> Column:
    return F.min("zone").over(Window.partitionBy(*keys))


def _get_modularity(assessed: MaterializedResult) -> float:
    return assessed.figures["modularity"] or 0.0


class _CommunitySearch:
    def __init__(self, links: DataFrame):
        symmetric_edges = links.selectExpr(
            "stack(2, origin, destination, destination, origin) AS (zone, neighbour)",
            "trips",
        )
        materialized = save(symmetric_edges, trip_ends=F.sum("trips"))
        self.links = materialized.in_tasks_of(LINKS_PER_TASK)
        self.trip_ends = float(materialized.figures["trip_ends"] or 1)
        strengths = self.links.groupBy("zone").agg(F.sum("trips").alias("strength"))
        self.singles = save(strengths.withColumn("community", F.col("zone")))

    def climb(self, partition: DataFrame) -> MaterializedResult:
        """Alternate zone and community moves until neither improves modularity."""
        units = cycle((ZONE, COMMUNITY))
        current = self.assess(partition, next(units))
        was_stalled = False
        while True:
            is_stalled = (current.figures["best_gain"] or 0) < MIN_GAIN
            if is_stalled and was_stalled:
                return current
            unit, was_stalled = next(units), is_stalled
            current = (
                self.assess(current.rows, unit)
                if is_stalled
                else self._move(current, unit)
            )

    def _move(
        self, current: MaterializedResult, next_unit: MoveUnit
    ) -> MaterializedResult:
        is_best = F.col("unit") == current.figures["best_unit"]
        for damping in DAMPING_LEVELS:
            should_move = is_best | (
                F.col("gain") >= max(MIN_GAIN, damping * current.figures["best_gain"])
            )
            community = F.when(should_move, F.col("target")).otherwise(
                F.col("community")
            )
            candidate = self.assess(
                current.rows.withColumn("community", community), next_unit
            )
            if _get_modularity(candidate) > _get_modularity(current) + MIN_GAIN / 2:
                break
        return candidate

    def assess(self, partition: DataFrame, unit: MoveUnit) -> MaterializedResult:
        """Compute a partition's modularity and add each unit's best ``target`` and ``gain``."""
        community_strength = F.sum("strength").over(Window.partitionBy("community"))
        members = partition.select(
            "zone",
            "strength",
            "community",
            community_strength.alias("community_strength"),
        ).selectExpr("*", f"{unit.name} AS unit", f"{unit.weight} AS weight")
        if self.singles.fits_broadcast:
            members = F.broadcast(members)
        assessed = self._best_moves(members).join(
            members, ["unit", "weight", "community_strength"]
        )
        excess_internal_share = (
            f"home_trips / weight - community_strength / {self.trip_ends}D"
        )
        return save(
            assessed,
            modularity=F.expr(
                f"sum(strength * ({excess_internal_share})) / {self.trip_ends}D"
            ),
            best_gain=F.max("gain"),
            best_unit=F.expr("max_by(unit, struct(gain, unit))"),
        )

    def _best_moves(self, members: DataFrame) -> DataFrame:
        """Find each unit's best target community by observed minus expected trips between them."""
        neighbours = members.selectExpr(
            "zone AS neighbour",
            "community AS target",
            "community_strength AS target_strength",
        )
        unit_cols = ("unit", "weight", "community_strength")
        weight_share = f"weight / {self.trip_ends}D"
        # A unit that is its entire community may only join a stronger one, to prevent endless swaps.
        is_eligible = (
            "target <> community AND (weight < community_strength"
            " OR array(target_strength, target) > array(community_strength, community))"
        )
        candidate = (
            f"struct(trips - {weight_share} * target_strength AS attraction, target)"
        )
        current_score = f"home_trips - {weight_share} * (community_strength - weight)"
        return (
            self.links.join(members, "zone")
            .join(neighbours, "neighbour")
            .groupBy(*unit_cols, "community", "target", "target_strength")
            .agg(F.sum("trips").alias("trips"))
            .groupBy(*unit_cols)
            .agg(
                F.expr(f"max({candidate}) FILTER (WHERE {is_eligible}) AS best"),
                F.expr("sum(IF(target = community, trips, 0)) AS home_trips"),
            )
            .selectExpr(
                *unit_cols,
                "home_trips",
                "best.target",
                f"(best.attraction - IF(weight < community_strength, {current_score}, 0))"
                f" * 2 / {self.trip_ends}D AS gain",
            )
        )
