"""Test network analyses against single-machine dense matrix implementations."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from cabledger.network import fixed_point as iteration
from cabledger.network import queries
from cabledger.network.balance import balance_routes
from cabledger.network.communities import travel_districts
from cabledger.network.paths import fastest_paths
from cabledger.network.rank import flow_rank
from cabledger.network.regions import catchment_regions
from cabledger.operators.joins import BROADCAST_LIMIT_SETTING
from tests.archives import expected_trips, read_zone_lookup
from tests.rows import make_route_trip, make_staged_trips_df, values, make_zones_df


@pytest.fixture(scope="module")
def ids(archive):
    return read_zone_lookup(archive).LocationID.to_numpy()


@pytest.fixture(scope="module")
def trips(archive, ids):
    """Return trips between zones in the lookup, with each zone's index in ``ids``."""
    trips_pdf = expected_trips(archive)
    trips_pdf = trips_pdf[
        trips_pdf.pu_location_id.isin(ids) & trips_pdf.do_location_id.isin(ids)
    ]
    return trips_pdf.assign(
        origin=ids.searchsorted(trips_pdf.pu_location_id),
        target=ids.searchsorted(trips_pdf.do_location_id),
    )


def build_trip_count_matrix(trips, num_zones):
    matrix = np.zeros((num_zones, num_zones))
    np.add.at(matrix, (trips.origin, trips.target), 1)
    return matrix


def make_trip_and_zone_dfs(spark, trip_rows, num_zones):
    zones = [(zone_id, "Hill", "A") for zone_id in range(num_zones)]
    return make_staged_trips_df(spark, trip_rows, zones), make_zones_df(spark, zones)


def test_flow_rank_solves_pagerank_equations(spark, archive, trips, ids):
    num_zones = len(ids)
    adjacency = build_trip_count_matrix(trips[trips.origin != trips.target], num_zones)
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / num_zones
    )
    expected = np.linalg.solve(
        np.eye(num_zones) - 0.85 * transition.T, np.full(num_zones, 0.15 / num_zones)
    )
    result = queries.zone_flow_rank(spark, archive).orderBy("location_id").toPandas()
    np.testing.assert_array_equal(result.location_id, ids)
    np.testing.assert_array_equal(
        result[["trips_in", "trips_out"]].T, [adjacency.sum(0), adjacency.sum(1)]
    )
    np.testing.assert_allclose(result.score, expected, rtol=1e-7)


def test_fastest_paths_match_floyd_warshall(spark, archive, trips, ids):
    direct = np.full((len(ids), len(ids)), np.inf)
    for (origin, target), minutes in trips.groupby(
        ["origin", "target"]
    ).trip_duration_minutes:
        if origin != target and len(minutes) >= 3:
            direct[origin, target] = round(
                sorted(minutes)[(len(minutes) - 1) // 2] * 60
            )
    cost = direct * 1000 + 1
    for via in range(len(ids)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    expected = [
        (
            ids[i],
            ids[j],
            *divmod(cost[i, j], 1000),
            direct[i, j] if direct[i, j] < np.inf else None,
        )
        for i, j in zip(*np.nonzero(cost < np.inf))
        if i != j
    ]
    assert values(queries.zone_fastest_paths(spark, archive), "*") == expected


def test_community_modularity_beats_boroughs_and_is_locally_optimal(
    spark, archive, trips, ids
):
    adjacency = build_trip_count_matrix(trips[trips.origin != trips.target], len(ids))
    has_edges = (adjacency + adjacency.T).any(axis=1)
    weights = (adjacency + adjacency.T)[has_edges][:, has_edges]
    strength = weights.sum(axis=1)
    modularity_matrix = (
        weights - np.outer(strength, strength) / weights.sum()
    ) / weights.sum()

    def compute_modularity(labels):
        return modularity_matrix[labels[:, None] == labels].sum()

    result = queries.zone_communities(spark, archive).orderBy("location_id").toPandas()
    np.testing.assert_array_equal(
        result[["location_id", "link_trips"]].T, [ids[has_edges], strength]
    )
    assert result.community_id.equals(
        result.groupby("community_id").location_id.transform("min")
    )
    labels = result.community_id.to_numpy()
    assert compute_modularity(labels) > compute_modularity(
        pd.factorize(read_zone_lookup(archive).Borough)[0][has_edges]
    )
    membership = labels[:, None] == np.unique(labels)
    modularity_gains = (
        modularity_matrix - np.diag(modularity_matrix.diagonal())
    ) @ membership
    assert (modularity_gains.max(axis=1) - modularity_gains[membership]).max() <= 1e-9


def test_balanced_matrix_matches_iterative_proportional_fitting(
    spark, archive, trips, ids
):
    is_base = trips.pickup_datetime < datetime(2024, 7, 1)
    base = build_trip_count_matrix(trips[is_base], len(ids))
    later = build_trip_count_matrix(trips[~is_base], len(ids))
    cells = np.ix_(later.any(axis=1), later.any(axis=0))
    pickups = later[cells].sum(axis=1, keepdims=True)
    dropoffs = later[cells].sum(axis=0)
    fitted = base[cells] / base.sum() + 0.1 * pickups * dropoffs / later.sum() ** 2
    for _ in range(5000):
        fitted *= pickups / fitted.sum(axis=1, keepdims=True)
        fitted *= dropoffs / fitted.sum(axis=0)
    result = queries.balance_route_matrix(spark, archive).toArrow().to_pandas()
    result = result.sort_values(["pu_location_id", "do_location_id"])
    np.testing.assert_array_equal(result.base_trips, base[cells].ravel())
    np.testing.assert_array_equal(result.later_trips, later[cells].ravel())
    np.testing.assert_allclose(result.projected_trips, fitted.ravel(), rtol=1e-7)


def test_projection_without_base_trips_is_product_of_marginals(spark):
    trip_rows = [make_route_trip(0, 1)] * 3 + [make_route_trip(1, 0)]
    projected_df = balance_routes(
        *make_trip_and_zone_dfs(spark, trip_rows, 3), later_from=datetime(2020, 1, 1)
    )
    assert values(projected_df, "projected_trips") == pytest.approx(
        [0.25, 0.75, 0.75, 2.25]
    )


def test_fastest_paths_handle_long_paths_and_break_ties_by_fewest_hops(spark):
    trip_rows = [make_route_trip(zone, zone + 1, minutes=1) for zone in range(13)] + [
        make_route_trip(0, 2, minutes=2)
    ]
    paths = fastest_paths(
        *make_trip_and_zone_dfs(
            spark, trip_rows * 3 + [make_route_trip(0, 13, minutes=1)] * 2, 14
        )
    )
    first_zone_paths = paths.where("from_location_id = 0 AND to_location_id IN (2, 13)")
    assert values(first_zone_paths, "*") == [
        (0, 2, 120, 1, 120),
        (0, 13, 780, 12, None),
    ]
    assert paths.count() == 14 * 13 / 2


def test_regions_follow_long_chains_into_cycles(spark):
    chain = [make_route_trip(zone, zone + 1) for zone in range(30)] + [
        make_route_trip(30, 24)
    ]
    regions = catchment_regions(
        *make_trip_and_zone_dfs(
            spark, [*chain, make_route_trip(31, 31), make_route_trip(31, 99)], 32
        )
    )
    assert values(regions, "region_id", "region_zones") == [(0, 31)] * 31 + [(31, 1)]


def test_detects_synthetic_communities(spark):
    intra_community_trips = [
        make_route_trip(a, b) for a in range(12) for b in range(a) if a % 3 == b % 3
    ]
    communities = travel_districts(
        *make_trip_and_zone_dfs(
            spark,
            intra_community_trips * 3 + [make_route_trip(0, 1), make_route_trip(1, 2)],
            13,
        )
    )
    assert values(communities, "location_id", "community_id") == [
        (n, n % 3) for n in range(12)
    ]


def test_zones_rank_equally_without_trips(spark):
    assert (
        values(flow_rank(*make_trip_and_zone_dfs(spark, [], 4)), "score") == [0.25] * 4
    )


def test_acceleration_reduces_fixed_point_iterations(spark):
    """Without acceleration, the slowest value would take over 2,000 iterations to converge."""
    iterates = []

    def step(estimates_df):
        iterates.append(estimates_df)
        return estimates_df.selectExpr("zone", "1 + zone * 0.09D * value AS value")

    initial_df = spark.range(12).selectExpr("id AS zone", "0D AS value")
    result = values(iteration.solve_fixed_point(initial_df, step, 12, 1e-10), "value")
    np.testing.assert_allclose(result, 1 / (1 - np.linspace(0, 0.99, 12)), rtol=1e-9)
    assert len(iterates) <= 12 * 12


def test_results_are_unchanged_when_network_exceeds_broadcast_limit(
    spark, settings, monkeypatch
):
    trip_rows = [
        make_route_trip(0, 1),
        make_route_trip(1, 2),
        make_route_trip(2, 0),
        make_route_trip(3, 4),
        make_route_trip(4, 3),
    ] * 3 + [make_route_trip(2, 3)]
    analyses = (travel_districts, catchment_regions, fastest_paths)
    broadcast_results = [
        values(analysis(*make_trip_and_zone_dfs(spark, trip_rows, 6)), "*")
        for analysis in analyses
    ]
    broadcast_ranks = values(
        flow_rank(*make_trip_and_zone_dfs(spark, trip_rows, 6), damping=0.1), "score"
    )
    settings({BROADCAST_LIMIT_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(iteration, "ZONES_PER_TASK", 2)
    assert [
        values(analysis(*make_trip_and_zone_dfs(spark, trip_rows, 6)), "*")
        for analysis in analyses
    ] == broadcast_results
    assert values(
        flow_rank(*make_trip_and_zone_dfs(spark, trip_rows, 6), damping=0.1), "score"
    ) == pytest.approx(broadcast_ranks)
