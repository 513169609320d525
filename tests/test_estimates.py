"""Check that approximate results match exact results within their stated error bounds."""

import math

import pytest

from cabledger.estimates import queries, sample, sketches
from cabledger.months import Month
from cabledger.schema import ROUTE_KEYS
from tests.archives import expected_trips
from tests.rows import make_route_trip, make_staged_trips_df, values


@pytest.fixture(scope="module", params=["large_archive", "awkward_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def trips(archive):
    return expected_trips(archive).fillna({"pu_borough": ""})


@pytest.fixture(scope="module")
def routed(trips):
    return trips.dropna(subset=list(ROUTE_KEYS))


def test_quantiles_are_observed_values_within_rank_error(spark, archive, trips):
    groups = dict(list(trips.groupby(["trip_month", "pu_borough"])))
    estimates = queries.approx_trip_quantiles(spark, archive).collect()
    assert len(estimates) == 3 * len(groups)
    for row in estimates:
        observed = groups[row.trip_month, row.pu_borough or ""][
            sketches.QUANTILE_MEASURES[row.measure]
        ]
        assert row.trips == len(observed) and row.p50 <= row.p90 <= row.p99
        for name, quantile in sketches.QUANTILES.items():
            assert (observed == row[name]).any()
            assert (observed <= row[name]).sum() >= math.floor(
                (quantile - 0.002) * len(observed)
            )
            assert (observed < row[name]).sum() <= math.ceil(
                (quantile + 0.002) * len(observed)
            )


def test_frequent_routes_have_no_false_negatives_and_only_near_threshold_false_positives(
    spark, archive, routed
):
    monthly_counts = routed.groupby("trip_month").size().to_dict()
    estimates = {
        row[:3]: row for row in queries.approx_frequent_routes(spark, archive).collect()
    }
    for key, count in routed.groupby(["trip_month", *ROUTE_KEYS]).size().items():
        total, row = monthly_counts[key[0]], estimates.pop(key, None)
        if row is None:
            assert count < 0.005 * total
        else:
            assert row.month_trips == total and count >= 0.004 * total
            assert abs(row.estimated_trips - count) <= 0.001 * total
    assert not estimates


def test_frequent_route_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    trips_df = spark.range(400_000, numPartitions=8).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01' AS trip_month",
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS pu_location_id",
        "7L AS do_location_id",
    )
    (row,) = sketches.frequent_routes(trips_df).collect()
    assert row.pu_location_id == -1 and abs(row.estimated_trips - 2000) <= 400


def test_coverage_is_within_five_percent(spark, archive, routed):
    pickups = routed.pickup_datetime.dt
    routed = routed.assign(weekday=pickups.weekday, hour=pickups.hour)
    estimates = queries.approx_route_coverage(spark, archive).collect()
    assert len(estimates) == routed.trip_month.nunique()
    for row in estimates:
        period_masks = {
            "": routed.trip_month == row.trip_month,
            "_to_date": routed.trip_month <= row.trip_month,
        }
        assert row.trips == period_masks[""].sum()
        for suffix, mask in period_masks.items():
            for metric, keys in {
                "routes": [*ROUTE_KEYS],
                "slots": [*ROUTE_KEYS, "weekday", "hour"],
            }.items():
                exact_count = len(routed.loc[mask, keys].drop_duplicates())
                assert row[metric + suffix] == pytest.approx(
                    exact_count, rel=0.05, abs=2
                )


def test_cumulative_coverage_updates_incrementally(spark, warehouse):
    table = sketches.coverage_table(warehouse)
    for month, origins in ((Month(2024, 1), [1, 2]), (Month(2024, 2), [2, 3])):
        trips_df = make_staged_trips_df(
            spark, [make_route_trip(origin, 1, month.start) for origin in origins]
        )
        table.replace_months(sketches.build_coverage_sketches(trips_df), [month])
    coverage_df = sketches.estimate_route_coverage(table.read())
    assert values(coverage_df, "routes", "routes_to_date") == [(2, 2), (2, 3)]


def test_sampled_fares_are_within_standard_error_bounds(spark, archive, trips):
    fares_by_borough = dict(list(trips.groupby("pu_borough").fare_amount))
    estimates = queries.approx_borough_fares(spark, archive).collect()
    assert len(estimates) == len(fares_by_borough)
    for row in estimates:
        fares = fares_by_borough[row.pu_borough or ""]
        target_size = min(len(fares), max(1000, len(fares) / 100))
        assert row.trips == len(fares)
        if target_size == len(fares):
            assert row.sampled_trips == target_size
            assert row.avg_fare == pytest.approx(fares.mean(), rel=1e-9)
        else:
            assert abs(row.sampled_trips - target_size) <= 5 * math.sqrt(target_size)
            standard_error = fares.std(ddof=0) / math.sqrt(row.sampled_trips)
            assert abs(row.avg_fare - fares.mean()) <= 6 * standard_error


def test_duplicate_trips_are_sampled_independently(spark):
    sampled_df = sample.stratified_sample(
        make_staged_trips_df(spark, [make_route_trip(1, 1)] * 4000),
        one_in=10,
        at_least=100,
    )
    weights = values(sampled_df, "weight")
    assert set(weights) == {10} and 300 < len(weights) < 500
