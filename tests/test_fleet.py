"""Check the sweep-line fleet reports against brute-force pairwise comparisons of trips."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from cabledger.reports import fleet
from tests.rows import at, make_route_trip, make_staged_trips_df, trip, values


@pytest.fixture(scope="module")
def crowd():
    """Generate sparse trips so most results depend on one neighbour, often exactly at a threshold."""
    rng = random.Random(8)
    return [
        make_route_trip(
            rng.randrange(60),
            rng.randrange(2),
            at("2024-01-31 23:40:00")
            + timedelta(
                seconds=100 * rng.randrange(24), microseconds=rng.choice([0, 0, 1])
            ),
            rng.choice([5, 10, 65]),
            passenger_count=rng.choice([0.5, 1.0, 2.0, 2.0, 2.5, 3.0, 3.0, 3.0, 4.0]),
        )
        for _ in range(700)
    ]


@pytest.mark.parametrize(("seconds", "seats"), [(300, 4), (700, 3)])
def test_poolable_trips(spark, crowd, seconds, seats):
    def can_pool(left, right):
        return (
            left is not right
            and all(
                left[key] == right[key] for key in ("pu_location_id", "do_location_id")
            )
            and abs(left["pickup_datetime"] - right["pickup_datetime"])
            <= timedelta(seconds=seconds)
            and left["passenger_count"] + right["passenger_count"] <= seats
        )

    expected = Counter(
        (row["pickup_datetime"].month, row["pu_location_id"])
        for row in crowd
        if any(can_pool(row, candidate) for candidate in crowd)
    )
    poolable_df = fleet.poolable_trips(
        make_staged_trips_df(spark, crowd), seconds, seats
    )
    actual = poolable_df.filter("poolable > 0").collect()
    assert {
        (row.trip_month.month, row.pu_location_id): row.poolable for row in actual
    } == expected


def test_peak_concurrent_trips(spark, crowd):
    daily_peaks = {}
    for timestamp in sorted(
        {at("2024-02-01"), *(row["pickup_datetime"] for row in crowd)}
    ):
        active_count = sum(
            row["pickup_datetime"] <= timestamp < row["dropoff_datetime"]
            for row in crowd
        )
        if active_count > daily_peaks.get(timestamp.date(), (0,))[0]:
            daily_peaks[timestamp.date()] = (active_count, timestamp)
    actual = values(
        fleet.peak_concurrent_trips(make_staged_trips_df(spark, crowd)), "*"
    )
    assert actual == [(day, *peak) for day, peak in daily_peaks.items()]


def test_trip_counts_toward_next_day_only_if_it_ends_after_midnight(spark):
    trips_df = make_staged_trips_df(
        spark, [trip("2024-01-10 23:45:00", 15), trip("2024-01-20 23:45:00", 16)]
    )
    peak_times = ["2024-01-10 23:45", "2024-01-20 23:45", "2024-01-21 00:00"]
    assert values(fleet.peak_concurrent_trips(trips_df), "peak_at") == list(
        map(at, peak_times)
    )


@pytest.mark.parametrize(
    ("pickups", "wait"),
    [
        (["2024-01-31 23:59:59.900000"], None),
        (["2024-01-31 23:59:59", "2024-02-01 00:00:00", "2024-02-01 00:05:00"], 1),
        (["2024-02-01 00:59:59.900000"], 3600),
        (["2024-02-01 01:00:00"], None),
    ],
)
def test_wait_ends_at_first_strictly_later_pickup_within_one_hour(spark, pickups, wait):
    inbound_trips = [make_route_trip(1, 2, "2024-01-31 23:44:59")] * 2
    outbound_trips = [make_route_trip(2, None, pickup) for pickup in pickups]
    waits_df = fleet.wait_to_next_pickup(
        make_staged_trips_df(spark, inbound_trips + outbound_trips)
    )
    assert values(waits_df, "*") == [(2, 23, 2, 2 if wait else 0, wait, wait)]
