"""Chaining trips into shifts, against a dispatcher that takes one trip at a time."""

import random
from collections import defaultdict
from datetime import timedelta

from cabledger import duckdb_sql
from cabledger.operators import chains, running
from cabledger.operators.saved import save
from cabledger.reports.queries import chain_trips_into_shifts
from cabledger.reports.shifts import TRIP_ORDER, chain_shifts
from tests.archives import run_sql
from tests.rows import (
    assert_same_rows,
    at,
    make_route_trip,
    table_rows,
    to_tuples,
    values,
)


def compute_shifts(trips):
    shifts, waiting = [], defaultdict(list)
    in_order = sorted(
        trips, key=lambda trip: [(value is None, value) for value in trip]
    )
    for turn, (pickup, dropoff, origin, destination, amount) in enumerate(in_order):
        cabs = waiting[origin]
        cabs[:] = [cab for cab in cabs if pickup - cab[0] <= timedelta(minutes=30)]
        if origin is not None and cabs and min(cabs)[0] <= pickup:
            shift = cabs.pop(cabs.index(min(cabs)))[2]
        else:
            shift = [pickup, origin, None, None, 0, 0.0]
            shifts.append(shift)
        shift[2:] = dropoff, destination, shift[4] + 1, shift[5] + amount
        waiting[destination].append((dropoff, turn, shift))
    return [tuple(shift) for shift in shifts]


def test_shifts_are_those_of_a_dispatcher(spark, archive):
    trips = to_tuples(
        run_sql(archive, duckdb_sql.load_statements()["publish_staging_view"]),
        TRIP_ORDER,
    )
    found = chain_trips_into_shifts(spark, archive).toArrow()
    assert_same_rows(to_tuples(found, found.column_names), compute_shifts(trips))


def test_a_cab_waits_from_no_time_up_to_exactly_half_an_hour(spark):
    rides = [
        make_route_trip(1, 2, "2024-01-31 23:30:00"),
        make_route_trip(2, 3, "2024-01-31 23:45:00"),
        make_route_trip(3, 1, "2024-02-01 00:30:00"),
        make_route_trip(1, None, "2024-02-01 01:15:00.000001", minutes=5),
        make_route_trip(None, 1, "2024-02-01 01:30:00"),
    ]
    found = values(
        chain_shifts(table_rows(spark, rides)), "shift_start", "trips", "revenue"
    )
    assert found == [
        (at("2024-01-31 23:30:00"), 3, 45),
        (at("2024-02-01 01:15:00.000001"), 1, 15),
        (at("2024-02-01 01:30:00"), 1, 15),
    ]


def make_congested_trips(count):
    """Rides between three zones at whole minutes, so that queues are long and ties are common."""
    chance = random.Random(0)
    start = at("2024-01-10 08:00:00")
    return [
        make_route_trip(
            *chance.choices([1, 2, 3, None], [5, 3, 2, 1], k=2),
            start + timedelta(minutes=chance.randrange(300)),
            minutes=chance.randint(1, 9),
            total_amount=float(chance.randrange(3)),
        )
        for _ in range(count)
    ]


def record_intermediate_row_counts(monkeypatch):
    """A list that receives the number of rows of each intermediate result."""
    counts = []

    def recording(rows, **aggregates):
        stored = save(rows, **aggregates)
        counts.append(stored.count)
        return stored

    for module in (chains.__name__, running.__name__, chain_shifts.__module__):
        monkeypatch.setattr(f"{module}.save", recording)
    return counts


def test_queues_carry_over_from_block_to_block(spark):
    rides = make_congested_trips(900) + make_congested_trips(100)
    found = chain_shifts(table_rows(spark, rides), block_events=7).toArrow()
    expected = compute_shifts([[one[name] for name in TRIP_ORDER] for one in rides])
    assert_same_rows(to_tuples(found, found.column_names), expected)


def test_trips_and_links_are_stored_once(spark, monkeypatch):
    counts = record_intermediate_row_counts(monkeypatch)
    chain_shifts(table_rows(spark, make_congested_trips(1000)))
    assert sum(counts) < 2 * 1000


def test_only_links_between_stretches_take_further_passes(spark, monkeypatch):
    counts = record_intermediate_row_counts(monkeypatch)
    links = (
        spark.range(1000).filter("id % 430 > 1").selectExpr("id", "id - 2 AS previous")
    )
    found = values(chains.find_chain_heads(links, stretch_ids=50), "*")
    assert found == [(n, n - n % 430 + n % 2) for n in range(1000) if n % 430 > 1]
    assert max(counts[1:]) <= 2 * 1000 / 50
