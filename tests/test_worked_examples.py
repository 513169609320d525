"""Tests for reports and audits on small datasets with hand-calculated expected rows."""

from datetime import date, timedelta
from math import log, nan, sqrt

import pytest

from cabledger.ready_made import QUERIES
from cabledger.schema import BASE_TRIP_SCHEMA
from tests.ahead import precompute_results
from tests.archives import write_archive
from tests.rows import assert_same_rows, at, make_route_trip, trip

JAN, FEB = at("2024-01-01"), at("2024-02-01")
CMT = "Creative Mobile Technologies"
VERIFONE = "VeriFone"
CARD = "Credit Card"
ZONES = [
    (1, "Hill", "Market"),
    (2, "Dale", "Market"),
    (3, "Dale", "Gate"),
    (4, "Dale", "Idle"),
]

MONDAY = at("2024-01-15 10:00:00")
CITY_TRIPS = [
    make_route_trip(1, 3, MONDAY),
    make_route_trip(1, 3, MONDAY),
    make_route_trip(
        2,
        3,
        "2024-01-15 10:50:00",
        fare_amount=20.0,
        tip_amount=1.0,
        total_amount=24.01,
    ),
    make_route_trip(
        3, 1, "2024-01-16 23:50:00", vendor_id=2, payment_type=2, tip_amount=0.0
    ),
    make_route_trip(
        1,
        None,
        "2024-02-05 10:00:00",
        tip_amount=6.0,
        total_amount=19.0,
        passenger_count=4.0,
    ),
    make_route_trip(
        1, 3, MONDAY, file_month="2024-02", fare_amount=-10.0, total_amount=-15.0
    ),
    make_route_trip(4, 4, "2024-02-06 10:00:00", trip_distance=0.0),
]
FARE_TRIPS = [
    make_route_trip(1, 2, fare_amount=float(fare))
    for fare in (9, 9, 10, 10, 11, 11, 11, 12, 18, 19)
]
WEEKLY_TRIPS = [
    trip(JAN + timedelta(weeks=week))
    for week, count in enumerate([30, 40, 50, 90, 20, 70])
    for _ in range(count)
]
INVALID_TRIP = make_route_trip(
    9, None, vendor_id=7, store_and_fwd_flag="y", extra=nan, fare_amount=20.0
)
TRIPS_BY_SCENARIO = {
    "city": CITY_TRIPS,
    "fares": FARE_TRIPS,
    "weeks": WEEKLY_TRIPS,
    "slower": [trip(), trip(FEB, minutes=30)],
    "faults": [trip(), INVALID_TRIP],
}
OTHER_TABLES = {
    "taxi_zones": ZONES,
    "loaded_trips": [trip(), trip(FEB)],
    "reissued_trips": [trip(revision=1), trip(revision=2), trip(revision=2)],
}

EXPECTED_ORDERED_ROWS = {
    "trips_per_month": [(JAN, 4), (FEB, 2)],
    "build_monthly_summary": [
        (JAN, CMT, CARD, "Dale", 1, 1.0, 2.0, 15.0, 20.0, 1.0, 5.0, 24.01, 24.01, 10.0),
        (JAN, CMT, CARD, "Hill", 2, 2.0, 2.0, 15.0, 10.0, 2.0, 20.0, 15.0, 30.0, 5.0),
        (
            JAN,
            VERIFONE,
            "Cash",
            "Dale",
            1,
            1.0,
            2.0,
            15.0,
            10.0,
            0.0,
            0.0,
            15.0,
            15.0,
            5.0,
        ),
        (FEB, CMT, CARD, "Hill", 1, 4.0, 2.0, 15.0, 10.0, 6.0, 60.0, 19.0, 19.0, 5.0),
    ],
    "vendor_tips": [(CMT, 28.33, 73.01), (VERIFONE, 0.0, 15.0)],
    "borough_fares": [("Hill", 3, 10.0, 33.33), ("Dale", 2, 15.0, 2.5)],
    "busiest_pickup_zones": [
        ("Hill", "Market", 3, 10.0),
        ("Dale", "Gate", 1, 10.0),
        ("Dale", "Market", 1, 20.0),
    ],
    "top_zone_pairs": [
        ("Market", "Gate", 3, 18.0),
        ("Gate", "Market", 1, 15.0),
        ("Market", None, 1, 19.0),
    ],
}

EXPECTED_UNORDERED_ROWS = {
    ("revenue_by_payment", "city"): [
        (JAN, "Cash", 15.0, 10.0, 0.0),
        (JAN, CARD, 24.01, 20.0, 5.0),
        (JAN, CARD, 30.0, 10.0, 20.0),
        (FEB, CARD, 19.0, 10.0, 60.0),
    ],
    ("match_fare_reversals", "city"): [
        (1, MONDAY, at("2024-01-15 10:15"), 1, 3, 1500, 1, 2, 1, "2024-02", "2024-01"),
    ],
    ("top_destinations_per_zone", "city"): [
        (JAN, 1, 1, 3, "Gate", 2, 1.0),
        (JAN, 2, 1, 3, "Gate", 1, 1.0),
        (JAN, 3, 1, 1, "Market", 1, 1.0),
    ],
    ("borough_flow_matrix", "city"): [
        (JAN, "Hill", "Dale", 2, 2.0, 30.0, 1.0, 1),
        (JAN, "Dale", "Hill", 1, 1.0, 15.0, 0.5, 2),
        (JAN, "Dale", "Dale", 1, 1.0, 24.01, 0.5, 1),
        (FEB, "Hill", None, 1, 4.0, 19.0, 1.0, 0),
    ],
    ("zone_hourly_net_flow", "city"): [
        (1, MONDAY, 2, 0, -2, -2),
        (1, at("2024-01-17 00:00"), 0, 1, 1, 1),
        (1, at("2024-02-05 10:00"), 1, 0, -1, -1),
        (2, MONDAY, 1, 0, -1, -1),
        (3, MONDAY, 0, 2, 2, 2),
        (3, at("2024-01-15 11:00"), 0, 1, 1, 3),
        (3, at("2024-01-16 23:00"), 1, 0, -1, -1),
    ],
    ("payment_mix_by_zone", "city"): [
        (1, "Hill", "Market", 3, 0, 0, 0, 0, 3, 0.0),
        (2, "Dale", "Market", 1, 0, 0, 0, 0, 1, 0.0),
        (3, "Dale", "Gate", 0, 1, 0, 0, 0, 1, 1.0),
        (4, "Dale", "Idle", 0, 0, 0, 0, 0, 0, None),
    ],
    ("tip_percent_histogram", "city"): [
        ("Hill", 20, 2, 0, 2 / 3),
        ("Hill", 50, 1, 0, 1 / 3),
        ("Dale", 5, 1, 0, 1.0),
    ],
    # Q1 and Q3 are 10 and 12 dollars, so the upper outlier threshold is 18.
    ("route_fare_outliers", "fares"): [(1, 2, MONDAY, 1, 2.0, 1900, 1000, 1200, 10)],
    ("daily_demand_anomalies", "weeks"): [
        ("Hill", date(2024, 1, 29), 20, 45.0, "drop"),
        ("Hill", date(2024, 2, 5), 70, 45.0, "spike"),
    ],
    # Two bins swap proportions of 1.5/11.5 and 0.5/11.5.
    ("monthly_distribution_drift", "slower"): [
        (FEB, "distance", 1, 1, 0.0),
        (FEB, "fare", 1, 1, 0.0),
        (FEB, "minutes", 1, 1, 2 * log(3) / 11.5),
    ],
    ("monthly_summary_subtotals", "city"): [
        (0, None, None, None, None, 5, 88.01, 12.0),
        (1, JAN, None, None, None, 4, 69.01, 12.5),
        (2, JAN, CMT, None, None, 3, 54.01, 40 / 3),
        (3, JAN, CMT, CARD, None, 3, 54.01, 40 / 3),
        (4, JAN, CMT, CARD, "Dale", 1, 24.01, 20.0),
        (4, JAN, CMT, CARD, "Hill", 2, 30.0, 10.0),
        (2, JAN, VERIFONE, None, None, 1, 15.0, 10.0),
        (3, JAN, VERIFONE, "Cash", None, 1, 15.0, 10.0),
        (4, JAN, VERIFONE, "Cash", "Dale", 1, 15.0, 10.0),
        (1, FEB, None, None, None, 1, 19.0, 10.0),
        (2, FEB, CMT, None, None, 1, 19.0, 10.0),
        (3, FEB, CMT, CARD, None, 1, 19.0, 10.0),
        (4, FEB, CMT, CARD, "Hill", 1, 19.0, 10.0),
    ],
    ("borough_monthly_growth", "city"): [
        ("Hill", JAN, 2, 30.0, None, None, 30.0),
        ("Hill", FEB, 1, 19.0, 0.5, 19 / 30, 49.0),
        ("Dale", JAN, 2, 39.01, None, None, 39.01),
        ("Dale", FEB, 0, 0.0, 0.0, 0.0, 39.01),
    ],
    ("zone_rolling_revenue", "city"): [
        (1, date(2024, 1, 15), 2, 30.0, 2, 30.0, 2, 30.0),
        (1, date(2024, 2, 5), 1, 19.0, 1, 19.0, 3, 49.0),
        (2, date(2024, 1, 15), 1, 24.01, 1, 24.01, 1, 24.01),
        (3, date(2024, 1, 16), 1, 15.0, 1, 15.0, 1, 15.0),
    ],
    ("route_revenue_concentration", "city"): [
        (1, 3, 2, 3000, 1, 3000 / 6901, True),
        (2, 3, 1, 2401, 2, 5401 / 6901, True),
        (3, 1, 1, 1500, 3, 1.0, True),
    ],
    ("rate_code_report", "city"): [
        (JAN, "Standard Rate", 4, 1.0, 69.01, 50 / 8, 15.0, 0),
        (FEB, "Standard Rate", 1, 1.0, 19.0, 5.0, 15.0, 0),
    ],
    ("route_duration_percentiles", "slower"): [(1, 2, False, 2, 22.5, 28.5, 29.25)],
    ("hourly_congestion_index", "slower"): [
        ("Hill", 10, 1, 8.0, 1.0),
        ("Hill", 0, 1, 4.0, 2.0),
    ],
    ("cleaning_audit", "city"): [("2024-01", 4, 4, 0), ("2024-02", 3, 2, 1)],
    ("out_of_month_report", "city"): [("2024-02", JAN, 1, 1, 0, 0.0)],
    ("repeated_trips_report", "city"): [
        ("2024-01", 1, 3, 2, 1, 2, 15.0),
        ("2024-01", 2, 1, 1, 0, 1, 0.0),
        ("2024-02", 1, 2, 2, 0, 1, 0.0),
    ],
    ("total_amount_mismatches", "city"): [
        ("2024-01", 1, 300, 2, 2 / 3),
        ("2024-01", 1, 301, 1, 1 / 3),
        ("2024-01", 2, 500, 1, 1.0),
        ("2024-02", 1, 300, 2, 1.0),
    ],
    ("landing_accepted_values", "faults"): [
        ("2024-01", "VendorID", 7.0, None, 1),
        ("2024-01", "store_and_fwd_flag", None, "y", 1),
    ],
    ("zone_reference_check", "faults"): [("pickup", 9, 1, "2024-01", "2024-01")],
    ("reconcile_table_with_files", "faults"): [
        (date(2024, 1, 15), 2, 1, 3000, 1500, "differs"),
        (date(2024, 2, 1), 0, 1, 0, 1500, "no_file"),
    ],
    ("diff_reissued_files", "slower"): [
        ("2024-01", *map(trip().get, BASE_TRIP_SCHEMA), 1, 2)
    ],
}

# Expected total row count, followed by a subset of the expected rows.
EXPECTED_ROW_SUBSETS = {
    "landing_null_checks": (
        19,
        ("2024-01", "DOLocationID", 1, 0, False, False),
        ("2024-01", "extra", 0, 1, False, True),
        ("2024-01", "fare_amount", 0, 0, True, True),
    ),
    "profile_monthly_files": (
        11,
        ("2024-01", "extra", 1, 1, 0, 0.0, 0.0, 0.0, None),
        ("2024-01", "fare_amount", 2, 2, 0, 10.0, 20.0, 15.0, pytest.approx(sqrt(50))),
    ),
    "revenue_by_charge": (
        16,
        (JAN, "Hill", "tip_amount", 2.0, 1, 0, 2 / 15),
        (JAN, None, "extra", 0.0, 0, 1, 0.0),
    ),
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    archives = {
        scenario: write_archive(
            tmp_path_factory.mktemp(scenario), raw_trips=trips, **OTHER_TABLES
        )
        for scenario, trips in TRIPS_BY_SCENARIO.items()
    }

    def run_query(name, city="city"):
        return [tuple(row) for row in QUERIES[name](spark, archives[city]).collect()]

    yield from precompute_results(request, run_query)


@pytest.mark.parametrize("name", EXPECTED_ORDERED_ROWS)
def test_query_returns_expected_rows_in_order(answers, name):
    assert answers(name=name) == EXPECTED_ORDERED_ROWS[name]


@pytest.mark.parametrize(("name", "city"), EXPECTED_UNORDERED_ROWS)
def test_query_returns_expected_rows_in_any_order(answers, name, city):
    assert_same_rows(answers(name=name, city=city), EXPECTED_UNORDERED_ROWS[name, city])


@pytest.mark.parametrize("name", EXPECTED_ROW_SUBSETS)
@pytest.mark.parametrize("city", ["faults"])
def test_query_returns_expected_row_count_and_subset(answers, name, city):
    (expected_count, *expected_rows), actual = EXPECTED_ROW_SUBSETS[name], answers(
        name=name, city=city
    )
    assert (
        len(actual) == expected_count
        and [row for row in expected_rows if row not in actual] == []
    )


@pytest.mark.parametrize("name", ["revenue_by_payment"])
def test_revenue_is_sorted_by_month_and_payment_type(answers, name):
    sort_keys = [row[:2] for row in answers(name=name)]
    assert sort_keys == [(JAN, "Cash"), (JAN, CARD), (JAN, CARD), (FEB, CARD)]


@pytest.mark.parametrize("name", ["weekly_demand_profile"])
def test_weekly_profile_covers_all_hours_and_averages_by_weekday_count(answers, name):
    hourly_rows = answers(name=name)
    assert (
        len(hourly_rows) == 2 * 168
        and ("Hill", 7, 0, 0, 0.0, None, None) in hourly_rows
    )
    # From 15 January to 5 February there are four Mondays and three Tuesdays.
    assert sorted(row for row in hourly_rows if row[3]) == [
        ("Dale", 1, 10, 1, 1 / 4, 1.0, 20.0),
        ("Dale", 2, 23, 1, 1 / 3, 1.0, 10.0),
        ("Hill", 1, 10, 3, 3 / 4, 2.0, 10.0),
    ]
