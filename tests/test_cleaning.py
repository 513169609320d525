"""Test one month of edge cases, from landed rows to reports, against hand-computed results."""

import math
from collections import Counter

import pytest

from cabledger.months import Month
from cabledger.operators.cleaning import (
    Rules,
    clean_trips,
    get_plausible_trips,
    get_rejected_trips,
)
from cabledger.operators.marts import fact_trips, monthly_summary, stage_trips
from cabledger.quality.landed_files import cleaning_counts, rule_impact
from cabledger.reports import overview
from cabledger.schema import FACTS_SCHEMA, REQUIRED_COLUMNS, SUMMARY_SCHEMA
from tests.rows import (
    make_df,
    make_route_trip,
    make_staged_trips_df,
    table_rows,
    trip,
    values,
    make_zones_df,
)

REJECTED_TRIPS_BY_REASON = {
    "incomplete": [
        *(trip(**{name: None}) for name in REQUIRED_COLUMNS),
        trip(fare_amount=math.nan),
        trip(passenger_count=math.nan),
    ],
    "negative_amount": [trip(fare_amount=-0.01), trip(total_amount=-0.01)],
    "distance": [trip(trip_distance=-0.01), trip(trip_distance=500.01)],
    "passengers": [trip(passenger_count=0.0)],
    "wrong_month": [
        trip(pickup, file_month="2024-01")
        for pickup in (
            "2023-12-31 23:59:59.999999",
            "2024-02-01 00:00:00",
            "2023-01-15 10:00:00",
        )
    ],
    "duration": [trip(minutes=0), trip(minutes=-1), trip(minutes=480)],
    "cost_per_mile": [trip(trip_distance=0.0), trip(fare_amount=200.0)],
}
VALID_TRIPS = [
    trip(),
    trip(trip_distance=500.0),
    trip(fare_amount=0.0),
    trip(tip_amount=None),
    trip(tip_amount=-1.0),
    trip("2024-01-31 23:59:59"),
    trip(vendor_id=6, payment_type=0, ratecode_id=99.0, store_and_fwd_flag=None),
    make_route_trip(999, None),
]


@pytest.fixture(scope="module")
def landed(spark):
    return make_df(
        spark,
        VALID_TRIPS
        + [row for rows in REJECTED_TRIPS_BY_REASON.values() for row in rows],
    )


@pytest.fixture(scope="module")
def facts(spark, landed):
    return fact_trips(stage_trips(clean_trips(landed), make_zones_df(spark)))


def test_each_row_becomes_a_fact_or_is_rejected_by_first_failed_rule(landed, facts):
    reason_counts = Counter(values(get_rejected_trips(landed), "reason"))
    assert reason_counts == {
        reason: len(rows) for reason, rows in REJECTED_TRIPS_BY_REASON.items()
    }
    assert facts.count() == len(VALID_TRIPS)
    assert facts.dtypes == list(FACTS_SCHEMA.items())


def test_trips_table_retains_rows_rejected_only_in_staging(landed):
    assert values(cleaning_counts(landed), "*") == [("2024-01", 29, 13, 16)]
    cleaned_df = clean_trips(landed.drop("file_month"), Month(2024, 1))
    assert values(overview.trips_per_month(cleaned_df), "trips") == [13]


def test_summary_measures(facts):
    summary_df = monthly_summary(facts)
    assert summary_df.dtypes == list(SUMMARY_SCHEMA.items())
    assert values(summary_df.drop("trip_month", "vendor_name"), "*") == [
        ("Credit Card", "Hill", 6, 6, 85, 15, 8.33, 1.4, 12.5, 15, 90, 3.34),
        ("Credit Card", None, 1, 1, 2, 15, 10, 2, 20, 15, 15, 5),
        ("Unknown", "Hill", 1, 1, 2, 15, 10, 2, 20, 15, 15, 5),
    ]


def test_vendor_tips_averages_summary_rows_and_borough_fares_averages_trips(facts):
    vendor_rows = overview.vendor_tips(monthly_summary(facts)).collect()
    assert [(row.avg_tip_pct, row.total_revenue) for row in vendor_rows] == [
        (20, 15),
        (16.25, 105),
    ]
    assert overview.borough_fares(facts).collect() == [
        ("Hill", 7, 8.57, 14),
        (None, 1, 10, 20),
    ]


def test_rule_impact_counts_rows_recovered_by_relaxing_a_rule(landed):
    impact_by_rule = {row.rule: row for row in rule_impact(landed).collect()}
    # The null, negative and over-limit distances all fail; only the last has a cost per mile.
    assert (
        impact_by_rule["distance"].rows_broken,
        impact_by_rule["distance"].rows_only,
    ) == (3, 1)
    relaxed_rules = Rules(max_distance=600)
    assert (
        get_plausible_trips(
            clean_trips(landed, rules=relaxed_rules), relaxed_rules
        ).count()
        == len(VALID_TRIPS) + 1
    )


def test_staging_retains_duplicate_trips_and_fans_out_on_duplicate_zone_ids(spark):
    zones_df = make_zones_df(spark, [(1, "Hill", "A"), (1, "Dale", "A")])
    staged_df = stage_trips(table_rows(spark, [trip(), trip()]), zones_df)
    assert (
        values(staged_df, "pu_borough", "do_borough")
        == [("Dale", None)] * 2 + [("Hill", None)] * 2
    )


def test_tied_zones_sort_by_code_point_with_nulls_last(spark):
    zones = [(1, "b", "x"), (2, "B", "y"), (3, "B", None), (4, "É", "x"), (5, "É", "x")]
    trips_df = make_staged_trips_df(
        spark, [make_route_trip(origin, 1) for origin in range(1, 7)], zones
    )
    busiest_zones = (
        overview.busiest_pickup_zones(trips_df, top=4).drop("avg_fare").collect()
    )
    assert busiest_zones == [
        ("É", "x", 2),
        ("B", "y", 1),
        ("B", None, 1),
        ("b", "x", 1),
    ]
