"""Audit and report tests on small datasets with synthetic data quality issues."""

import pytest

from cabledger.months import Month
from cabledger.quality import accounts, editions, outages, surcharges
from cabledger.reports.release import publishable_flows
from cabledger.reports.revenue import revenue_change_causes
from tests.rows import (
    LANDING_SCHEMA,
    at,
    make_df,
    make_route_trip,
    make_staged_trips_df,
    table_rows,
    trip,
    values,
    make_zones_df,
)


def test_outage_losses_are_estimated_and_exclude_citywide_drops(spark):
    anomalous_counts = {10: {1: 2, 2: 25}, 20: {1: 4, 2: 2}, 29: {2: 10}}
    trips = [
        trip(f"{day} 12:00:00", vendor_id=vendor)
        for day in Month(2024, 2).days
        for vendor, count in anomalous_counts.get(day.day, {1: 40, 2: 20}).items()
        for _ in range(count)
    ]
    losses_df = outages.outage_losses(table_rows(spark, trips))
    actual = values(
        losses_df, "vendor_id", "day(pickup_date)", "missing_trips", "missing_revenue"
    )
    assert actual == [(1, 10, 38, 38 * 15), (1, 29, 20, 20 * 15)]


@pytest.mark.parametrize("silent_days", [20, 29])
def test_outage_losses_are_estimated_for_most_or_all_of_a_month(spark, silent_days):
    outage_dates = Month(2024, 2).days[:silent_days]
    trips = [
        trip(f"{day} 12:00:00", vendor_id=vendor)
        for month in Month(2024, 1).through(Month(2024, 3))
        for day in month.days
        for vendor in [2] * 10 + [1] * (0 if day in outage_dates else 16)
    ]
    losses_df = outages.outage_losses(table_rows(spark, trips))
    actual = values(
        losses_df, "vendor_id", "pickup_date", "missing_trips", "missing_revenue"
    )
    assert actual == [(1, day, 16, 16 * 15) for day in outage_dates]


def test_flagged_revision_is_not_used_as_baseline(spark):
    daily_trips = [trip(f"{day} 09:00:00") for day in Month(2024, 2).days]
    complete = daily_trips * 12 + [{**row, "vendor_id": 2} for row in daily_trips]
    truncated = complete[-58:]
    wrong_month = [trip(file_month="2024-02")]
    revisions = [
        complete,
        truncated,
        truncated,
        wrong_month,
        truncated,
        daily_trips * 12,
        complete,
    ]
    rows = [
        {**row, "revision": revision}
        for revision, file_rows in enumerate(revisions)
        for row in file_rows
    ]
    screened_df = editions.screen_editions(
        make_df(spark, rows, {**LANDING_SCHEMA, "revision": "int"})
    )
    actual = [warning for _, warning in values(screened_df, "revision", "warning")]
    assert actual == [
        None,
        "shrunk",
        "shrunk",
        "mostly_rejected",
        "shrunk",
        "vendor_missing",
        None,
    ]


def test_reporting_gaps_detects_sub_minute_gaps_and_breaks_ties_by_earliest_start(
    spark,
):
    times = ["23:59:00", "23:59:00.900000", "23:59:21", "23:59:42", "23:59:59"]
    trips = [trip(f"2024-01-31 {time}") for time in times] + [
        trip("2024-02-01 00:00:19")
    ]
    gaps_df = outages.reporting_gaps(table_rows(spark, trips), top=3)
    actual = values(gaps_df, "gap_rank", "second(gap_start)", "gap_seconds")
    assert actual == [(1, 0, 21), (2, 21, 21), (3, 59, 20)]


def test_surcharge_deviations_use_comparable_trips_as_baseline(spark):
    night = "2024-01-15 23:00:00"
    noon = "2024-01-15 12:00:00"
    baseline_trips = [trip(night, extra=1.0), trip(noon, extra=0.0)] * 3
    suspect_charges = [
        (night, 0.0),
        (night, 1.0),
        (noon, 2.5),
        (noon, 2.5),
        (noon, None),
    ]
    trips = baseline_trips + [
        trip(time, vendor_id=2, extra=extra) for time, extra in suspect_charges
    ]
    extras_df = surcharges.surcharge_deviations(
        make_staged_trips_df(spark, trips)
    ).filter("charge = 'extra'")
    actual = values(extras_df.drop("trip_month", "charge"), "*")
    assert actual == [(1, 6, 0, 0, 0, 0), (2, 4, 2, 500, 1, 100)]


def test_publishable_flows_rolls_up_groups_below_min_trips(spark):
    zones_df = make_zones_df(
        spark, [(1, "Hill", "A"), (2, "Dale", "B"), (3, "Dale", "C")]
    )
    trips = [make_route_trip(1, 2, "2024-01-15 08:30:00")] * 3
    trips += [
        make_route_trip(1, 2, f"2024-01-15 {hour}:00:00") for hour in (10, 11, 12)
    ]
    trips += [
        make_route_trip(2, 1),
        make_route_trip(3, 1),
        make_route_trip(3, 1),
        make_route_trip(1, 3),
        make_route_trip(None, 3),
    ]
    flows_df = publishable_flows(table_rows(spark, trips), zones_df, min_trips=3)
    assert values(flows_df, "*") == [
        ("boroughs by day", at("2024-01-15"), "Dale", "Hill", None, None, 3, 45),
        ("city by month", at("2024-01-01"), None, None, None, None, 2, 30),
        ("zones by day", at("2024-01-15"), "Hill", "Dale", 1, 2, 3, 45),
        ("zones by hour", at("2024-01-15 08:00"), "Hill", "Dale", 1, 2, 3, 45),
    ]


def test_net_revenue_deducts_duplicates_and_reversals_once(spark):
    reversal = trip(file_month="2024-02", fare_amount=-10.0, total_amount=-15.0)
    landed_df = make_df(
        spark, [trip()] * 3 + [reversal] * 2 + [trip(total_amount=20.0)]
    )
    revenue_df = accounts.net_revenue(landed_df)
    actual = values(
        revenue_df, "mart_cents", "repeated_cents", "reversed_cents", "net_cents"
    )
    assert actual == [(6500, 3000, 1500, 2000)]


def test_amendments_classifies_trips_as_added_amended_or_withdrawn(spark):
    original_df = make_df(
        spark, [make_route_trip(1, 1), make_route_trip(1, 2), make_route_trip(1, 3)]
    )
    latest_trips = [
        make_route_trip(1, 1),
        make_route_trip(1, 2, tip_amount=None, total_amount=13.0),
        make_route_trip(1, 4),
    ]
    revised_rows = [{**row, "revision": 1} for row in latest_trips]
    changes_df = editions.amendments(
        original_df, make_df(spark, revised_rows, {**LANDING_SCHEMA, "revision": "int"})
    )
    assert values(changes_df, "change", "amended_columns", "cents_gained") == [
        ("added", None, 1500),
        ("amended", "tip_amount,total_amount", -200),
        ("withdrawn", None, -1500),
    ]


def test_revenue_change_is_decomposed_into_volume_price_and_mix(spark):
    january = [
        make_route_trip(1, 1, total_amount=10.0),
        make_route_trip(1, 2, total_amount=30.0),
    ]
    february = [make_route_trip(1, 1, "2024-02-02", total_amount=12.0)]
    february += [make_route_trip(1, 2, "2024-02-02", total_amount=30.0)] * 3
    effects_df = revenue_change_causes(make_staged_trips_df(spark, january + february))
    assert values(effects_df, "volume_effect", "price_effect", "mix_effect") == [
        (40, 2, 20)
    ]
