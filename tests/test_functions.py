"""Tests for Month and the time, money and label column expressions."""

import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cabledger.functions import clock, labels, measures, money
from cabledger.months import Month
from tests.rows import at, make_df, trip


def evaluate(spark, data_type, inputs, expression):
    df = make_df(spark, [(value,) for value in inputs], {"x": data_type})
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    "text", ["2024-13", "2024-00", "2024-1", "202401", "2024-01-01", "2024-01\n"]
)
def test_malformed_months_are_rejected(text):
    with pytest.raises(ValueError):
        Month.parse(text)


def test_month_arithmetic_crosses_years():
    december = Month.parse("2023-12")
    assert (december.start, december.end) == (at("2023-12-01"), at("2024-01-01"))
    assert list(map(str, december.through(Month(2024, 2)))) == [
        "2023-12",
        "2024-01",
        "2024-02",
    ]
    assert Month.of(date(2024, 6, 30)).folder == "year=2024/month=6"
    with pytest.raises(ValueError):
        december.through(Month(2023, 11))


def test_rounds_half_away_from_zero(spark):
    inputs = [1.005, -1.005, 2.675, 0.125, 1.004999, -0.001, math.inf, math.nan, None]
    rounded = evaluate(spark, "double", inputs, money.round_2(F.col("x")))
    assert (
        list(map(str, rounded)) == "1.01 -1.01 2.68 0.13 1.0 0.0 inf nan None".split()
    )


def test_to_cents_converts_only_finite_in_range_amounts(spark):
    inputs = [19.99, -0.07, 1.005, math.nan, math.inf, 1e300, None]
    cents = evaluate(spark, "double", inputs, money.to_cents("x"))
    assert cents == [1999, -7, 101, None, None, None, None]


def test_tip_percentage_matches_decimal_arithmetic(spark):
    cents = [
        (tip, fare) for tip in range(-40, 400) for fare in (160, 800, 1005, 2240, 6400)
    ]
    df = make_df(
        spark,
        [trip(tip_amount=tip / 100, fare_amount=fare / 100) for tip, fare in cents],
    )
    expected = [
        (Decimal(tip * 100) / fare).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for tip, fare in cents
    ]
    assert [row[0] for row in df.select(measures.tip_pct()).collect()] == list(
        map(float, expected)
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_does_not_accumulate_floating_point_error(spark, partitions):
    amounts_df = spark.range(3_000_000, numPartitions=partitions).select(
        F.lit(19.99).alias("x")
    )
    assert amounts_df.agg(money.money_sum("x")).first()[0] == 59_970_000.0


@pytest.mark.parametrize(
    ("pickup", "dropoff", "seconds"),
    [
        ("2024-01-15 10:00:00.900000", "2024-01-15 10:00:01.100000", 1),
        ("2024-01-15 10:00:00.100000", "2024-01-15 10:00:00.900000", 0),
        ("2024-03-10 01:50:00", "2024-03-10 03:10:00", 4800),
        ("2024-11-03 00:50:00", "2024-11-03 02:10:00", 4800),
        ("1970-01-01 00:00:00.500000", "1969-12-31 23:59:59.500000", -1),
    ],
)
def test_duration_uses_wall_clock_times_truncated_to_seconds(
    spark, pickup, dropoff, seconds
):
    df = make_df(spark, [trip(pickup, dropoff_datetime=at(dropoff))])
    assert df.select(measures.trip_duration_minutes()).first()[0] == seconds / 60


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    times = [at("2024-03-10 02:30:00.700000"), at("2024-02-29 23:59:59.999999")]
    round_trip_expr = clock.from_epoch_seconds(clock.epoch_seconds("x"))
    truncated = evaluate(spark, "timestamp_ntz", times, round_trip_expr)
    assert truncated == [time.replace(microsecond=0) for time in times]
    month_starts = evaluate(spark, "timestamp_ntz", times, clock.month_start("x"))
    assert month_starts == [at("2024-03-01"), at("2024-02-01")]


def test_ratios_are_null_unless_divisor_is_positive(spark):
    divisors = [4.0, 0.0, -2.0, None]
    assert evaluate(spark, "double", divisors, measures.cost_per_mile("x", "x")) == [
        1,
        *[None] * 3,
    ]
    assert evaluate(spark, "double", divisors, measures.tip_pct("x", "x")) == [
        100,
        *[None] * 3,
    ]


@pytest.mark.parametrize(
    ("codes", "known", "label", "unknown"),
    [
        (labels.PAYMENT_TYPES, 3, "No Charge", [0, 5, None]),
        (labels.VENDORS, 2, "VeriFone", [6, None]),
        (labels.RATE_CODES, 6.0, "Group Ride", [1.5, 99.0, math.nan, None]),
        (labels.STORE_AND_FORWARD_FLAGS, "N", "Live Trip", ["y", "N ", "", None]),
    ],
)
def test_codes_are_labelled_only_on_an_exact_match(spark, codes, known, label, unknown):
    df = make_df(
        spark, [trip(**{codes.code_column: code}) for code in [known, *unknown]]
    )
    actual = [row[0] for row in df.select(codes.label()).collect()]
    assert actual == [label] + ["Unknown"] * len(unknown)
