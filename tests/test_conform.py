"""Tests for detecting schema drift and conforming files to the expected schema."""

import pytest

from cabledger.operators.conform import conform_by_name, standardize_columns
from cabledger.quality.editions import layout_drift
from cabledger.schema import LANDED_COLUMN_NAMES
from tests.rows import at, make_df, trip, values


def test_known_columns_are_renamed_case_insensitively_and_others_pass_through(spark):
    df = spark.sql("SELECT 1L AS vendorid, 2D AS EXTRA, 'x' AS `Meter.Note`")
    assert standardize_columns(df).dtypes == [
        ("vendor_id", "bigint"),
        ("extra", "double"),
        ("Meter.Note", "string"),
    ]


def test_utc_timestamps_preserve_wall_clock_time(spark):
    df = spark.sql("SELECT TIMESTAMP '2024-02-01 01:00:00.5Z' AS tpep_pickup_datetime")
    assert values(standardize_columns(df), "pickup_datetime") == [
        at("2024-02-01 01:00:00.500")
    ]


def test_columns_are_matched_by_name_and_cast(spark):
    df = spark.sql("SELECT 'x' AS surplus, 3L AS B, 5000000000L AS A")
    conformed_df = conform_by_name(df, {"a": "int", "b": "double", "c": "string"})
    assert conformed_df.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]
    assert conformed_df.collect() == [(None, 3.0, None)]


def test_only_plain_decimal_strings_are_parsed(spark):
    # The malformed amounts are synthetic.
    malformed = [
        "",
        "n/a",
        "6,35",
        "$1",
        "1e2",
        "+1",
        ".5",
        "5.",
        "NaN",
        "1d",
        "7\n",
        "\t7",
        "７",
    ]
    df = make_df(
        spark, [(text,) for text in [" 6.35 ", "-7", *malformed]], {"toll": "string"}
    )
    tolls = [row.toll for row in conform_by_name(df, {"toll": "double"}).collect()]
    assert tolls == [6.35, -7.0] + [None] * len(malformed)


def test_ambiguous_column_names_are_rejected(spark):
    with pytest.raises(ValueError, match="several columns match extra"):
        conform_by_name(spark.sql("SELECT 1 AS extra, 2 AS EXTRA"), {"extra": "double"})


def test_layout_drift_reports_schema_changes_and_lost_value_counts(spark):
    baseline_df = make_df(spark, [trip(), trip(vendor_id=2)]).withColumnsRenamed(
        LANDED_COLUMN_NAMES
    )
    assert layout_drift([baseline_df]).collect() == []
    drifted_df = (
        baseline_df.drop("mta_tax", "tolls_amount")
        .withColumnRenamed("extra", "EXTRA")
        .selectExpr(
            "*",
            "IF(VendorID = 1, '6.35', 'n/a') AS tolls_amount",
            "0.75D AS district_fee",
        )
    )
    assert values(layout_drift([drifted_df]).drop("file_month"), "*") == [
        ("EXTRA", "respelled", "double", "double", 0),
        ("district_fee", "unknown", None, "double", 2),
        ("mta_tax", "missing", "double", None, 0),
        ("tolls_amount", "retyped", "double", "string", 1),
    ]
