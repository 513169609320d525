"""Test general-purpose operators against brute-force implementations."""

import math
import random
import re
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabledger.functions.keys import group_key
from cabledger.operators import order_statistics
from cabledger.operators.chains import find_chain_heads, running_clamp
from cabledger.operators.checks import AcceptedValues, NotNull, run_checks
from cabledger.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    find_new_rows,
)
from cabledger.operators.running import with_running_totals
from tests.rows import assert_same_rows, make_df, values

KEY_VALUE_SCHEMA = {"key": "int", "value": "double"}


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(3)
    return {
        0: [2.5],
        1: [1.0, 3.0],
        2: [7.0] * 400 + [6.9, 7.1],
        3: [rng.lognormvariate(0, 3) for _ in range(700)],
        4: [5 + rng.randrange(900) * 1e-12 for _ in range(900)] + [5.3],
    }


@pytest.fixture(scope="module")
def grouped(spark, groups):
    return make_df(
        spark,
        [(key, value) for key, samples in groups.items() for value in samples],
        KEY_VALUE_SCHEMA,
    )


def test_interpolated_percentiles(grouped, groups):
    percentiles = {"lowest": 0, "middle": 50, "upper": 95, "highest": 100}
    result = order_statistics.interpolated_percentiles(
        grouped, ["key"], "value", percentiles
    )
    expected = [
        (
            key,
            len(samples),
            *np.percentile(samples, list(percentiles.values())).tolist(),
        )
        for key, samples in groups.items()
    ]
    assert_same_rows(values(result, "*"), expected)


@pytest.mark.parametrize("max_sorted", [3, 10_000])
def test_continuous_value_at_rank_is_exact(grouped, groups, max_sorted):
    result = order_statistics.continuous_value_at_rank(
        grouped, ["key"], "value", "(n + 9) DIV 10", max_sorted
    )
    expected = {
        key: sorted(samples)[math.ceil(len(samples) / 10) - 1]
        for key, samples in groups.items()
    }
    assert dict(result.collect()) == expected


def test_running_totals_carry_across_blocks(spark):
    df = spark.range(200).repartition(5)
    totals = with_running_totals(
        df, F.expr("id * id DIV 3000"), ["id"], {"ids": F.col("id")}
    )
    expected = [(total, sum(range(200))) for total in accumulate(range(200))]
    assert values(totals, "running_ids", "total_ids") == expected


def test_fits_broadcast_accounts_for_string_size(spark, settings):
    settings({BROADCAST_LIMIT_SETTING: 10_000})
    assert fits_broadcast(spark.range(10).selectExpr("id", "'short'"))
    assert not fits_broadcast(spark.range(10).selectExpr("id", "repeat('x', 2000)"))
    assert not fits_broadcast(spark.range(10).selectExpr("array(repeat('x', 2000))"))
    assert not fits_broadcast(spark.range(1000))


def test_find_new_rows_shuffles_only_fingerprints(spark, settings, plan_of):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    existing_df = make_df(
        spark,
        [(1, math.nan), (None, 0.0), (2, None), (2, None), (9, 9.0)],
        KEY_VALUE_SCHEMA,
    )
    incoming_rows = [(1, math.nan), (None, -0.0), (2, None), (2, 0.0), (None, None)]
    new_df = find_new_rows(
        make_df(spark, incoming_rows, KEY_VALUE_SCHEMA),
        existing_df,
        list(KEY_VALUE_SCHEMA),
    )
    assert values(new_df, "*") == [(2, 0.0), (None, None)]
    assert re.search(r"Exchange\nInput \[2\]: \[fingerprint_high", plan_of(new_df))


@pytest.mark.parametrize("grouping", [0, 1])
def test_group_key_distinguishes_nulls_from_values(spark, grouping):
    flags_sql = "VALUES (true), (false), (NULL)"
    df = spark.sql(f"SELECT * FROM ({flags_sql}) one (a), ({flags_sql}) other (b)")
    assert df.select(group_key(grouping, ["a", "b"])).distinct().count() == 9


def test_running_clamp_carries_across_nested_blocks(spark):
    rng = random.Random(8)
    bounds = [
        (position, rng.randrange(-9, 4), rng.randrange(-3, 9)) for position in range(90)
    ]
    df = make_df(spark, bounds, dict.fromkeys(["place", "low", "high"], "bigint"))
    expected = accumulate(
        bounds, lambda acc, row: min(max(acc, row[1]), row[2]), initial=0
    )
    result = running_clamp(df, len(bounds), block_rows=5)
    assert values(result, "place", "before") == list(enumerate(expected))[:-1]


def test_find_chain_heads_resolves_long_chains(spark):
    links = (
        spark.range(100).filter("id % 40 > 0").selectExpr("id", "id - 1 AS previous")
    )
    assert values(find_chain_heads(links), "*") == [
        (n, n - n % 40) for n in range(100) if n % 40
    ]


def test_checks_count_failing_rows(spark):
    rows = [("Cash", math.nan), ("Voucher", 1.0), (None, None), ("cash", 2.0)]
    df = make_df(spark, rows, {"label": "string", "fare": "double"})
    checks = [NotNull("fare"), AcceptedValues("label", ("Cash", "Dispute"))]
    results = run_checks(
        {"full": df, "empty": df.limit(0)}, {"full": checks, "empty": checks}
    )
    assert values(results, "*") == [
        ("empty", "fare", "not_null", 0, 0, True),
        ("empty", "label", "accepted_values", 0, 0, True),
        ("full", "fare", "not_null", 4, 1, False),
        ("full", "label", "accepted_values", 4, 2, False),
    ]
