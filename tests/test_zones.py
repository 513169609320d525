"""Tests for loading the zone lookup from CSV and maintaining its SCD Type 2 history."""

import csv
import io
import random

import pytest

from cabledger.plans.zone_history import merge_zone_history, trips_by_version
from cabledger.plans.zones import SeedReport, seed_zones
from cabledger.sources.zone_csv import deduplicate_zones, read_zone_csv
from tests.rows import (
    assert_same_rows,
    at,
    to_local_path,
    make_route_trip,
    table_rows,
    values,
    make_zones_df,
)


def seed(warehouse, folder, csv_text):
    to_local_path(folder / "zones.csv").write_bytes(csv_text.encode())
    return seed_zones(warehouse, folder / "zones.csv")


def test_only_valid_lines_are_loaded(warehouse, folder):
    # The malformed lines are synthetic test data.
    invalid_lines = [
        "LocationID,Borough,Zone",
        "",
        "3,A",
        "4,A,B,C",
        "4,A,B,",
        ",A,B",
        "x,A,B",
        "+5,A,B",
    ]
    invalid_lines += ["-5,A,B", " 5,A,B", "５,A,B", "1" * 19 + ",A,B", '6,"A,B']
    valid_lines = [
        '"1",N/A,"Park, ""Old"" \\"',
        '002,"", padded ',
        "2,null,",
        "9" * 18 + ",a\\,\\N",
    ]
    for _ in range(2):
        report = seed(warehouse, folder, "\n".join(invalid_lines + valid_lines) + "\n")
    assert report == SeedReport(len(valid_lines), len(invalid_lines), repeated_ids=(2,))
    assert values(warehouse.zones.read(), "*") == [
        (1, "N/A", 'Park, "Old" \\'),
        (2, "null", None),
        (2, None, " padded "),
        (10**18 - 1, "a\\", "\\N"),
    ]


def test_csv_round_trip_preserves_special_characters(warehouse, folder):
    rng = random.Random(5)

    def generate_text():
        return "".join(rng.choices('a"", \\\t#é́😀 ', k=rng.randrange(6))) or None

    zones = [(zone_id, generate_text(), generate_text()) for zone_id in range(3000)] + [
        (3000, "x", 'a,"' * 20_000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(zones[::2])
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(zones[1::2])
    assert seed(warehouse, folder, "﻿" + buffer.getvalue()).invalid_lines == 0
    assert_same_rows(values(warehouse.zones.read(), "*"), zones)


def test_extra_header_columns_are_dropped(warehouse, folder):
    lines = [
        '"LocationID","Borough","Zone","area"',
        '1,"Hill","A","North, Upper"',
        "2,Dale,B",
    ]
    assert seed(warehouse, folder, "\r\n".join(lines)) == SeedReport(
        1, 2, repeated_ids=()
    )
    assert values(warehouse.zones.read(), "*") == [(1, "Hill", "A")]


JULY, OCTOBER = at("2024-07-01"), at("2024-10-01")
INITIAL_ZONES = [(1, "Hill", None), (2, "Dale", "B"), (3, "Dale", "C")]
UPDATED_ZONES = [(1, "Hill", None), (2, "Hill", "B"), (4, "Shore", "D")]


def test_history_keeps_all_versions_and_ignores_replayed_snapshots(spark, warehouse):
    def merge_snapshot(zones, valid_from):
        return merge_zone_history(warehouse, make_zones_df(spark, zones), valid_from)

    snapshots = [
        (INITIAL_ZONES, None),
        (UPDATED_ZONES, JULY),
        (INITIAL_ZONES[:2], OCTOBER),
    ]
    assert [merge_snapshot(*snapshot) for snapshot in snapshots + snapshots[1:]] == [
        3,
        4,
        3,
        0,
        0,
    ]
    with pytest.raises(ValueError, match="already reaches"):
        merge_snapshot(INITIAL_ZONES, JULY)
    with pytest.raises(ValueError, match="each id once"):
        merge_snapshot(INITIAL_ZONES * 2, at("2025-01-01"))

    trips = [
        make_route_trip(2, 2, "2024-06-30 23:45:00"),
        make_route_trip(2, 3, JULY),
        make_route_trip(4, 1, OCTOBER),
    ]
    version_totals_df = trips_by_version(
        table_rows(spark, trips), warehouse.zone_history.read()
    )
    assert values(version_totals_df.drop("zone_name"), "*") == [
        (1, None, None, "Hill", 0, 1, 0),
        (2, JULY, OCTOBER, "Hill", 1, 1, 15),
        (2, OCTOBER, None, "Dale", 0, 0, 0),
        (2, None, JULY, "Dale", 1, 0, 15),
        (3, None, JULY, "Dale", 0, 0, 0),
        (4, JULY, OCTOBER, "Shore", 0, 0, 0),
    ]


def test_deduplicate_zones_keeps_last_valid_line_per_id(folder):
    to_local_path(folder / "zones.csv").write_text(
        "1,Hill,A\n2,Dale,B\n1,,A\n1,Shore\n"
    )
    deduplicated_df = deduplicate_zones(read_zone_csv(folder / "zones.csv"))
    assert values(deduplicated_df, "*") == [(1, None, "A"), (2, "Dale", "B")]
