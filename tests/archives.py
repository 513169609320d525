"""Helpers for building test archives and querying archives with DuckDB."""

import csv
import io
import math
import random
from datetime import timedelta

import duckdb
import pyarrow.parquet as pq

from cabledger import duckdb_sql
from cabledger.schema import CHARGE_COLUMNS, BASE_TRIP_SCHEMA, TRIPS_SCHEMA
from tests.rows import (
    LANDING_SCHEMA,
    make_arrow_table,
    rename_to_source_columns,
    assert_same_rows,
    at,
    trip,
    to_tuples,
)

DRIFTED_SCHEMA = {
    "file_month": "string",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    **dict.fromkeys(
        ["VendorID", "DOLocationID", "PULocationID", "Passenger_Count"], "bigint"
    ),
    "Trip_Distance": "double",
    "RatecodeID": "bigint",
    "store_and_fwd_flag": "string",
    "payment_type": "bigint",
    **dict.fromkeys(
        ["total_amount", "fare_amount", "EXTRA", "mta_tax", "tip_amount"], "double"
    ),
    **dict.fromkeys(["improvement_surcharge", "airport_fee", "district_fee"], "double"),
    "tolls_amount": "string",
    "meter_note": "string",
}

# Synthetic zones with duplicate names, names that differ only in case or whitespace, and nulls.
ZONES = [
    (1, "Hill", "Market"),
    (2, "Hill", "Market"),
    (3, "Dale", "Market"),
    (4, "hill", "Market "),
    (5, "Dale", 'The "Old" Gate, Upper\\'),
    (6, None, "Beyond"),
    (7, "Île", None),
    (8, "N/A", "N/A"),
    (2**40, "Dale", "Far"),
]

# Timestamps near day, month and year boundaries, and in hours that DST skips or repeats.
BUSY_TIMESTAMPS = [
    "2023-12-31 23:50:00",
    "2024-01-31 23:45:00",
    "2024-03-10 02:15:00",
    "2024-03-17 02:15:00",
    "2024-06-30 23:50:00",
    "2024-11-03 01:30:00",
    "2024-11-30 23:50:00",
]

TOLL_STRINGS = ["6.35", " -7 ", "", "6,35", "1e2", "5.", "NaN", "7\n", None]


def write_archive(folder, **tables):
    """Write an archive's tables as Parquet files. Omitted trip tables are written empty."""
    schemas = {
        "raw_trips": LANDING_SCHEMA,
        "reissued_trips": {
            "file_month": "string",
            "revision": "int",
            **BASE_TRIP_SCHEMA,
        },
        "redelivered_trips": {
            "file_month": "string",
            "revision": "int",
            **BASE_TRIP_SCHEMA,
        },
        "inspected_trips": {**LANDING_SCHEMA, "verdict": "string"},
        "drifted_trips": DRIFTED_SCHEMA,
        "loaded_trips": TRIPS_SCHEMA,
        "taxi_zones": {"LocationID": "bigint", "Borough": "string", "Zone": "string"},
        "zone_csv_lines": {"line_no": "bigint", "line_text": "string"},
    }
    tables = {"taxi_zones": ZONES, **tables}
    for name, schema in schemas.items():
        table = make_arrow_table(tables.get(name, []), schema)
        uses_source_names = name.startswith(
            ("raw_", "reissued_", "redelivered_", "inspected_")
        )
        pq.write_table(
            rename_to_source_columns(table) if uses_source_names else table,
            folder / f"{name}.parquet",
        )
    return str(folder)


def _make_edge_case_trip(rng):
    def pick(common, *rare):
        return rng.choice(rare if rng.random() < 0.06 else common)

    def jitter():
        return timedelta(microseconds=pick([0, 0, 0, 1, -1, 500_000], 999_999))

    pickup = at(rng.choice(BUSY_TIMESTAMPS)) + timedelta(
        seconds=150 * rng.randrange(-30, 30)
    )
    duration_seconds = pick([150, 300, 450, 600, 1800, 3600], 0, -60, 1, 28_799, 28_800)
    row = trip(
        pickup + jitter(),
        dropoff_datetime=pickup + timedelta(seconds=duration_seconds) + jitter(),
        vendor_id=pick([1, 2, 2], 6, None),
        passenger_count=pick(
            [1.0, 1.0, 2.0, 3.0, 3.0, 4.0], 0.0, 0.5, 3.5, 6.0, math.nan, None
        ),
        trip_distance=pick(
            [0.5, 1.0, 2.37, 8.0], 0.0, -0.01, 0.1, 500.0, 500.01, math.nan, None
        ),
        ratecode_id=pick([1.0, 1.0, 2.0], 1.5, 99.0, math.nan, None),
        store_and_fwd_flag=pick(["N", "Y"], "y", " N", "", "Ｙ", None),
        pu_location_id=pick([1, 1, 1, 2, 3, 4, 5, 6], 7, 2**40, 0, 999, None),
        do_location_id=pick([1, 2, 2, 2, 3, 5], 4, 7, 2**40, -1, None),
        fare_amount=pick(
            [8.0, 8.0, 8.0, 9.9, 10.05], 0.0, -0.0, -0.01, 40.0, 50.0, math.nan, None
        ),
        tip_amount=pick([0.0, 0.01, 1.6, 2.01], -1.0, 250.0, None),
        extra=pick([0.0, 1.0], -0.0, math.nan, None),
        congestion_surcharge=pick([2.5], math.nan, None),
        total_amount=pick([10.5, 12.51, 13.1], 0.0, -10.5, math.nan, None),
    )
    anomalies = [
        {"pickup_datetime": None},
        {"dropoff_datetime": None},
        {"pickup_datetime": at("2087-06-01 10:00:00")},
        {"dropoff_datetime": at("1969-12-31 23:59:59.500000")},
        {"tip_amount": math.nan, "pu_location_id": 7},
        *(
            {"file_month": month}
            for month in ("2024-01", "2024-02", "2024-04", "2024-07")
        ),
    ]
    return {**row, **pick([{}], *anomalies)}


def _make_drifted_row(row, rng):
    def to_nullable_int(value):
        return None if value is None or math.isnan(value) else int(value)

    return {
        **row,
        "tpep_pickup_datetime": row["pickup_datetime"],
        "tpep_dropoff_datetime": row["dropoff_datetime"],
        "VendorID": rng.choice([1, 2, 2**40]),
        "PULocationID": row["pu_location_id"],
        "DOLocationID": row["do_location_id"],
        "Passenger_Count": to_nullable_int(row["passenger_count"]),
        "Trip_Distance": row["trip_distance"],
        "RatecodeID": to_nullable_int(row["ratecode_id"]),
        "EXTRA": row["extra"],
        "district_fee": rng.choice([0.75, None, math.nan]),
        "tolls_amount": rng.choice(TOLL_STRINGS),
        "meter_note": rng.choice([None, 'a "note"\nover two lines ' * 200]),
    }


def make_edge_case_tables(seed):
    """Generate tables with few zones and timestamps, so ties, duplicates and boundary values recur.

    The data quality issues in the rows and CSV lines are synthetic.
    """
    rng = random.Random(seed)

    def generate_trips(count, *months):
        rows = (_make_edge_case_trip(rng) for _ in range(count))
        return [row for row in rows if not months or row["file_month"] in months]

    def make_reversal(row):
        negated = {
            name: row[name] and -row[name] for name in (*CHARGE_COLUMNS, "total_amount")
        }
        return {**row, **negated, "payment_type": 4}

    raw_trips = generate_trips(2500)
    raw_trips += (
        rng.sample(raw_trips, 150)
        + [trip("2024-03-10 02:30:00", passenger_count=3.0)] * 800
    )
    raw_trips += [
        {**row, "file_month": "2024-02"} for row in rng.sample(raw_trips, 100)
    ]
    raw_trips += [make_reversal(row) for row in rng.sample(raw_trips, 100)]
    march_trips = [row for row in raw_trips if row["file_month"] == "2024-03"]
    revisions = {
        ("2024-03", 2): march_trips[::2],
        ("2024-03", 10): march_trips[50:]
        + march_trips[-20:]
        + generate_trips(200, "2024-03"),
        ("2024-06", 0): generate_trips(100, "2024-01"),
        ("2024-09", -1): [trip("2024-09-09 09:00:00")],
    }
    april_trips = [
        trip(f"2024-04-{day:02d} 09:00:00", vendor_id=vendor)
        for vendor, copies in ((6, 1), (2, 12))
        for day in range(1, 31)
        for _ in range(copies)
    ]
    stored_measures = [(15.0, 5.0)] * 9 + [
        (None, 5.0),
        (math.nan, 5.0),
        (480.0, 5.0),
        (15.0, None),
    ]
    csv_buffer = io.StringIO()
    zone_updates = [
        (1, "Dale", "Market"),
        (2, "", "New"),
        (999, "Shore", "Pier"),
        ("x", "Hill", "Bad"),
    ]
    header = ("LocationID", "Borough", "Zone")
    csv.writer(csv_buffer).writerows([header, *ZONES[1:], (), *zone_updates, (9, "A")])
    return {
        "raw_trips": raw_trips,
        "reissued_trips": [
            {**row, "file_month": month, "revision": revision}
            for (month, revision), rows in revisions.items()
            for row in rows
        ],
        "redelivered_trips": [
            {**row, "revision": revision}
            for revision, rows in enumerate(
                [
                    april_trips,
                    april_trips[::2],
                    april_trips[::2],
                    april_trips[30:],
                    april_trips[1:],
                ]
            )
            for row in rows
        ],
        "drifted_trips": [
            _make_drifted_row(row, rng)
            for row in generate_trips(900, "2024-12")
            + [trip("2025-01-05 10:00:00")] * 30
        ],
        "loaded_trips": [
            {**row, **dict(zip(list(TRIPS_SCHEMA)[-2:], rng.choice(stored_measures)))}
            for row in generate_trips(900) + [trip("2023-10-31 23:59:59.999999")]
        ],
        "zone_csv_lines": list(enumerate(csv_buffer.getvalue().splitlines(), start=1)),
    }


def run_sql(archive, query):
    """Run a DuckDB query against an archive's tables and return an Arrow table."""
    table_names = (
        "raw_trips",
        "reissued_trips",
        "drifted_trips",
        "loaded_trips",
        "taxi_zones",
    )
    with duckdb.connect() as conn:
        for name in (*table_names, "zone_csv_lines", "redelivered_trips"):
            # Parquet statistics exclude NaN, so without can_have_nan DuckDB assumes there are none.
            scan_sql = f"read_parquet('{archive}/{name}.parquet', can_have_nan = true)"
            conn.execute(f"CREATE VIEW {name} AS FROM {scan_sql}")
        return conn.sql(query).to_arrow_table()


def expected_trips(archive):
    """Return the archive's plausible trips as a pandas DataFrame, computed without Spark."""
    return run_sql(
        archive, duckdb_sql.load_statements()["publish_staging_view"]
    ).to_pandas()


def read_zone_lookup(archive):
    return run_sql(archive, "FROM taxi_zones ORDER BY LocationID").to_pandas()


def _get_type_families(table):
    """Map each column to its type, ignoring bit width."""
    return {field.name: str(field.type).rstrip("0123456789") for field in table.schema}


def assert_same_table(actual, expected):
    columns = actual.column_names
    assert _get_type_families(actual) == _get_type_families(expected)
    assert_same_rows(to_tuples(actual, columns), to_tuples(expected, columns))


def assert_matches_sql(result_df, archive, query):
    assert_same_table(result_df.toArrow(), run_sql(archive, query))
