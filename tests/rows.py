"""Helpers for building small inputs and comparing results. All trips and zones are synthetic."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cabledger.operators.cleaning import get_plausible_trips, with_trip_metrics
from cabledger.operators.labelling import with_labels, with_zones
from cabledger.operators.marts import with_tip_pct
from cabledger.schema import LANDED_COLUMN_NAMES, BASE_TRIP_SCHEMA, ZONES_SCHEMA, to_ddl

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
LANDING_SCHEMA = {"file_month": "string", **BASE_TRIP_SCHEMA}
TWO_ZONES = [(1, "Hill", "A"), (2, "Dale", "B")]


def at(text):
    return datetime.fromisoformat(text)


def trip(pickup="2024-01-15 10:00:00", minutes=15, **changes):
    """Build a default trip with optional overrides; ``file_month`` defaults to the pickup month."""
    start = at(pickup) if isinstance(pickup, str) else pickup
    return {
        **dict.fromkeys(BASE_TRIP_SCHEMA, 0.0),
        "file_month": f"{start:%Y-%m}",
        "vendor_id": 1,
        "pickup_datetime": start,
        "dropoff_datetime": start + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecode_id": 1.0,
        "store_and_fwd_flag": "N",
        "pu_location_id": 1,
        "do_location_id": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 15.0,
        **changes,
    }


def make_route_trip(origin, destination, *time_args, **changes):
    return trip(
        *time_args, pu_location_id=origin, do_location_id=destination, **changes
    )


def trips_in(month, count, **changes):
    return [trip(f"{month}-10 08:00:00", **changes)] * count


def make_arrow_table(rows, schema):
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    fields = [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def rename_to_source_columns(table):
    return table.rename_columns(
        [LANDED_COLUMN_NAMES.get(name, name) for name in table.column_names]
    )


def make_df(spark, rows, schema=LANDING_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def make_zones_df(spark, zones=TWO_ZONES):
    return make_df(spark, zones, ZONES_SCHEMA)


def table_rows(spark, trips):
    """Build a DataFrame with all 21 columns of the trips table."""
    return with_trip_metrics(make_df(spark, trips)).drop("file_month")


def make_staged_trips_df(spark, trips, zones=TWO_ZONES):
    """Build a trips DataFrame with all columns added by the staging and fact layers."""
    labelled_df = with_tip_pct(
        with_labels(get_plausible_trips(table_rows(spark, trips)))
    )
    return with_zones(labelled_df, make_zones_df(spark, zones))


def to_local_path(location):
    return Path(str(location).removeprefix("file:"))


def write_landing_file(landing, file_version, trips, transform=lambda table: table):
    """Write a Parquet file to the landing directory; ``file_version`` is e.g. ``2024-01_rev2``."""
    table = transform(
        rename_to_source_columns(make_arrow_table(trips, BASE_TRIP_SCHEMA))
    )
    pq.write_table(
        table, to_local_path(landing) / f"yellow_tripdata_{file_version}.parquet"
    )


def list_data_files(table, partition="year=*/month=*"):
    return sorted(to_local_path(table.location).glob(f"{partition}/*.parquet"))


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    rows = sorted(map(tuple, df.selectExpr(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 and columns != ("*",) else rows


def _sort_key(row):
    """Sort by non-float values first so that floating-point error cannot reorder distinct rows."""
    exact = [
        (False, 0) if isinstance(value, float) else (value is None, value)
        for value in row
    ]
    doubles = [value for value in row if isinstance(value, float)]
    doubles = [math.inf if math.isnan(value) else value for value in doubles]
    return exact, [float(f"{value:.7e}") for value in doubles], doubles


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_rows(found, expected):
    """Assert that two lists of tuples match in any order, within floating-point tolerance."""
    assert len(found) == len(expected)
    for actual_row, expected_row in zip(
        sorted(found, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def to_tuples(table, columns):
    return list(zip(*(table.column(name).to_pylist() for name in columns)))
