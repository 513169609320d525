"""Column names and types for the source files and warehouse tables."""

from collections.abc import Mapping
from typing import NamedTuple

Schema = Mapping[str, str]
"""An ordered mapping of column names to Spark SQL types."""


class TripColumn(NamedTuple):
    """A column in the monthly source files."""

    landed_name: str
    name: str
    type: str


# The publisher's file schema: each column's source name, standardized name and type.
FILE_COLUMNS = (
    TripColumn("VendorID", "vendor_id", "int"),
    TripColumn("tpep_pickup_datetime", "pickup_datetime", "timestamp_ntz"),
    TripColumn("tpep_dropoff_datetime", "dropoff_datetime", "timestamp_ntz"),
    TripColumn("passenger_count", "passenger_count", "double"),
    TripColumn("trip_distance", "trip_distance", "double"),
    TripColumn("RatecodeID", "ratecode_id", "double"),
    TripColumn("store_and_fwd_flag", "store_and_fwd_flag", "string"),
    TripColumn("PULocationID", "pu_location_id", "bigint"),
    TripColumn("DOLocationID", "do_location_id", "bigint"),
    TripColumn("payment_type", "payment_type", "int"),
    TripColumn("fare_amount", "fare_amount", "double"),
    TripColumn("extra", "extra", "double"),
    TripColumn("mta_tax", "mta_tax", "double"),
    TripColumn("tip_amount", "tip_amount", "double"),
    TripColumn("tolls_amount", "tolls_amount", "double"),
    TripColumn("improvement_surcharge", "improvement_surcharge", "double"),
    TripColumn("total_amount", "total_amount", "double"),
    TripColumn("congestion_surcharge", "congestion_surcharge", "double"),
    TripColumn("Airport_fee", "airport_fee", "double"),
)

LANDED_COLUMN_NAMES = {column.name: column.landed_name for column in FILE_COLUMNS}

LANDED_SCHEMA: Schema = {column.landed_name: column.type for column in FILE_COLUMNS}

BASE_TRIP_SCHEMA: Schema = {column.name: column.type for column in FILE_COLUMNS}

# A row missing any of these is not a valid trip.
REQUIRED_TIMESTAMPS = ("pickup_datetime", "dropoff_datetime")
REQUIRED_MEASURES = ("passenger_count", "trip_distance", "fare_amount", "total_amount")
REQUIRED_COLUMNS = REQUIRED_TIMESTAMPS + REQUIRED_MEASURES

# The charges that make up total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
AMOUNT_COLUMNS = (*CHARGE_COLUMNS, "total_amount")

ROUTE_KEYS = ("pu_location_id", "do_location_id")

# Trips have no primary key. Rows that match on these columns are treated as the same trip.
TRIP_KEYS = ("vendor_id", "pickup_datetime", "dropoff_datetime", *ROUTE_KEYS)

TRIPS_SCHEMA: Schema = {
    **BASE_TRIP_SCHEMA,
    "trip_duration_minutes": "double",
    "cost_per_mile": "double",
}

QUARANTINE_SCHEMA: Schema = {
    "file_month": "string",
    "reason": "string",
    **BASE_TRIP_SCHEMA,
}

ZONES_SCHEMA: Schema = {
    "location_id": "bigint",
    "borough": "string",
    "zone_name": "string",
}

ZONE_HISTORY_SCHEMA: Schema = {
    "location_id": "bigint",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "borough": "string",
    "zone_name": "string",
}

STAGING_COLUMNS = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecode_id",
    "store_and_fwd_flag",
    *ROUTE_KEYS,
    "payment_type",
    *CHARGE_COLUMNS,
    "total_amount",
    "trip_duration_minutes",
    "cost_per_mile",
    "payment_type_desc",
    "vendor_name",
    "ratecode_desc",
    "store_and_fwd_desc",
    "pu_borough",
    "pu_zone",
    "do_borough",
    "do_zone",
    "trip_month",
)

FACTS_SCHEMA: Schema = {
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "trip_month": "timestamp_ntz",
    "vendor_id": "int",
    "vendor_name": "string",
    "pu_location_id": "bigint",
    "pu_borough": "string",
    "pu_zone": "string",
    "do_location_id": "bigint",
    "do_borough": "string",
    "do_zone": "string",
    "passenger_count": "double",
    "payment_type": "int",
    "payment_type_desc": "string",
    "ratecode_id": "double",
    "ratecode_desc": "string",
    "store_and_fwd_flag": "string",
    "store_and_fwd_desc": "string",
    "trip_distance": "double",
    "trip_duration_minutes": "double",
    "fare_amount": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "total_amount": "double",
    "cost_per_mile": "double",
    "tip_pct": "double",
}

SUMMARY_KEYS = ("trip_month", "vendor_name", "payment_type_desc", "pu_borough")

SUMMARY_SCHEMA: Schema = {
    **{key: FACTS_SCHEMA[key] for key in SUMMARY_KEYS},
    "trip_count": "bigint",
    "total_passengers": "double",
    "avg_trip_distance_miles": "double",
    "avg_trip_duration_minutes": "double",
    "avg_fare": "double",
    "avg_tip": "double",
    "avg_tip_pct": "double",
    "avg_total_amount": "double",
    "total_revenue": "double",
    "avg_cost_per_mile": "double",
}

CHECK_RESULTS_SCHEMA: Schema = {
    "table_name": "string",
    "column_name": "string",
    "check_name": "string",
    "failures": "bigint",
    "passed": "boolean",
}

CHECK_HISTORY_SCHEMA: Schema = {
    "run_month": "string",
    "table_name": "string",
    "column_name": "string",
    "check_name": "string",
    "checked_rows": "bigint",
    "failures": "bigint",
    "failing_months": "bigint",
    "passed": "boolean",
}


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in schema.items()
    )
