"""Data dictionary for the warehouse. Descriptions appear as column comments in ``DESCRIBE``."""

from cabledger.schema import Schema, to_ddl

COLUMN_DESCRIPTIONS = {
    # Source columns recorded by the meter.
    "vendor_id": "Code of the company that supplies the meter",
    "pickup_datetime": "When the meter was switched on, by the local wall clock",
    "dropoff_datetime": "When the meter was switched off, by the local wall clock",
    "passenger_count": "Size of the party, as keyed in by hand",
    "trip_distance": "Miles on the meter",
    "ratecode_id": "Code of the tariff that was applied",
    "store_and_fwd_flag": "Y if the cab was offline and sent the record later, else N",
    "pu_location_id": "Id of the zone in which the trip began",
    "do_location_id": "Id of the zone in which the trip ended",
    "payment_type": "Code of the way in which the trip was paid",
    "fare_amount": "Dollars charged for time and distance",
    "extra": "Dollars added at night and in the rush hour",
    "mta_tax": "Dollars of transit tax",
    "tip_amount": "Dollars tipped; cash tips are as a rule not recorded",
    "tolls_amount": "Dollars of road tolls",
    "improvement_surcharge": "Dollars of the flat surcharge on every trip",
    "congestion_surcharge": "Dollars added for starting or ending in the city centre",
    "airport_fee": "Dollars added for a pickup at an airport",
    "total_amount": "Dollars charged in all; usually, but not always, the sum of the charges",
    # Derived per-trip columns.
    "trip_duration_minutes": "Drop-off minus pickup, each cut to whole seconds",
    "cost_per_mile": "Fare divided by distance; null if the cab did not move",
    "tip_pct": "Tip in percent of the fare, to two places; null without a fare",
    "trip_month": "First instant of the month of the pickup",
    "vendor_name": "Label of vendor_id, or Unknown",
    "payment_type_desc": "Label of payment_type, or Unknown",
    "ratecode_desc": "Label of ratecode_id, or Unknown",
    "store_and_fwd_desc": "Label of store_and_fwd_flag, or Unknown",
    "pu_borough": "Borough in which the trip began; null if the lookup lacks the id",
    "pu_zone": "Zone in which the trip began; null if the lookup lacks the id",
    "do_borough": "Borough in which the trip ended; null if the lookup lacks the id",
    "do_zone": "Zone in which the trip ended; null if the lookup lacks the id",
    "file_month": "Month of the file that the row came in, as YYYY-MM",
    "reason": "The first rule that the row breaks",
    # Zone lookup columns.
    "location_id": "Id by which trips refer to the zone",
    "borough": "Borough that the zone belongs to",
    "zone_name": "Name of the zone; several zones may share one",
    # Monthly summary columns.
    "trip_count": "Facts in the group",
    "total_passengers": "Sum of passenger_count",
    "total_revenue": "Sum of total_amount, to the cent",
    "avg_trip_distance_miles": "Mean trip_distance, to two places",
    "avg_trip_duration_minutes": "Mean trip_duration_minutes, to two places",
    "avg_fare": "Mean fare_amount, to the cent",
    "avg_tip": "Mean of the recorded tip_amount values, to the cent",
    "avg_tip_pct": "Mean tip_pct of the trips that have one, to two places",
    "avg_total_amount": "Mean total_amount, to the cent",
    "avg_cost_per_mile": "Mean cost_per_mile, in which short and long trips weigh the same",
}


def _comment_clause(name: str) -> str:
    return (
        f" COMMENT '{COLUMN_DESCRIPTIONS[name]}'" if name in COLUMN_DESCRIPTIONS else ""
    )


def build_table_columns_ddl(schema: Schema) -> str:
    """Build the ``CREATE TABLE`` column list, with a comment on each documented column."""
    return ", ".join(
        to_ddl({name: data_type}) + _comment_clause(name)
        for name, data_type in schema.items()
    )


def build_view_columns_ddl(schema: Schema) -> str:
    """Build the ``CREATE VIEW`` column list, which takes comments but no data types."""
    return ", ".join(name + _comment_clause(name) for name in schema)
