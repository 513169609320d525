"""Per-trip metrics derived from the columns of a single row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabledger.functions.clock import (
    calendar_date,
    epoch_seconds,
    month_index,
    parse_year_month,
)
from cabledger.functions.labels import CARD_PAYMENT
from cabledger.functions.money import round_2, to_cents
from cabledger.schema import CHARGE_COLUMNS


def trip_seconds(
    pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime"
) -> Column:
    """Return drop-off minus pickup, each truncated to whole seconds first. May be negative."""
    return epoch_seconds(dropoff) - epoch_seconds(pickup)


def trip_duration_minutes(
    pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime"
) -> Column:
    """Return :func:`trip_seconds` in minutes, unrounded."""
    return trip_seconds(pickup, dropoff) / 60


def cost_per_mile(fare: str = "fare_amount", distance: str = "trip_distance") -> Column:
    """Return the fare per mile, or null unless the distance is positive."""
    return F.expr(f"CASE WHEN {distance} > 0 THEN {fare} / {distance} END")


def tip_pct(tip: str = "tip_amount", fare: str = "fare_amount") -> Column:
    """Return the uncapped tip percentage to two decimals, or null unless the fare is positive."""
    return round_2(F.expr(f"CASE WHEN {fare} > 0 THEN {tip} / {fare} * 100 END"))


def total_discrepancy_cents() -> Column:
    """Return the total minus the sum of the charges, in whole cents. Missing amounts count as 0."""
    total, *charges = (
        F.zeroifnull(to_cents(name)) for name in ("total_amount", *CHARGE_COLUMNS)
    )
    return total - sum(charges)


def months_late(pickup: str = "pickup_datetime") -> Column:
    """Return calendar months from pickup to ``file_month``; negative if the pickup is later."""
    return month_index(parse_year_month("file_month")) - month_index(
        calendar_date(pickup)
    )


def has_recorded_tip() -> Column:
    """Check for a recorded tip and a positive fare. Meters record tips for card payments only."""
    return F.expr(
        f"payment_type = {CARD_PAYMENT} AND fare_amount > 0"
        " AND tip_amount IS NOT NULL AND NOT isnan(tip_amount)"
    )


def has_route() -> Column:
    """Check that both location ids are non-null, whether or not they are in the lookup table."""
    return F.expr("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL")
