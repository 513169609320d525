"""Check that flat surcharges are applied consistently across vendors.

The tariff rules are not in the data and change over time, so the expected amount is inferred as
the mode over trips with the same month and charge-specific grouping keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.clock import hour_of_week
from cabledger.functions.keys import group_key
from cabledger.functions.money import to_cents

# Maps each flat charge to the columns that determine its expected amount.
CHARGE_GROUP_KEYS = {
    "extra": ("hour_of_week",),
    "mta_tax": ("ratecode_desc",),
    "improvement_surcharge": ("ratecode_desc",),
    "congestion_surcharge": ("pu_borough", "do_borough"),
    "airport_fee": ("pu_location_id",),
}


def surcharge_deviations(trips: DataFrame) -> DataFrame:
    """Aggregate overcharged and undercharged trips and amounts by month, vendor and charge.

    Trips with a null charge are excluded for that charge only. The expected amount is the mode,
    with ties broken by the smallest amount.
    """
    amount_counts = (
        trips.withColumn("hour_of_week", hour_of_week("pickup_datetime"))
        .select(
            "trip_month",
            "vendor_id",
            F.inline(F.array(*map(_build_charge_struct, CHARGE_GROUP_KEYS))),
        )
        .filter("cents IS NOT NULL")
        .groupBy("trip_month", "charge", "circumstances", "cents", "vendor_id")
        .agg(F.count("*").alias("trips"))
    )
    group_window = Window.partitionBy("trip_month", "charge", "circumstances")
    amount_window = group_window.orderBy("cents").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    mode_cents = F.first("cents").over(
        group_window.orderBy(F.desc("amount_trips"), "cents")
    )
    return (
        amount_counts.withColumn("amount_trips", F.sum("trips").over(amount_window))
        .withColumn("excess", F.col("cents") - mode_cents)
        .groupBy("trip_month", "vendor_id", "charge")
        .agg(
            F.sum("trips").alias("trips"),
            F.expr("sum(IF(excess > 0, trips, 0))").alias("overcharged_trips"),
            F.expr("sum(trips * greatest(excess, 0))").alias("overcharged_cents"),
            F.expr("sum(IF(excess < 0, trips, 0))").alias("undercharged_trips"),
            F.expr("sum(trips * greatest(-excess, 0))").alias("undercharged_cents"),
        )
    )


def _build_charge_struct(charge: str) -> Column:
    return F.struct(
        F.lit(charge).alias("charge"),
        group_key(0, CHARGE_GROUP_KEYS[charge]).alias("circumstances"),
        to_cents(charge).alias("cents"),
    )
