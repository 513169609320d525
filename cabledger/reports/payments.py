"""Reports on payment types and tips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.labels import PAYMENT_TYPES
from cabledger.functions.measures import has_recorded_tip
from cabledger.operators.labelling import aggregate_trips

TIP_BAND_WIDTH = 5
LOWEST_TIP_BAND = -5
HIGHEST_TIP_BAND = 50


def payment_mix_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pivot pickup counts by payment type for every lookup zone, including zones without trips."""
    payment_type = F.col("payment_type")
    known_type_counts = [
        F.count_if(payment_type == code).alias(label.lower().replace(" ", "_"))
        for code, label in PAYMENT_TYPES.labels.items()
    ]
    payment_counts = trips.groupBy(F.col("pu_location_id").alias("location_id")).agg(
        *known_type_counts,
        (F.count("*") - F.count_if(payment_type.isin(*PAYMENT_TYPES.labels))).alias(
            "unknown_payment"
        ),
        F.count("*").alias("trips"),
    )
    return (
        zones.join(payment_counts, "location_id", "left")
        .fillna(0)
        .withColumn("cash_share", F.try_divide("cash", "trips"))
    )


def tip_percent_histogram(
    trips: DataFrame, zones: DataFrame | None = None
) -> DataFrame:
    """Count card trips by borough and tip percentage band. The two outer bands are open-ended."""
    clamped_tip_pct = f"greatest(least(tip_pct, {HIGHEST_TIP_BAND}), {LOWEST_TIP_BAND})"
    band = F.expr(
        f"CAST(floor({clamped_tip_pct} / {TIP_BAND_WIDTH}) * {TIP_BAND_WIDTH} AS INT)"
    )
    band_counts = aggregate_trips(
        trips.filter(has_recorded_tip()).withColumn("band", band),
        zones,
        ["pu_borough", "band"],
        trips=F.count("*"),
        untipped=F.count_if(F.col("tip_amount") == 0),
    )
    borough_trips = F.sum("trips").over(Window.partitionBy("pu_borough"))
    return band_counts.withColumn("trip_share", F.col("trips") / borough_trips)
