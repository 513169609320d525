"""Impute the drop-off borough for trips whose drop-off location id does not map to one.

The id may be null, missing from the zone lookup, or a placeholder zone. Reports group these trips
under a null borough, but pickup location, distance, tolls and the congestion surcharge are almost
always enough to predict it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.functions.keys import group_key
from cabledger.operators.joins import broadcast_if_small
from cabledger.operators.saved import save
from cabledger.schema import ROUTE_KEYS

MIN_EVIDENCE = 5

FEATURES_SQL = {
    "distance_band": "floor(3 * log2(trip_distance))",
    "paid_toll": "tolls_amount > 0",
    "paid_congestion": "congestion_surcharge > 0",
}

# Ordered from most specific to a global fallback. A trip uses the first level with enough support.
BACKOFF_LEVELS = (
    ("pu_location_id", *FEATURES_SQL),
    ("pu_borough", *FEATURES_SQL),
    ("pu_borough",),
    ("NULL",),
)
BACKOFF_KEY_COLUMNS = [f"clue_{level}" for level in range(len(BACKOFF_LEVELS))]

DISPLAY_COLUMNS = ("pickup_datetime", *ROUTE_KEYS, "trip_distance", "total_amount")


def _with_backoff_keys(trips: DataFrame, *passthrough_columns: str) -> DataFrame:
    keys = (
        group_key(i, columns).alias(BACKOFF_KEY_COLUMNS[i])
        for i, columns in enumerate(BACKOFF_LEVELS)
    )
    features = {name: F.expr(sql) for name, sql in FEATURES_SQL.items()}
    return trips.withColumns(features).select(*passthrough_columns, *keys)


def fit_boroughs(trips: DataFrame) -> DataFrame:
    """Return the most frequent known drop-off borough and its share of trips per backoff key."""
    borough_counts = (
        _with_backoff_keys(trips.filter("do_borough IS NOT NULL"), "do_borough")
        .groupBy("do_borough", *BACKOFF_KEY_COLUMNS)
        .count()
        .withColumn("clue", F.explode(F.array(*BACKOFF_KEY_COLUMNS)))
        .groupBy("clue", "do_borough")
        .agg(F.sum("count").alias("trips"))
    )
    top_boroughs = borough_counts.groupBy("clue").agg(
        F.max_by("do_borough", F.struct("trips", "do_borough")).alias("borough"),
        (F.max("trips") / F.sum("trips")).alias("share"),
        F.sum("trips").alias("evidence"),
    )
    return save(
        top_boroughs.filter(F.col("evidence") >= MIN_EVIDENCE).drop("evidence")
    ).rows


def infer_boroughs(verdicts: DataFrame, trips: DataFrame) -> DataFrame:
    """Return trips missing a drop-off borough, with an ``inferred_borough`` and its ``confidence``.

    ``verdicts`` is the lookup table from ``fit_boroughs``. Both columns are null only if it was
    fitted on fewer than ``MIN_EVIDENCE`` trips with a known borough.
    """
    verdicts = broadcast_if_small(verdicts)
    inferred = _with_backoff_keys(trips.filter("do_borough IS NULL"), *DISPLAY_COLUMNS)
    for key in BACKOFF_KEY_COLUMNS:
        lookup = verdicts.toDF(key, f"{key}_borough", f"{key}_share")
        inferred = inferred.join(lookup, key, "left")
    return inferred.select(
        *DISPLAY_COLUMNS,
        F.coalesce(*(f"{key}_borough" for key in BACKOFF_KEY_COLUMNS)).alias(
            "inferred_borough"
        ),
        F.coalesce(*(f"{key}_share" for key in BACKOFF_KEY_COLUMNS)).alias(
            "confidence"
        ),
    )
