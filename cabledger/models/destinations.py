"""Predict the most likely drop-off zones at pickup time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.operators.joins import broadcast_if_small
from cabledger.operators.labelling import PICKUP, join_zones, zone_columns_sql
from cabledger.operators.saved import save
from cabledger.schema import ROUTE_KEYS

TOP_K = 3

# Pseudo-count added to each zone's trips, following its borough's destination distribution.
BOROUGH_PRIOR_TRIPS = 30


def fit_destinations(training: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank each zone's destinations by trip count, smoothed with a borough-level prior.

    The model holds the ``guesses`` for each pickup id in the zone lookup or the training data, plus
    one ``is_citywide`` fallback row for all other ids.
    """
    counts = training.filter("do_location_id IS NOT NULL").groupBy(*ROUTE_KEYS).count()
    # Wrap the borough in a struct to make the join key null-safe.
    borough_key = F.struct("pu_borough").alias("area")
    routes = save(
        join_zones(counts, zones, [PICKUP]).select(*ROUTE_KEYS, borough_key, "count")
    ).rows
    zone_lookup = zones.selectExpr(zone_columns_sql(PICKUP)).select(
        "pu_location_id", borough_key
    )
    citywide = routes.groupBy("do_location_id").agg(F.sum("count").alias("score"))
    scores = (
        _score_routes(routes, zone_lookup)
        .withColumn("is_citywide", F.lit(False))
        .unionByName(
            citywide.withColumn("is_citywide", F.lit(True)), allowMissingColumns=True
        )
    )
    keys = ("is_citywide", "pu_location_id")
    ranked_ids = F.expr(
        "sort_array(collect_list(struct(place, do_location_id))).do_location_id"
    )
    return save(
        _select_top_k(scores, *keys).groupBy(*keys).agg(ranked_ids.alias("guesses"))
    ).rows


def _score_routes(routes: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Score candidate routes by trip count plus the borough prior.

    An unseen destination can only reach a zone's top k if it is in the borough's top k, so only
    those are added as candidates.
    """
    borough_trips = F.sum(F.sum("count")).over(Window.partitionBy("area"))
    priors = routes.groupBy("area", "do_location_id").agg(
        (BOROUGH_PRIOR_TRIPS * F.sum("count") / borough_trips).alias("score")
    )
    pickup_zones = zone_lookup.unionByName(
        routes.select(zone_lookup.columns)
    ).distinct()
    unseen = pickup_zones.join(_select_top_k(priors, "area"), "area").select(
        *ROUTE_KEYS, "score"
    )
    observed = routes.join(priors, ["area", "do_location_id"])
    return (
        observed.selectExpr(*ROUTE_KEYS, "score + count AS score")
        .unionByName(unseen)
        .groupBy(*ROUTE_KEYS)
        .agg(F.max("score").alias("score"))
    )


def _select_top_k(scores: DataFrame, *keys: str) -> DataFrame:
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("score"), "do_location_id")
    return scores.withColumn("place", F.row_number().over(rank_window)).filter(
        f"place <= {TOP_K}"
    )


def predict_destinations(model: DataFrame, trips: DataFrame) -> DataFrame:
    """Predict three distinct destinations, most likely first, for each trip with a drop-off id."""
    citywide_row = model.filter("is_citywide").first()
    fallback_ids = F.lit(citywide_row.guesses if citywide_row else []).cast(
        "array<bigint>"
    )
    zone_rankings = model.filter("NOT is_citywide").select(
        "pu_location_id", F.array_union("guesses", fallback_ids).alias("guesses")
    )
    ranked_ids = F.coalesce("guesses", fallback_ids)
    return (
        trips.filter("do_location_id IS NOT NULL")
        .join(broadcast_if_small(zone_rankings), "pu_location_id", "left")
        .select(
            "pickup_datetime",
            *ROUTE_KEYS,
            *(
                F.get(ranked_ids, rank).alias(f"guess_{rank + 1}")
                for rank in range(TOP_K)
            ),
        )
    )
