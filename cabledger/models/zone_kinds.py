"""Cluster pickup zones into types, such as office or nightlife, by their hourly demand profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.clock import hour_of_day
from cabledger.operators.saved import save
from cabledger.session import map_concurrently

SEEDS = range(4)


def build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return each pickup id's trip ``shares`` by hour of day and its peak hour (earliest on ties)."""
    return (
        trips.filter("pu_location_id IS NOT NULL")
        .withColumn("hour", hour_of_day("pickup_datetime"))
        .groupBy(F.col("pu_location_id").alias("location_id"), "hour")
        .count()
        .groupBy("location_id")
        .agg(
            F.sum("count").alias("trips"),
            F.expr("map_from_entries(collect_list(struct(hour, count)))").alias(
                "by_hour"
            ),
        )
        .filter(F.col("trips") >= min_trips)
        .withColumn(
            "shares",
            F.expr("transform(sequence(0, 23), h -> nvl(by_hour[h], 0) / trips)"),
        )
        .withColumn(
            "peak_hour", F.expr("int(array_position(shares, array_max(shares)) - 1)")
        )
        .drop("by_hour")
    )


def cluster_zones(trips: DataFrame, kinds: int = 4, min_trips: int = 50) -> DataFrame:
    """Run k-means to convergence on hourly profiles, labelling each cluster by its smallest zone id.

    A single run can end in a poor local optimum, so the best of several seeds is kept. With at most
    ``kinds`` distinct profiles, which Spark's k-means cannot handle, each becomes its own cluster.
    """
    profiles = save(build_hourly_profiles(trips, min_trips)).rows
    if profiles.select("shares").distinct().count() <= kinds:
        clustered = profiles.withColumn("prediction", F.col("shares"))
    else:
        features = profiles.withColumn("features", array_to_vector("shares"))

        def fit_kmeans(seed: int) -> KMeansModel:
            return KMeans(k=kinds, seed=seed, initSteps=3, tol=1e-12, maxIter=500).fit(
                features
            )

        best_model = min(
            map_concurrently(trips.sparkSession, fit_kmeans, SEEDS), key=_model_sort_key
        )
        clustered = best_model.transform(features)
    cluster_id = F.min("location_id").over(Window.partitionBy("prediction"))
    return clustered.select(
        "location_id", "trips", "peak_hour", cluster_id.alias("cluster_id")
    )


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
    return -non_empty_clusters, model.summary.trainingCost
