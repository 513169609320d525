"""Route travel time and congestion reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import hour_of_day, is_weekend
from cabledger.functions.measures import has_route
from cabledger.operators.labelling import PICKUP, join_zones
from cabledger.operators.order_statistics import (
    continuous_value_at_rank,
    interpolated_percentiles,
)
from cabledger.schema import ROUTE_KEYS

DURATION_PERCENTILES = {"p50_minutes": 50, "p90_minutes": 90, "p95_minutes": 95}

# A route's free-flow pace is its 10th percentile of minutes per mile (nearest rank).
FREE_FLOW_PACE_RANK = "(n + 9) DIV 10"


def route_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact travel time percentiles. Durations are whole seconds below the staging limit."""
    routed_trips = trips.filter(has_route()).withColumn(
        "is_weekend", is_weekend("pickup_datetime")
    )
    return interpolated_percentiles(
        routed_trips,
        [*ROUTE_KEYS, "is_weekend"],
        "trip_duration_minutes",
        DURATION_PERCENTILES,
    ).withColumnRenamed("n", "trips")


def hourly_congestion_index(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the ratio of actual to free-flow travel time for the same routes and distances."""
    routed_trips = trips.filter(has_route())
    paces = routed_trips.withColumn(
        "pace", F.expr("trip_duration_minutes / trip_distance")
    )
    free_flow_paces = continuous_value_at_rank(
        paces, ROUTE_KEYS, "pace", FREE_FLOW_PACE_RANK
    )
    route_hours = routed_trips.groupBy(
        *ROUTE_KEYS, hour_of_day("pickup_datetime").alias("pickup_hour")
    ).agg(
        F.count("*").alias("trips"),
        F.sum("trip_distance").alias("miles"),
        F.sum("trip_duration_minutes").alias("minutes"),
    )
    return (
        join_zones(route_hours.join(free_flow_paces, list(ROUTE_KEYS)), zones, [PICKUP])
        .groupBy("pu_borough", "pickup_hour")
        .agg(
            F.sum("trips").alias("trips"),
            F.expr("60 * sum(miles) / sum(minutes)").alias("speed_mph"),
            F.expr("sum(minutes) / sum(miles * pace)").alias("congestion_index"),
        )
    )
