"""Trip demand reports by time, origin and destination."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.clock import (
    HOURS_PER_WEEK,
    SECONDS_PER_HOUR,
    calendar_date,
    from_epoch_seconds,
    hour_of_week,
    time_slot,
)
from cabledger.functions.measures import has_route
from cabledger.functions.money import money_sum
from cabledger.operators.grid import densify_series, with_calendar
from cabledger.operators.labelling import (
    DROPOFF,
    join_zones,
    pre_aggregate_trips,
    aggregate_trips,
)
from cabledger.schema import ROUTE_KEYS


def weekly_demand_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return borough demand for all 168 hours of the week, averaged over the trips' date range."""
    pickup_date = calendar_date("pickup_datetime")
    hourly_demand = pre_aggregate_trips(
        trips.withColumn("hour_of_week", hour_of_week("pickup_datetime")),
        zones,
        ["pu_borough", "hour_of_week"],
        trips=F.count("*"),
        passengers=F.sum("passenger_count"),
        fares=money_sum("fare_amount"),
        first_day=F.min(pickup_date),
        last_day=F.max(pickup_date),
    )
    hourly_demand, calendar = with_calendar(hourly_demand, "first_day", "last_day")
    weekday = F.expr("CAST(hour_of_week DIV 24 AS INT)")
    weekday_count = F.size(F.filter(calendar, lambda day: F.weekday(day) == weekday))
    totals = hourly_demand.drop("first_day", "last_day")
    week_hours = F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))
    return densify_series(totals, ["pu_borough"], "hour_of_week", week_hours).select(
        "pu_borough",
        (weekday + 1).alias("pickup_weekday"),
        F.expr("hour_of_week % 24").alias("pickup_hour"),
        "trips",
        F.try_divide("trips", weekday_count).alias("trips_per_day"),
        F.try_divide("passengers", "trips").alias("avg_passengers"),
        F.try_divide("fares", "trips").alias("avg_fare"),
    )


def top_destinations(trips: DataFrame, zones: DataFrame, top: int = 3) -> DataFrame:
    """Return the top destinations per month and pickup location; ties go to the smaller id."""
    origin_window = Window.partitionBy("trip_month", "pu_location_id")
    top_routes = (
        trips.filter(has_route())
        .groupBy("trip_month", *ROUTE_KEYS)
        .agg(F.count("*").alias("trips"))
        .withColumn("trip_share", F.col("trips") / F.sum("trips").over(origin_window))
        .withColumn(
            "destination_rank",
            F.row_number().over(
                origin_window.orderBy(F.desc("trips"), "do_location_id")
            ),
        )
        .filter(F.col("destination_rank") <= top)
    )
    return join_zones(top_routes, zones, [DROPOFF]).select(
        "trip_month",
        "pu_location_id",
        "destination_rank",
        "do_location_id",
        "do_zone",
        "trips",
        "trip_share",
    )


def borough_flow_matrix(trips: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Return monthly flows between boroughs, each with the trip count in the reverse direction."""
    flows = aggregate_trips(
        trips,
        zones,
        ["trip_month", "pu_borough", "do_borough"],
        trips=F.count("*"),
        passengers=F.sum("passenger_count"),
        revenue=money_sum("total_amount"),
    )
    origin_window = Window.partitionBy("trip_month", "pu_borough")
    pair_window = Window.partitionBy(
        "trip_month", F.sort_array(F.array("pu_borough", "do_borough"))
    )
    reverse_trips = F.sum("trips").over(pair_window) - F.col("trips")
    is_same_borough = F.expr("pu_borough <=> do_borough")
    return flows.withColumns(
        {
            "origin_share": F.col("trips") / F.sum("trips").over(origin_window),
            "return_trips": F.when(is_same_borough, F.col("trips")).otherwise(
                reverse_trips
            ),
        }
    )


def zone_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Return drop-offs minus pickups by location and hour, with a running total since midnight."""

    def build_event(location_col: str, time_col: str, is_dropoff: bool) -> Column:
        return F.struct(
            F.col(location_col).alias("location_id"),
            time_slot(time_col, SECONDS_PER_HOUR).alias("hour"),
            F.lit(is_dropoff).alias("is_dropoff"),
        )

    events = F.array(
        build_event("pu_location_id", "pickup_datetime", False),
        build_event("do_location_id", "dropoff_datetime", True),
    )
    day_window = Window.partitionBy("location_id", F.floor(F.col("hour") / 24)).orderBy(
        "hour"
    )
    return (
        trips.select(F.inline(events))
        .filter("location_id IS NOT NULL")
        .groupBy("location_id", "hour")
        .agg(
            F.count_if(~F.col("is_dropoff")).alias("pickups"),
            F.count_if("is_dropoff").alias("dropoffs"),
        )
        .withColumn("net_flow", F.expr("dropoffs - pickups"))
        .select(
            "location_id",
            from_epoch_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
            "pickups",
            "dropoffs",
            "net_flow",
            F.sum("net_flow").over(day_window).alias("day_balance"),
        )
    )
