"""Origin-destination counts for publication, with small groups rolled up to protect privacy."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import (
    SECONDS_PER_HOUR,
    calendar_date,
    from_epoch_seconds,
    month_start,
    time_slot,
)
from cabledger.functions.money import money_sum
from cabledger.operators.conform import conform_by_name
from cabledger.operators.labelling import pre_aggregate_trips
from cabledger.operators.saved import save
from cabledger.schema import ROUTE_KEYS

BOROUGH_COLUMNS = ("pu_borough", "do_borough")

FLOWS_SCHEMA = {
    "detail": "string",
    "period_start": "timestamp_ntz",
    **dict.fromkeys(BOROUGH_COLUMNS, "string"),
    **dict.fromkeys(ROUTE_KEYS, "bigint"),
    "trips": "bigint",
    "revenue": "double",
}


class Granularity(NamedTuple):
    """The time period and location columns that a published row is grouped by."""

    name: str
    period: str
    places: tuple[str, ...]


FINEST_GRANULARITY = "zones by hour"
COARSER_GRANULARITIES = (
    Granularity("zones by day", "day", (*BOROUGH_COLUMNS, *ROUTE_KEYS)),
    Granularity("boroughs by day", "day", BOROUGH_COLUMNS),
    Granularity("city by month", "month", ()),
)


def publishable_flows(
    trips: DataFrame, zones: DataFrame, min_trips: int = 5
) -> DataFrame:
    """Count each trip once, at the finest granularity where its group has at least ``min_trips``.

    Smaller groups are rolled up to the next granularity rather than dropped, so totals stay exact.
    Only the coarsest level, which has no location, may fall below the threshold. The trips are
    scanned once; each later step re-aggregates only the groups still below the threshold.
    """
    groups = pre_aggregate_trips(
        trips.withColumn("hour", time_slot("pickup_datetime", SECONDS_PER_HOUR)),
        zones,
        ["hour", *BOROUGH_COLUMNS, *ROUTE_KEYS],
        trips=F.count("*"),
        revenue=money_sum("total_amount"),
    ).withColumns(
        {
            "detail": F.lit(FINEST_GRANULARITY),
            "period_start": from_epoch_seconds(F.col("hour") * SECONDS_PER_HOUR),
        }
    )
    meets_threshold = F.col("trips") >= min_trips
    publishable_dfs = []
    for granularity in COARSER_GRANULARITIES:
        groups = save(groups).rows
        publishable_dfs.append(groups.filter(meets_threshold))
        groups = _roll_up(groups.filter(~meets_threshold), granularity)
    return reduce(
        DataFrame.union,
        (conform_by_name(df, FLOWS_SCHEMA) for df in (*publishable_dfs, groups)),
    )


def _roll_up(groups: DataFrame, granularity: Granularity) -> DataFrame:
    return (
        groups.groupBy(
            _truncate_to_period(granularity.period).alias("period_start"),
            *granularity.places
        )
        .agg(F.sum("trips").alias("trips"), money_sum("revenue").alias("revenue"))
        .withColumn("detail", F.lit(granularity.name))
    )


def _truncate_to_period(period: str) -> Column:
    if period == "month":
        return month_start("period_start")
    return calendar_date("period_start").cast("timestamp_ntz")
