"""Fleet reports: peak concurrency, idle time and ride pooling potential.

Each report compares trips that are close in time without a self-join: events are aggregated per
timestamp, then processed with a sweep line within short time blocks, all blocks in parallel.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cabledger.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    calendar_date,
    epoch_seconds,
    month_start,
    time_slot,
)
from cabledger.functions.measures import has_route
from cabledger.operators.saved import save
from cabledger.schema import ROUTE_KEYS

# Must divide a day evenly so that no block spans two dates.
SWEEP_BLOCK_SECONDS = 120


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return each date's peak number of concurrent trips and the time it is first reached.

    The first scan only counts starts and ends per time block, which prunes most of each day.
    The second scan shuffles and sweeps only the events in blocks that could contain the peak.
    """
    deltas = _build_concurrency_deltas(trips)
    candidate_blocks = save(_find_peak_candidate_blocks(deltas))
    block_window = _cumulative_frame(Window.partitionBy("block").orderBy("instant"))
    peak_sort_key = F.struct(-F.col("level"), "instant")
    return (
        deltas.join(candidate_blocks.as_lookup(), "block")
        .groupBy("block", "opening_level", "instant")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "level", F.col("opening_level") + F.sum("change").over(block_window)
        )
        .filter("change > 0")
        .groupBy(calendar_date("instant").alias("service_date"))
        .agg(
            F.max("level").alias("peak_trips"),
            F.min_by("instant", peak_sort_key).alias("peak_at"),
        )
    )


def _build_concurrency_deltas(trips: DataFrame) -> DataFrame:
    """Expand each trip into events with a +1 or -1 concurrency ``change`` at an ``instant``.

    Trip intervals are half-open and exclude the drop-off time. A trip that crosses midnight gets
    another start event there so that dates are independent; valid trips are too short to cross two.
    """
    start_date = calendar_date("pickup_datetime")
    end_date = calendar_date("dropoff_datetime")
    return (
        trips.withColumn(
            "midnight", F.when(end_date > start_date, end_date.cast("timestamp_ntz"))
        )
        .selectExpr(
            "stack(3, pickup_datetime, 1, midnight, 1, dropoff_datetime, -1) AS (instant, change)"
        )
        .filter("instant IS NOT NULL")
        .withColumn("block", time_slot("instant", SWEEP_BLOCK_SECONDS))
    )


def _find_peak_candidate_blocks(deltas: DataFrame) -> DataFrame:
    """Return blocks where ``opening_level`` plus starts reaches the day's highest closing level."""
    day_window = Window.partitionBy("day")
    return (
        deltas.groupBy("block")
        .agg(
            F.sum("change").alias("change"),
            F.expr("count_if(change > 0)").alias("starts"),
        )
        .withColumn(
            "day", F.floor(F.col("block") * SWEEP_BLOCK_SECONDS / SECONDS_PER_DAY)
        )
        .withColumn(
            "closing_level",
            F.sum("change").over(_cumulative_frame(day_window.orderBy("block"))),
        )
        .withColumn("highest_closing", F.max("closing_level").over(day_window))
        .withColumn("opening_level", F.col("closing_level") - F.col("change"))
        .filter("starts > 0 AND opening_level + starts >= highest_closing")
        .select("block", "opening_level")
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def wait_to_next_pickup(
    trips: DataFrame, max_wait_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Summarize the wait from a drop-off to the zone's next pickup, by location and hour of day.

    One pickup can match many drop-offs. Events are partitioned by zone and day, and pickups in a
    day's first ``max_wait_seconds`` are replicated into the previous day's partition.
    """
    events_by_second = (
        trips.withColumn("pickup", epoch_seconds("pickup_datetime"))
        .withColumn("dropoff", epoch_seconds("dropoff_datetime"))
        .selectExpr(
            "stack(2, pu_location_id, pickup, true, do_location_id, dropoff, false)"
            " AS (location_id, second, is_pickup)"
        )
        .filter("location_id IS NOT NULL")
        .groupBy("location_id", "second")
        .agg(
            F.bool_or("is_pickup").alias("has_pickup"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
    )
    event_day = f"floor(second / {SECONDS_PER_DAY})"
    first_day = (
        f"floor((second - IF(has_pickup, {max_wait_seconds}, 0)) / {SECONDS_PER_DAY})"
    )
    backward_window = Window.partitionBy("location_id", "day").orderBy(F.desc("second"))
    next_pickup = F.expr("min(IF(has_pickup, second, NULL))").over(
        _preceding_frame(backward_window)
    )
    hour_of_day = F.expr(
        f"CAST(pmod(second, {SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR} AS INT)"
    )
    return (
        events_by_second.withColumn(
            "day", F.explode(F.expr(f"sequence({first_day}, {event_day})"))
        )
        .withColumn("wait", next_pickup - F.col("second"))
        .filter(f"dropoffs > 0 AND day = {event_day}")
        .withColumn("matched", F.expr(f"IF(wait <= {max_wait_seconds}, dropoffs, 0)"))
        .groupBy("location_id", hour_of_day.alias("dropoff_hour"))
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            F.sum("matched").alias("matched_dropoffs"),
            F.expr("try_divide(sum(wait * matched), sum(matched))").alias(
                "avg_wait_seconds"
            ),
            F.expr("max(IF(matched > 0, wait, NULL))").alias("max_wait_seconds"),
        )
    )


def poolable_trips(
    trips: DataFrame, within_seconds: int = 300, seats: int = 4
) -> DataFrame:
    """Count trips that could be pooled with another on their route, by month and pickup location.

    Time is bucketed into blocks of ``within_seconds``. A trip's matching range covers its own
    block, the end of the previous block and the start of the next. Trips are therefore replicated
    into adjacent blocks, shifted by one block length: copies from the previous block are in range
    at or after a trip's time, and copies from the next block at or before it. Two running minimums
    then give the smallest party in range, which is the only one that needs a capacity check.
    """
    parties = _pre_aggregate_parties(trips.filter(has_route()), within_seconds, seats)
    block_interval = f"INTERVAL {within_seconds} SECONDS"
    # ``side`` breaks time ties: next-block copies, the block's own trips, previous-block copies.
    replicated_parties = parties.selectExpr(
        *ROUTE_KEYS,
        "passenger_count",
        f"""stack(3,
            block - 1, first_pickup - {block_interval}, -1, NULL, NULL,
            block, first_pickup, 0, trips, miles,
            block + 1, last_pickup + {block_interval}, 1, NULL, NULL
        ) AS (block, time, side, trips, miles)""",
    )
    block_window = Window.partitionBy(*ROUTE_KEYS, "block")
    sort_keys = ("time", "side", "passenger_count")
    forward_window = _preceding_frame(block_window.orderBy(*sort_keys))
    backward_window = _preceding_frame(block_window.orderBy(*map(F.desc, sort_keys)))
    min_other_party_size = F.least(
        F.expr("min(IF(side <= 0, passenger_count, NULL))").over(forward_window),
        F.expr("min(IF(side >= 0, passenger_count, NULL))").over(backward_window),
        F.expr("IF(trips > 1, passenger_count, NULL)"),
    )
    return (
        replicated_parties.withColumn(
            "fits", F.col("passenger_count") + min_other_party_size <= seats
        )
        .filter("side = 0")
        .groupBy(month_start("time").alias("trip_month"), "pu_location_id")
        .agg(
            F.sum("trips").alias("trips"),
            F.expr("sum(IF(fits, trips, 0))").alias("poolable"),
            F.expr("sum(IF(fits, miles, 0))").alias("poolable_miles"),
        )
    )


def _pre_aggregate_parties(
    trips: DataFrame, block_seconds: int, seats: int
) -> DataFrame:
    """Pre-aggregate trips by route, block and party size where the pooling result is the same.

    Within a block, small parties can always pool with each other and full cabs never can,
    regardless of exact times. Only the sizes in between are also grouped by pickup timestamp.
    """
    needs_smaller_party = f"passenger_count * 2 > {seats} AND passenger_count < {seats}"
    return trips.groupBy(
        *ROUTE_KEYS,
        "trip_month",
        time_slot("pickup_datetime", block_seconds).alias("block"),
        "passenger_count",
        F.expr(f"IF({needs_smaller_party}, pickup_datetime, NULL)"),
    ).agg(
        F.count("*").alias("trips"),
        F.sum("trip_distance").alias("miles"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
