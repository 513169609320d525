"""Infer plausible cab shifts by chaining trips, which carry no cab identifier.

Each zone is modelled as a FIFO queue. A cab enters at drop-off and leaves with a pickup or when its
wait times out. With drop-offs numbered in order, the queue's entire state is the number of departed
cabs. A pickup raises that count to at least the number of timeouts, adds one, and caps it at the
number of arrivals. A block of these steps composes into a single step, so blocks are simulated in
parallel: no zone or peak hour has to fit into one task, and no pairwise join of trips is needed.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.money import money_sum
from cabledger.operators.chains import IDS_PER_RANGE, find_chain_heads, running_clamp
from cabledger.operators.running import with_running_totals
from cabledger.operators.saved import save
from cabledger.schema import ROUTE_KEYS

TRIP_ORDER = ("pickup_datetime", "dropoff_datetime", *ROUTE_KEYS, "total_amount")

# Simultaneous events sort in this order, so that waits of zero and of exactly the limit both count.
ARRIVAL, PICKUP, GIVING_UP = range(3)
EVENT_COUNT_COLUMNS = ("arrivals", "pickups", "givings_up")

EVENTS_PER_BLOCK = 2000


def _build_event_blocks(
    trips: DataFrame, max_wait_minutes: int, block_events: int
) -> DataFrame:
    """Sort all queue events and pack them into blocks.

    Each block lists the trip ids of its arrivals (``cabs``) and pickups (``fares``). Zones are
    concatenated into one sequence, which is safe because a queue is empty after its last event.
    """

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            positions, kinds, ids = map(np.asarray, batch.columns)
            block_slices = [
                slice(start, start + block_events)
                for start in range(0, len(ids), block_events)
            ]
            yield pa.record_batch(
                {
                    "position": positions[::block_events],
                    "kinds": [kinds[block].tobytes() for block in block_slices],
                    "cabs": [
                        ids[block][kinds[block] == ARRIVAL] for block in block_slices
                    ],
                    "fares": [
                        ids[block][kinds[block] == PICKUP] for block in block_slices
                    ],
                }
            )

    timeout_expr = f"dropoff_datetime + INTERVAL {max_wait_minutes} MINUTES"
    return (
        trips.selectExpr(
            f"""stack(3,
                do_location_id, dropoff_datetime, {ARRIVAL}, id,
                pu_location_id, pickup_datetime, {PICKUP}, id,
                do_location_id, {timeout_expr}, {GIVING_UP}, id
            ) AS (zone, time, kind, id)""",
        )
        .filter("zone IS NOT NULL")
        .orderBy(*map(F.asc_nulls_last, ("zone", "time", "kind", "id")))
        .select(
            F.monotonically_increasing_id().alias("position"),
            F.col("kind").cast("byte"),
            "id",
        )
        .mapInArrow(
            pack_blocks,
            "position bigint, kinds binary, cabs array<bigint>, fares array<bigint>",
        )
    )


def _with_block_offsets(blocks: DataFrame) -> DataFrame:
    """Add each block's zero-based index (``place``) and the count of preceding events of each kind."""
    sizes = blocks.selectExpr(
        "position",
        "size(cabs)",
        "size(fares)",
        "length(kinds) - size(cabs) - size(fares)",
        "1",
    ).toDF("position", *EVENT_COUNT_COLUMNS, "place")
    amounts = {name: F.col(name) for name in (*EVENT_COUNT_COLUMNS, "place")}
    totals = with_running_totals(
        sizes, F.shiftright("position", 26), ["position"], amounts
    )
    offsets = totals.selectExpr(
        "position", *(f"running_{n} - {n} AS {n}" for n in amounts)
    )
    return blocks.join(save(offsets).as_lookup(), "position")


def _link_consecutive_trips(
    trips: DataFrame, max_wait_minutes: int, block_events: int
) -> DataFrame:
    """Return the ``id`` and ``previous`` trip id of each trip that continues a shift."""

    @F.udf("gone bigint, taken array<bigint>")
    def simulate_block(kinds, arrived, timed_out, departed):
        """Return the departed count after a block, and each pickup's cab number (None if unmatched)."""
        assigned_cabs = []
        for kind in kinds:
            if kind == ARRIVAL:
                arrived += 1
            elif kind == GIVING_UP:
                timed_out += 1
                departed = max(departed, timed_out)
            elif departed < arrived:
                departed += 1
                assigned_cabs.append(departed)
            else:
                assigned_cabs.append(None)
        return departed, assigned_cabs

    def simulate_from(departed_expr: str) -> Column:
        return simulate_block("kinds", "arrivals", "givings_up", F.expr(departed_expr))

    saved_blocks = save(_build_event_blocks(trips, max_wait_minutes, block_events))
    blocks = _with_block_offsets(saved_blocks.rows)
    # The clamped value is departed cabs minus cumulative pickups. Its bounds after a block come
    # from simulating the block with the fullest possible initial queue and with an empty one.
    pickups = F.expr("pickups + size(fares)")
    bound_columns = (
        simulate_from(departed_expr)["gone"] - pickups
        for departed_expr in ("givings_up", "arrivals")
    )
    bounds = blocks.select("place", *bound_columns).toDF("place", "low", "high")
    initial_states = save(
        running_clamp(bounds, saved_blocks.count).select("place", "before")
    )
    assignments = (
        blocks.join(initial_states.as_lookup(), "place")
        .select("fares", simulate_from("before + pickups")["taken"].alias("taken"))
        .selectExpr("inline(arrays_zip(fares, taken)) AS (id, cab)")
    )
    cabs = blocks.selectExpr("arrivals", "posexplode(cabs) AS (turn, previous)")
    cabs = cabs.selectExpr("previous", "arrivals + turn + 1 AS cab")
    return assignments.join(cabs, "cab").select("id", "previous")


def _with_shift_ids(trips: DataFrame, heads: DataFrame) -> DataFrame:
    """Add each trip's ``shift``: its chain head if it has one, otherwise its own id.

    A join would scatter a shift's trips across partitions. Partitioning by id range keeps them
    co-located, which allows map-side aggregation.
    """
    id_range_window = Window.partitionBy(F.expr(f"id DIV {IDS_PER_RANGE}"))
    chain_head = F.lag("head").over(
        id_range_window.orderBy("id", F.asc_nulls_last("head"))
    )
    combined = trips.unionByName(heads, allowMissingColumns=True)
    return combined.withColumn("shift", F.coalesce(chain_head, "id")).filter(
        "head IS NULL"
    )


def chain_shifts(
    trips: DataFrame, max_wait_minutes: int = 30, block_events: int = EVENTS_PER_BLOCK
) -> DataFrame:
    """Return one row per shift with its start and end time and location, trip count and revenue.

    A trip continues the shift that has waited longest in its pickup zone, up to
    ``max_wait_minutes``, and otherwise starts a new one. Ties are broken by ``TRIP_ORDER``, and a
    null location id never matches.
    """
    # Ids assigned in this order break all ties between events and stay close together within a shift.
    # Using the source partition as the last sort key spreads identical trips over tasks to limit skew.
    trips_with_source = trips.select(
        *TRIP_ORDER, F.spark_partition_id().alias("source")
    )
    sorted_trips = trips_with_source.orderBy(
        *map(F.asc_nulls_last, trips_with_source.columns)
    )
    trips = save(
        sorted_trips.select(*TRIP_ORDER, F.monotonically_increasing_id().alias("id"))
    ).rows
    return (
        _with_shift_ids(
            trips,
            find_chain_heads(
                _link_consecutive_trips(trips, max_wait_minutes, block_events)
            ),
        )
        .groupBy("shift")
        .agg(
            F.min("pickup_datetime").alias("shift_start"),
            F.min_by("pu_location_id", "pickup_datetime").alias("start_location_id"),
            F.max("dropoff_datetime").alias("shift_end"),
            F.max_by("do_location_id", "dropoff_datetime").alias("end_location_id"),
            F.count("*").alias("trips"),
            money_sum("total_amount").alias("revenue"),
        )
        .drop("shift")
    )
