"""Interleave sources so that every prefix of the mixture follows the target weights.

Each source is a shuffled stream of documents that is split into blocks and restarts when exhausted.
As in Pfair scheduling (Baruah et al., 1996), block j of a source with share w is released at slot
floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is assigned to the released block
with the earliest deadline, so no source is ever a full block ahead of or behind its target.

Weights are integers, so the schedule repeats with a period equal to their sum. Only one period is
computed sequentially, from the weights alone and capped at the mixture length. Each document's
position is then derived arithmetically.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from heapq import heappop, heappush
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.operators.saved import save

MIN_WEIGHT = 100
SLOTS_AT_ONCE = 100_000
ROWS_PER_SHARD = 250_000
MIN_SHARDS = 1024
ADDED_COLUMNS = ("position", "slot", "block", "epoch", "target_share")


def compute_temperature_weights(
    docs: DataFrame, exponent: float = 0.5, resolution: int | None = None
) -> DataFrame:
    """Return a ``weight`` per ``source``, proportional to a power of its document count.

    An exponent of 1 preserves the original proportions and 0 makes them uniform. The smallest
    weight is ``MIN_WEIGHT``, which limits rounding error to 0.5% for any number of sources. If
    ``resolution`` is set, the weights sum to approximately that value instead, or to more if the
    smallest weight would fall below 1.
    """
    sizes_df = docs.groupBy("source").agg((F.count("*") ** exponent).alias("size"))
    sizes = save(sizes_df, whole=F.sum("size"), least=F.min("size"))
    total_size = sizes.figures["whole"] or 1
    min_size = sizes.figures["least"] or 1
    scale = (
        MIN_WEIGHT / min_size
        if resolution is None
        else max(resolution / total_size, 1 / min_size)
    )
    return sizes.rows.select(
        "source", F.round(F.col("size") * scale).cast("long").alias("weight")
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("stream")


def _generate_schedule(weights: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield (offset, source index, turn within that source) for each slot in one period."""
    period = sum(weights)
    pending = [(0, source_idx, 0) for source_idx in range(len(weights))]
    ready = []
    for offset in range(period):
        while pending and pending[0][0] <= offset:
            _, source_idx, turn = heappop(pending)
            deadline = -(-(turn + 1) * period // weights[source_idx])
            heappush(ready, (deadline, source_idx, turn))
        _, source_idx, turn = heappop(ready)
        heappush(
            pending, ((turn + 1) * period // weights[source_idx], source_idx, turn + 1)
        )
        yield offset, source_idx, turn


def _build_schedule_df(weights_df: DataFrame, slots: int) -> DataFrame:
    """Return the ``stream`` and ``turn`` for each ``offset`` below ``slots`` in one period."""
    spark = weights_df.sparkSession
    sources = weights_df.select("stream.source", "weight").orderBy("source").toArrow()
    schedule = islice(_generate_schedule(sources["weight"].to_pylist()), slots)
    schema = pa.schema(
        {"offset": pa.int64(), "source": pa.string(), "turn": pa.int64()}
    )
    batch_dfs = [spark.createDataFrame(schema.empty_table())]
    while batch := list(islice(schedule, SLOTS_AT_ONCE)):
        offsets, source_indices, turns = map(pa.array, zip(*batch))
        table = pa.table(
            [offsets, sources["source"].take(source_indices), turns], schema=schema
        )
        batch_dfs.append(save(spark.createDataFrame(table)).rows)
    turns = reduce(lambda acc, df: acc.union(df), batch_dfs)
    return turns.select("offset", _source_join_key(), "turn")


def _rank_within_source(docs: DataFrame, count: int, seed: int) -> DataFrame:
    """Return each ``row`` with its shuffled ``rank`` within its ``stream`` of ``size`` rows.

    Each source is range-sharded on the shuffle key so that no task has to rank an entire source.
    """
    shard_bits = (max(MIN_SHARDS, count // ROWS_PER_SHARD) - 1).bit_length()
    shuffle_key = F.xxhash64("doc_id", F.lit(seed))
    sharded_df = docs.select(
        F.struct("*").alias("row"),
        _source_join_key(),
        shuffle_key.alias("order"),
        F.shiftright(shuffle_key, 64 - shard_bits).alias("shard"),
    )
    source_window = Window.partitionBy("stream")
    shard_offset = F.sum("count").over(source_window.orderBy("shard")) - F.col("count")
    stats = shard_offset.alias("earlier"), F.sum("count").over(source_window).alias(
        "size"
    )
    shard_stats_df = (
        sharded_df.groupBy("stream", "shard").count().select("stream", "shard", *stats)
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("stream", "shard").orderBy("order")
    )
    return sharded_df.join(
        save(shard_stats_df).as_lookup(), ["stream", "shard"]
    ).select(
        "row", "stream", "size", (F.col("earlier") + rank_in_shard - 1).alias("rank")
    )


def mix_sources(
    docs: DataFrame,
    weights_df: DataFrame,
    block_size: int = 10,
    length: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample a mixture of ``length`` documents (default: the input row count), one row per sample.

    ``weights_df`` has ``source`` and an integer ``weight``. Sources with more documents than their
    share are randomly downsampled, and those with fewer are repeated. These columns are added,
    replacing any of the same name: ``position`` in the mixture, the block's ``slot`` in the
    mixture, the ``block`` and ``epoch`` within the source (all zero-based), and ``target_share``.

    Null is treated as a regular source. Sources without a positive weight are dropped, weights
    without documents are ignored, and multiple weights for a source are summed. Deadline ties are
    broken by source name. Rows with duplicate or null ids are separate documents, ranked adjacently
    in arbitrary order. Texts are not inspected, and empty input gives empty output.
    """
    if block_size < 1:
        raise ValueError("a block holds at least one document")
    source_counts = save(
        docs.groupBy(_source_join_key()).count(), documents=F.sum("count")
    )
    valid_weights_df = (
        weights_df.filter(F.col("weight") > 0)
        .groupBy(_source_join_key())
        .agg(F.sum("weight").alias("weight"))
        .join(source_counts.rows, "stream", "semi")
    )
    if dict(valid_weights_df.dtypes)["weight"] != "bigint":
        raise ValueError("weights must be integers")
    valid_weights = save(valid_weights_df, period=F.sum("weight"))
    period = valid_weights.figures["period"] or 1
    count = source_counts.figures["documents"] or 0
    length = count if length is None else length
    slots = max(-(-length // block_size), 0)

    weight = F.col("weight")
    size = F.col("size")
    block = F.col("block")
    max_samples = (F.ceil(weight / period * slots) + 1) * block_size
    sample_idx = F.col("epoch") * size + F.col("rank")
    return (
        _rank_within_source(docs.drop(*ADDED_COLUMNS), count, seed)
        .join(valid_weights.as_lookup(), "stream")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), _div(max_samples, size))))
        .withColumn("block", _div(sample_idx, block_size))
        .withColumn("turn", block % weight)
        .join(
            save(_build_schedule_df(valid_weights.rows, slots)).as_lookup(),
            ["stream", "turn"],
        )
        .withColumn("slot", _div(block, weight) * period + F.col("offset"))
        .withColumn("position", F.col("slot") * block_size + sample_idx % block_size)
        .withColumn("target_share", weight / period)
        .filter(F.col("position") < length)
        .select("row.*", *ADDED_COLUMNS)
    )
