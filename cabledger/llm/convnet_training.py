"""Distributed training of the convolutional network by iterative parameter mixing.

Texts are randomly partitioned into shards of bounded size. In each epoch every shard trains its own
copy of the network, and Spark averages the copies (McDonald, Hall and Mann, 2010). The data
collected to the driver is never larger than the network.
"""

from collections.abc import Iterable, Iterator
from copy import deepcopy
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.llm.convnet import ConvNet, ConvNetConfig, count_tokens_by_label
from cabledger.llm.tasks import prepare_executors, iter_text_chunks
from cabledger.llm.tokens import TokenizedTexts, plain_words
from cabledger.operators.saved import save

# Each task holds one shard's tokens in memory, at roughly three bytes per character.
SHARD_CHARS = 16_000_000


def _encode_batches(
    batches: Iterable[pa.RecordBatch], config: ConvNetConfig
) -> Iterator[tuple]:
    """Yield the tokens, label, weight and shard of each text."""
    for chunk, texts in iter_text_chunks(batches):
        words = TokenizedTexts.of(texts, plain_words())
        tokens = np.split(config.tokens(words), words.bounds[1:-1])
        yield from zip(
            tokens, *(chunk[name].to_pylist() for name in ("label", "weight", "shard"))
        )


def _aggregate_token_counts(shards: DataFrame, config: ConvNetConfig) -> np.ndarray:
    """Run :func:`count_tokens_by_label` on each partition and sum the results."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = count_tokens_by_label(
            (example[:3] for example in _encode_batches(batches, config)),
            config.table_rows,
        )
        rows = np.flatnonzero(local_counts.any(axis=0))
        yield pa.record_batch(
            [rows, *local_counts[:, rows]], names=["row", "plain", "marked"]
        )

    counts_df = shards.mapInArrow(
        count_partition, "row long, plain double, marked double"
    )
    rows, *totals = map(
        np.asarray, counts_df.groupBy("row").sum("plain", "marked").toArrow().columns
    )
    counts = np.zeros((2, config.table_rows))
    counts[:, rows] = totals
    return counts


def _train_epoch(net: ConvNet, shards: DataFrame, epoch: int) -> None:
    """Train on each shard, then average each weight row over the shards that updated it.

    Averaging over all shards would dilute the updates for rare words that only a few contain.
    """
    broadcast_net = shards.sparkSession.sparkContext.broadcast(net)
    columns = [f"value_{i}" for i in range(net.design.dimensions)]

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, examples in groupby(
            _encode_batches(batches, broadcast_net.value.design), itemgetter(3)
        ):
            texts, labels, weights, _ = zip(*examples)
            local_net = deepcopy(broadcast_net.value)
            local_net.train_epoch(texts, np.array(labels), np.array(weights), epoch)
            del texts
            params = local_net.as_matrix()
            rows = np.flatnonzero(
                (params != broadcast_net.value.as_matrix()).any(axis=1)
            )
            yield pa.record_batch([rows, *params[rows].T], names=["row", *columns])

    updates_df = shards.mapInArrow(
        train_partition, ", ".join(["row long", *(f"{c} float" for c in columns)])
    )
    rows, *means = map(
        np.asarray, updates_df.groupBy("row").avg(*columns).toArrow().columns
    )
    broadcast_net.destroy()
    averaged_params = net.as_matrix()
    averaged_params[rows] = np.column_stack(means)
    net.load_matrix(averaged_params)


def train_network(
    examples: DataFrame,
    total_chars: int,
    config: ConvNetConfig,
    shard_chars: int = SHARD_CHARS,
) -> ConvNet:
    """Train a network on the ``text``, ``label`` (0 or 1) and ``weight`` columns.

    ``total_chars`` is the approximate total text length. The hash column ``draw`` determines shard
    assignment and sort order, so the result does not depend on the input partitioning. Return an
    intercept-only model unless both classes are present.
    """
    prepare_executors(examples.sparkSession)
    num_shards = total_chars // shard_chars + 1
    shards = save(
        examples.withColumn("shard", F.pmod("draw", F.lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", "draw")
        .select("shard", "label", "weight", "text"),
        plain=F.expr("zeroifnull(sum(weight * (1 - label)))"),
        marked=F.expr("zeroifnull(sum(weight * label))"),
    )
    negatives = shards.figures["plain"]
    positives = shards.figures["marked"]
    net = ConvNet(config, np.log((positives + 0.5) / (negatives + 0.5)))
    if negatives and positives:
        net.start_from(
            _aggregate_token_counts(shards.rows, config),
            positives / (negatives + positives),
        )
        for epoch in range(config.epochs):
            _train_epoch(net, shards.rows, epoch)
    shards.release()
    return net
