"""Detection of keys shared by multiple owners, when the vast majority have only one.

Shuffling one row per key would move several times the size of the corpus. Instead, tasks pack their
keys into one row per bucket. The bucket ID holds the high bits, so each key stores only its low 32.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabledger.llm.tokens import bounds_to_run_ids, run_starts

PACKED_SCHEMA = "route long, bucket long, low_bits binary, owners binary"
LOW_BITS = 32
KEYS_PER_BUCKET = 1_000_000
KEYS_PER_BATCH = 200_000
MIN_BUCKETS = 256


def key_bits(expected_keys: int) -> int:
    """Return the key width in bits that keeps each bucket small enough for one task."""
    return (
        LOW_BITS + (max(MIN_BUCKETS, expected_keys // KEYS_PER_BUCKET) - 1).bit_length()
    )


def _run_bounds(*columns: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def _rank_within_key(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted, distinct pairs with their rank within the key and its owner count."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    group_sizes = np.diff(_run_bounds(keys))
    tie_indices = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
    owners[tie_indices] = owners[tie_indices][
        np.lexsort((owners[tie_indices], keys[tie_indices]))
    ]
    is_first = run_starts(keys, owners)
    keys, owners = keys[is_first], owners[is_first]
    bounds = _run_bounds(keys)
    run_ids = bounds_to_run_ids(bounds)
    return (
        keys,
        owners,
        np.arange(len(keys)) - bounds[run_ids],
        np.diff(bounds)[run_ids],
    )


def _rows(keys: np.ndarray, owners: np.ndarray, route: int | None) -> pa.RecordBatch:
    bounds = _run_bounds(keys >> LOW_BITS)
    buckets = keys[bounds[:-1]] >> LOW_BITS
    # Sort each bucket by owner so that repeated owner IDs compress well in the shuffle.
    indices_by_bucket = [
        start + np.argsort(owners[start:end]) for start, end in zip(bounds, bounds[1:])
    ]
    return pa.record_batch(
        {
            "route": buckets if route is None else np.full(len(buckets), route),
            "bucket": buckets,
            "low_bits": pa.array(
                [keys[idx].astype(np.uint32).tobytes() for idx in indices_by_bucket],
                pa.binary(),
            ),
            "owners": pa.array(
                [owners[idx].tobytes() for idx in indices_by_bucket], pa.binary()
            ),
        }
    )


def _pack_pairs(pairs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Pack a batch of pairs, sending only two owners of each locally hot key to its bucket's task.

    The remaining owners go to a batch-specific route, where they are grouped together, so the key
    is still detected as shared. This limits skew: no task receives all owners of a hot key.
    """
    keys, owners, ranks, owner_counts = _rank_within_key(
        *map(np.concatenate, zip(*pairs))
    )
    is_overflow = (ranks >= 2) & (owner_counts >= 4)
    yield _rows(keys[~is_overflow], owners[~is_overflow], route=None)
    yield _rows(
        keys[is_overflow], owners[is_overflow], route=-1 - int(keys.sum()) % (1 << 62)
    )


def pack(pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Pack arrays of keys and their 64-bit owner IDs into ``PACKED_SCHEMA`` record batches."""
    buffer, key_count = [], 0
    for keys, owners in pairs:
        buffer.append((keys, owners))
        key_count += len(keys)
        if key_count >= KEYS_PER_BATCH:
            yield from _pack_pairs(buffer)
            buffer, key_count = [], 0
    if key_count:
        yield from _pack_pairs(buffer)


def _filter_shared_keys(packed: pa.Table) -> pa.Table:
    low_bits, owners = (packed[name].to_pylist() for name in ("low_bits", "owners"))
    keys = np.repeat(
        packed["bucket"].to_numpy() << LOW_BITS, [len(row) // 4 for row in low_bits]
    )
    keys |= np.frombuffer(b"".join(low_bits), np.uint32)
    keys, owners, _, owner_counts = _rank_within_key(
        keys, np.frombuffer(b"".join(owners), np.int64)
    )
    return pa.table({"key": keys[owner_counts > 1], "owner": owners[owner_counts > 1]})


def find_shared_keys(packed: DataFrame) -> DataFrame:
    """Return every ``key`` and ``owner`` pair for keys with multiple owners. Pairs may repeat."""
    return packed.groupBy("route").applyInArrow(
        _filter_shared_keys, "key long, owner long"
    )
