"""Multi-column hashes: group keys and row fingerprints."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_SCHEMA = {"fingerprint_high": "bigint", "fingerprint_low": "bigint"}


def group_key(grouping_id: int, columns: Collection[str]) -> Column:
    """Return a null-safe 64-bit hash of ``grouping_id`` and the grouping columns.

    Keys differ between groupings, so a single broadcast table can hold the aggregates for all of them.
    """
    # xxhash64 skips nulls, so prefix each column with a null indicator.
    hash_args = [
        str(grouping_id),
        *(f"isnull({column}), {column}" for column in columns),
    ]
    return F.expr(f"xxhash64({', '.join(hash_args)})")


def fingerprint(columns: Collection[str]) -> dict[str, Column]:
    """Return a 128-bit hash for row comparison, as two columns. Null equals null, and NaN equals NaN."""
    return {
        name: group_key(salt, columns) for salt, name in enumerate(FINGERPRINT_SCHEMA)
    }
