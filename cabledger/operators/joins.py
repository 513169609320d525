"""Join helpers that tolerate unexpectedly large inputs and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from cabledger.functions.keys import fingerprint
from cabledger.schema import quote_identifier

BROADCAST_LIMIT_SETTING = "spark.cabledger.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

# Per-row and per-field overhead in a join's hash table, excluding variable-length data.
ROW_BYTES = 48
FIELD_BYTES = 8


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes that this library broadcasts for one join."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _field_size_sql(field: StructField) -> str:
    column = quote_identifier(field.name)
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"{FIELD_BYTES} + coalesce(octet_length({column}), 0)"
    if isinstance(field.dataType, AtomicType):
        return str(FIELD_BYTES)
    return f"{FIELD_BYTES} + coalesce(octet_length(to_json({column})), 0)"


def estimate_hash_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of ``df`` as a join's build side."""
    row_size_sql = " + ".join([str(ROW_BYTES), *map(_field_size_sql, df.schema)])
    return F.expr(f"coalesce(sum({row_size_sql}), 0)")


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast limit. Triggers a job, so pass materialized data."""
    return df.agg(estimate_hash_table_bytes(df)).first()[0] <= broadcast_limit(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is within the limit.

    Otherwise the join shuffles both sides, and adaptive query execution splits skewed partitions.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def find_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Anti-join ``incoming_df`` with ``existing_df``. Null matches null and NaN matches NaN.

    Only the fingerprints of the existing rows are shuffled, after map-side deduplication.
    """
    fingerprint_cols = fingerprint(columns)
    existing_keys = (
        existing_df.withColumns(fingerprint_cols).select(*fingerprint_cols).distinct()
    )
    return (
        incoming_df.withColumns(fingerprint_cols)
        .join(existing_keys, list(fingerprint_cols), "anti")
        .drop(*fingerprint_cols)
    )
