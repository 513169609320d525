"""Handle schema drift by conforming source files to the tables' column names and types."""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabledger.functions.clock import EPOCH_SQL
from cabledger.schema import (
    FILE_COLUMNS,
    REQUIRED_TIMESTAMPS,
    Schema,
    to_ddl,
    quote_identifier,
)

COLUMN_RENAMES = {column.landed_name: column.name for column in FILE_COLUMNS}

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
NUMBER_TYPES = (*INTEGER_TYPES, "float", "double")
DECIMAL_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"


def standardize_columns(
    rows: DataFrame, renames: Mapping[str, str] = COLUMN_RENAMES
) -> DataFrame:
    """Rename known columns case-insensitively and keep all others.

    Trip timestamps stored as UTC instants become ``timestamp_ntz`` with their UTC wall-clock time.
    """
    new_names = {old.lower(): new for old, new in renames.items()}
    rows = rows.toDF(*(new_names.get(name.lower(), name) for name in rows.columns))
    tz_aware_columns = [
        name
        for name, dtype in rows.dtypes
        if name in REQUIRED_TIMESTAMPS and dtype == "timestamp"
    ]
    return rows.withColumns(
        {
            name: F.expr(cast_sql(name, "timestamp", "timestamp_ntz"))
            for name in tz_aware_columns
        }
    )


def conform_by_name(rows: DataFrame, schema: Schema) -> DataFrame:
    """Match columns to ``schema`` by name, ignoring case and order.

    Missing columns are filled with null and unknown columns are dropped. All rows are preserved:
    values that cannot be cast to the target type become null.
    """
    name_counts = Counter(name.lower() for name in rows.columns)
    ambiguous_columns = [name for name in schema if name_counts[name.lower()] > 1]
    if ambiguous_columns:
        raise ValueError(f"several columns match {', '.join(ambiguous_columns)}")
    source_columns = {name.lower(): (name, dtype) for name, dtype in rows.dtypes}

    def build_column_sql(name: str, dtype: str) -> str:
        source_column = source_columns.get(name.lower())
        return (
            cast_sql(*source_column, dtype)
            if source_column
            else f"CAST(NULL AS {dtype})"
        )

    return rows.selectExpr(
        *(
            f"{build_column_sql(name, dtype)} AS {quote_identifier(name)}"
            for name, dtype in schema.items()
        )
    )


def union_with_schema_merge(
    dfs: Sequence[DataFrame], known_schema: Schema
) -> DataFrame:
    """Union DataFrames, merging their schemas by case-insensitive column name.

    On a type conflict, columns in ``known_schema`` use their declared type, and other columns are
    widened to a common type.
    """
    if len(dfs) == 1:
        return dfs[0]
    canonical_names, column_types = {}, {}
    for name, dtype in (column for df in dfs for column in df.dtypes):
        column_types.setdefault(
            canonical_names.setdefault(name.lower(), name), set()
        ).add(dtype)
    schema = {
        name: _resolve_common_type(dtypes, known_schema.get(name))
        for name, dtypes in column_types.items()
    }
    return reduce(DataFrame.union, (conform_by_name(df, schema) for df in dfs))


def _resolve_common_type(source_types: set[str], declared_type: str | None) -> str:
    if len(source_types) == 1:
        return next(iter(source_types))
    if source_types <= set(NUMBER_TYPES):
        return declared_type or (
            "bigint" if source_types <= set(INTEGER_TYPES) else "double"
        )
    return declared_type or "string"


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return conform_by_name(spark.range(0).limit(0), schema)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few metadata rows without requiring Python on the executors."""
    parsed_rows = F.from_json(
        F.lit(json.dumps(rows)), f"array<struct<{to_ddl(schema)}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed_rows))


def cast_sql(name: str, source_type: str, target_type: str) -> str:
    """Return SQL that casts a column. Strings cast to numbers must use plain decimal notation."""
    column = quote_identifier(name)
    if source_type == target_type:
        return column
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        return f"timestampadd(MICROSECOND, unix_micros({column}), {EPOCH_SQL})"
    if source_type == "string" and target_type in NUMBER_TYPES:
        return f"CASE WHEN {column} RLIKE r'{DECIMAL_PATTERN}' THEN try_cast({column} AS {target_type}) END"
    return f"try_cast({column} AS {target_type})"
