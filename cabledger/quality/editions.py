"""Audit upstream changes: row differences between revisions of a month, and schema drift."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.clock import parse_year_month
from cabledger.functions.money import to_cents
from cabledger.operators.cleaning import DEFAULT_RULES, Rules, all_conditions_met
from cabledger.operators.conform import cast_sql
from cabledger.schema import FILE_COLUMNS, TRIP_KEYS, BASE_TRIP_SCHEMA, quote_identifier

# A vendor with fewer rows than this can be absent from a revision by chance.
MIN_REGULAR_VENDOR_ROWS = 20


def _compute_revision_metrics(editions: DataFrame, rules: Rules) -> DataFrame:
    is_clean = all_conditions_met(rules.cleaning())
    day_bit = F.expr("shiftleft(1L, day(pickup_datetime))")
    days_in_month = F.dayofmonth(F.last_day(parse_year_month("file_month")))
    return (
        editions.groupBy("file_month", "revision", "vendor_id")
        .agg(
            F.count("*").alias("read"),
            F.count_if(is_clean).alias("clean"),
            F.bit_or(F.when(is_clean, day_bit).otherwise(0)).alias("days"),
        )
        .groupBy("file_month", "revision")
        .agg(
            F.sum("read").alias("rows_read"),
            F.sum("clean").alias("clean_rows"),
            (days_in_month - F.bit_count(F.bit_or("days"))).alias("empty_days"),
            F.expr("collect_list(IF(clean > 0, vendor_id, NULL)) AS vendors"),
            F.expr(
                f"collect_list(IF(clean >= {MIN_REGULAR_VENDOR_ROWS}, vendor_id, NULL)) AS regulars"
            ),
        )
    )


def screen_editions(
    editions: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_clean_share: float = 0.5,
    min_size_ratio: float = 0.9,
) -> DataFrame:
    """Return one row per delivered file, with a ``warning`` if it needs review before loading.

    A load overwrites the whole month, so a misnamed or truncated file would delete valid trips.
    ``mostly_rejected`` and ``days_missing`` depend on the file alone. ``vendor_missing`` and
    ``shrunk`` compare it with the latest prior revision that has no warning, so a bad file is
    never used as a baseline. ``editions`` needs a ``revision`` column, null for first deliveries.
    """

    def build_warning_sql(file: str, baseline: str) -> str:
        return f"""CASE
            WHEN {file}.clean_rows < {file}.rows_read * {min_clean_share} THEN 'mostly_rejected'
            WHEN {file}.empty_days > 0 THEN 'days_missing'
            WHEN size(array_except({baseline}.regulars, {file}.vendors)) > 0 THEN 'vendor_missing'
            WHEN {file}.clean_rows < {baseline}.clean_rows * {min_size_ratio} THEN 'shrunk'
        END"""

    window = Window.partitionBy("file_month").orderBy(F.asc_nulls_first("revision"))
    prior_revisions = F.collect_list("own").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    update_baseline = f"(sound, next) -> IF({build_warning_sql('next', 'sound')} IS NULL, next, sound)"
    return (
        _compute_revision_metrics(editions, rules)
        .withColumn("own", F.struct("*"))
        .withColumn("earlier", prior_revisions)
        .withColumn(
            "baseline",
            F.expr(f"aggregate(earlier, get(earlier, -1), {update_baseline})"),
        )
        .selectExpr(
            "file_month",
            "revision",
            "rows_read",
            "clean_rows",
            "empty_days",
            "baseline.clean_rows AS previous_clean_rows",
            f"{build_warning_sql('own', 'baseline')} AS warning",
        )
    )


def edition_changes(first: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return rows whose count differs between a month's first delivery and its latest revision.

    Trips have no primary key, so an amended trip appears as one row removed and one row added.
    """
    latest_revisions = reissued.groupBy("file_month").agg(F.max("revision")).collect()
    # Filter on literals so predicate pushdown skips other months when scanning first deliveries.
    before = first.filter(
        F.col("file_month").isin([month for month, _ in latest_revisions])
    )
    revision_key = F.concat_ws("/", "file_month", "revision")
    after = reissued.filter(
        revision_key.isin(
            [f"{month}/{revision}" for month, revision in latest_revisions]
        )
    )
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("file_month", *BASE_TRIP_SCHEMA)
        .agg(
            F.expr("count_if(revision IS NULL) AS copies_before"),
            F.expr("count(revision) AS copies_after"),
        )
        .filter("copies_before <> copies_after")
    )


def amendments(first: DataFrame, reissued: DataFrame) -> DataFrame:
    """Summarize changed trips and revenue impact in each month's latest revision, by change type.

    A trip with both removed and added rows is ``amended``, and the differing columns are reported.
    Any other changed trip is ``withdrawn`` or ``added``, even if only one duplicate is affected.
    """

    def get_name_if_changed(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when((F.min(name) < F.max(name)) | is_partly_null, F.lit(name))

    changed_columns = [
        get_name_if_changed(name) for name in BASE_TRIP_SCHEMA if name not in TRIP_KEYS
    ]
    change_type = (
        "IF(max(gained) < 0, 'withdrawn', IF(min(gained) > 0, 'added', 'amended'))"
    )
    return (
        edition_changes(first, reissued)
        .withColumn("gained", F.expr("copies_after - copies_before"))
        .groupBy("file_month", *TRIP_KEYS)
        .agg(
            F.expr(change_type).alias("change"),
            F.concat_ws(",", *changed_columns).alias("differing"),
            F.sum("gained").alias("rows"),
            F.sum(F.col("gained") * to_cents("total_amount")).alias("cents"),
        )
        .withColumn(
            "amended_columns", F.expr("IF(change = 'amended', differing, NULL)")
        )
        .groupBy("file_month", "change", "amended_columns")
        .agg(
            F.count("*").alias("trips"),
            F.sum("rows").alias("rows_gained"),
            F.zeroifnull(F.sum("cents")).alias("cents_gained"),
        )
    )


def layout_drift(delivered: Sequence[DataFrame]) -> DataFrame:
    """Report each file's schema drift and the number of values a load would lose as a result.

    A column is ``missing``, ``unknown`` (all values are lost), ``retyped`` (values that fail to cast
    are lost) or ``respelled`` (its name differs only in case). Matching columns are omitted. Each
    DataFrame in ``delivered`` has a ``file_month`` column plus the original source columns.
    """
    reports = (
        df.groupBy("file_month")
        .agg(
            F.array(*_detect_schema_drift(df.drop("file_month").dtypes)).alias(
                "findings"
            )
        )
        .select("file_month", F.inline("findings"))
        for df in delivered
    )
    return reduce(DataFrame.union, reports).filter("drift <> 'none'")


def _detect_schema_drift(dtypes: Sequence[tuple[str, str]]) -> list[Column]:
    actual_columns = {name.lower(): (name, dtype) for name, dtype in dtypes}
    findings = []
    for expected in FILE_COLUMNS:
        name, dtype = actual_columns.pop(
            expected.landed_name.lower(), (expected.landed_name, None)
        )
        if dtype is None:
            drift, loss_expr = "missing", "0L"
        elif dtype != expected.type:
            cast_expr = cast_sql(name, dtype, expected.type)
            drift = "retyped"
            loss_expr = f"count({quote_identifier(name)}) - count({cast_expr})"
        else:
            drift = "none" if name == expected.landed_name else "respelled"
            loss_expr = "0L"
        findings.append(
            _build_drift_struct(name, drift, expected.type, dtype, loss_expr)
        )
    for name, dtype in actual_columns.values():
        findings.append(
            _build_drift_struct(
                name, "unknown", None, dtype, f"count({quote_identifier(name)})"
            )
        )
    return findings


def _build_drift_struct(
    name: str, drift: str, expected: str | None, actual: str | None, loss_expr: str
) -> Column:
    return F.struct(
        F.lit(name).alias("column_name"),
        F.lit(drift).alias("drift"),
        F.lit(expected).cast("string").alias("expected_type"),
        F.lit(actual).cast("string").alias("found_type"),
        F.expr(loss_expr).alias("values_lost"),
    )
