"""Audit landed files before cleaning removes their invalid rows.

Each audit takes unfiltered rows with warehouse column names and a ``file_month`` column. Results
use the source column names, since they are reported back to the publisher.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.functions.clock import month_start
from cabledger.functions.labels import CODE_LISTS, CodeList
from cabledger.functions.measures import months_late
from cabledger.functions.money import money_sum_or_zero, nan_to_null
from cabledger.operators.checks import AcceptedValues, NotNull
from cabledger.operators.cleaning import (
    DEFAULT_RULES,
    IN_FILE_MONTH,
    Rules,
    all_conditions_met,
    with_trip_metrics,
)
from cabledger.schema import (
    CHARGE_COLUMNS,
    FILE_COLUMNS,
    LANDED_COLUMN_NAMES,
    REQUIRED_COLUMNS,
    BASE_TRIP_SCHEMA,
)

PROFILED_MEASURES = (
    "passenger_count",
    "trip_distance",
    *CHARGE_COLUMNS,
    "total_amount",
)


def cleaning_counts(landed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the rows read, kept and removed by cleaning for each file."""
    return count_cleaning_results(landed, ["file_month"], rules)


def count_cleaning_results(
    landed: DataFrame, keys: Sequence[str], rules: Rules
) -> DataFrame:
    """Count rows read, kept and removed, grouped by ``keys``. Supports streaming DataFrames."""
    is_clean = all_conditions_met(rules.cleaning())
    return (
        landed.groupBy(*keys)
        .agg(F.count("*").alias("rows_read"), F.count_if(is_clean).alias("rows_kept"))
        .withColumn("rows_removed", F.expr("rows_read - rows_kept"))
    )


def rule_impact(landed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Measure each rule's impact on each file, to help decide whether to relax it.

    ``rows_broken`` counts all rows that fail the rule. ``rows_only`` counts those that fail only
    that rule and would otherwise reach the marts, and ``revenue_only`` sums their totals.
    """
    conditions = rules.in_order()
    failure_mask = " + ".join(
        f"IF({sql}, 0, {1 << bit})" for bit, sql in enumerate(conditions.values())
    )
    totals_by_mask = (
        with_trip_metrics(landed)
        .groupBy("file_month", F.expr(failure_mask).alias("broken"))
        .agg(
            F.count("*").alias("rows"),
            money_sum_or_zero(nan_to_null("total_amount")).alias("revenue"),
        )
    )
    is_only_failure = "broken = shiftleft(1, bit)"
    return (
        totals_by_mask.select(
            "*", F.posexplode(F.lit(list(conditions))).alias("bit", "rule")
        )
        .groupBy("file_month", "rule")
        .agg(
            F.expr("sum(rows * bit_get(broken, bit))").alias("rows_broken"),
            F.expr(f"sum(IF({is_only_failure}, rows, 0))").alias("rows_only"),
            money_sum_or_zero(F.expr(f"IF({is_only_failure}, revenue, 0)")).alias(
                "revenue_only"
            ),
        )
    )


def null_checks(landed: DataFrame) -> DataFrame:
    """Run the not-null check on every column of each file, and count NaNs, which pass it."""
    results = [
        F.struct(
            F.lit(column.landed_name).alias("column_name"),
            F.count_if(NotNull(column.name).offends()).alias("failures"),
            F.expr(
                f"count_if(isnan({column.name}))" if column.type == "double" else "0L"
            ).alias("nan_rows"),
            F.lit(column.name in REQUIRED_COLUMNS).alias("is_required"),
        )
        for column in FILE_COLUMNS
    ]
    return (
        landed.groupBy("file_month")
        .agg(F.array(*results).alias("results"))
        .select("file_month", F.inline("results"))
        .withColumn("passed", F.col("failures") == 0)
    )


def unknown_codes(landed: DataFrame) -> DataFrame:
    """Count each file's unmapped code values, which would be labelled ``Unknown``."""

    def is_unknown_code(codes: CodeList) -> Column:
        return AcceptedValues(codes.code_column, tuple(codes.labels)).offends()

    def build_finding(codes: CodeList) -> Column:
        name = codes.code_column
        number_expr, text_expr = (
            ("NULL", name) if BASE_TRIP_SCHEMA[name] == "string" else (name, "NULL")
        )
        return F.struct(
            F.lit(LANDED_COLUMN_NAMES[name]).alias("column_name"),
            F.expr(f"CAST({number_expr} AS DOUBLE)").alias("bad_number"),
            F.expr(f"CAST({text_expr} AS STRING)").alias("bad_text"),
            is_unknown_code(codes).alias("offends"),
        )

    return (
        landed.filter(reduce(or_, map(is_unknown_code, CODE_LISTS)))
        .select("file_month", F.inline(F.array(*map(build_finding, CODE_LISTS))))
        .filter("offends")
        .groupBy("file_month", "column_name", "bad_number", "bad_text")
        .agg(F.count("*").alias("failures"))
    )


def unlisted_locations(landed: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup and drop-off ids missing from the lookup, with their first and last files."""
    location_counts = (
        landed.selectExpr(
            "file_month",
            "stack(2, 'pickup', pu_location_id, 'dropoff', do_location_id) AS (role, location_id)",
        )
        .filter("location_id IS NOT NULL")
        .groupBy("role", "location_id", "file_month")
        .count()
    )
    return (
        location_counts.join(zones, "location_id", "anti")
        .groupBy("role", "location_id")
        .agg(
            F.sum("count").alias("failures"),
            F.min("file_month").alias("first_file"),
            F.max("file_month").alias("last_file"),
        )
    )


def out_of_month_rows(landed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count pickups outside each file's month and sum the revenue of those otherwise valid."""
    is_otherwise_clean = all_conditions_met(rules.values())
    return (
        landed.filter(f"NOT ({IN_FILE_MONTH})")
        .withColumn("pickup_month", month_start("pickup_datetime"))
        .groupBy("file_month", "pickup_month")
        .agg(
            months_late("pickup_month").alias("months_late"),
            F.count("*").alias("stray_rows"),
            F.count_if(is_otherwise_clean).alias("otherwise_clean"),
            money_sum_or_zero(F.when(is_otherwise_clean, F.col("total_amount"))).alias(
                "lost_revenue"
            ),
        )
    )


def profile_measures(landed: DataFrame) -> DataFrame:
    """Profile each measure's finite values: count, exact distinct count, range, mean and stddev."""
    source_names = F.lit([LANDED_COLUMN_NAMES[name] for name in PROFILED_MEASURES])
    measures = F.posexplode(F.array(*PROFILED_MEASURES)).alias("slot", "value")
    return (
        landed.select("file_month", measures)
        .withColumn(
            "value", F.when(F.abs("value") < float("inf"), F.col("value") + 0.0)
        )
        .groupBy("file_month", "slot")
        .agg(
            F.count("value").alias("value_count"),
            F.count_distinct("value").alias("distinct_values"),
            F.count_if(F.col("value") < 0).alias("negative_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("stddev_value"),
        )
        .withColumn("slot", source_names[F.col("slot")])
        .withColumnRenamed("slot", "column_name")
    )
