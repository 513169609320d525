"""Financial audits: duplicates, reversals, mismatched totals and load reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.clock import (
    calendar_date,
    month_index,
    month_start,
    format_month_index,
    parse_year_month,
)
from cabledger.functions.keys import FINGERPRINT_SCHEMA, fingerprint, group_key
from cabledger.functions.measures import total_discrepancy_cents
from cabledger.functions.money import money_sum_or_zero, to_cents
from cabledger.operators.cleaning import (
    DEFAULT_RULES,
    Rules,
    all_conditions_met,
    with_trip_metrics,
)
from cabledger.schema import TRIP_KEYS, BASE_TRIP_SCHEMA


def repeated_trips(clean: DataFrame) -> DataFrame:
    """Count exact duplicates and sum the excess revenue they add, by file and vendor.

    Nearly all rows are unique, so grouping by fingerprint reduces memory use and shuffle size.
    """
    duplicate_revenue = F.expr("IF(copies > 1, (copies - 1) * total_amount, NULL)")
    return (
        clean.withColumns(fingerprint(BASE_TRIP_SCHEMA))
        .groupBy("file_month", "vendor_id", "total_amount", *FINGERPRINT_SCHEMA)
        .agg(F.count("*").alias("copies"))
        .groupBy("file_month", "vendor_id")
        .agg(
            F.sum("copies").alias("clean_rows"),
            F.count("*").alias("distinct_rows"),
            F.count_if(F.col("copies") > 1).alias("repeated_rows"),
            F.max("copies").alias("max_copies"),
            money_sum_or_zero(duplicate_revenue).alias("surplus_revenue"),
        )
    )


def fare_reversals(landed: DataFrame) -> DataFrame:
    """Return each trip and amount that has a reversal, with its matching charges across files.

    A reversal repeats a trip with a negated total. Charges and reversals are counted in a single
    aggregation to avoid the fan-out that duplicates on both sides would cause in a join.
    """
    return (
        landed.withColumn("cents", to_cents("total_amount"))
        .withColumn("file", month_index(parse_year_month("file_month")))
        .filter(
            "pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND cents <> 0"
        )
        .groupBy(*TRIP_KEYS, F.abs("cents").alias("amount_cents"))
        .agg(
            F.expr("count_if(cents < 0) AS reversals"),
            F.expr("count_if(cents > 0) AS charges"),
            F.expr("least(count_if(cents < 0), count_if(cents > 0)) AS cancelled"),
            # Use the numeric month index: min() on a string would force a sort-based aggregation.
            F.expr("min(IF(cents < 0, file, NULL)) AS reversal_file"),
            F.expr("min(IF(cents > 0, file, NULL)) AS charge_file"),
        )
        .filter("reversals > 0")
        .withColumns(
            {
                name: format_month_index(name)
                for name in ("reversal_file", "charge_file")
            }
        )
    )


def net_revenue(landed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reconcile monthly mart trips and revenue to their totals net of duplicates and reversals.

    The marts include duplicate rows, as well as charges whose reversals are dropped by cleaning.
    Duplicates are subtracted first. Then each distinct reversal, regardless of source file,
    cancels one remaining charge with the same trip key and amount.

    Trips are shuffled once, by trip key and amount. The few distinct rows in each group are
    identified by hash and deduplicated on the map side.
    """
    is_reversal = F.col("total_amount") < 0
    row_hash = F.col("variant")
    trip_counts = (
        with_trip_metrics(landed)
        .filter(all_conditions_met(rules.in_order()) | is_reversal)
        .withColumn("variant", group_key(0, BASE_TRIP_SCHEMA))
        .groupBy(*TRIP_KEYS, F.abs(to_cents("total_amount")).alias("cents"))
        .agg(
            F.count_if(~is_reversal).alias("copies"),
            F.size(F.collect_set(F.when(~is_reversal, row_hash))).alias("charges"),
            F.size(F.collect_set(F.when(is_reversal, row_hash))).alias("reversals"),
        )
        .filter("charges > 0")
    )
    count_exprs = {
        "mart": "copies",
        "repeated": "copies - charges",
        "reversed": "least(charges, reversals)",
        "net": "greatest(charges - reversals, 0)",
    }
    return trip_counts.groupBy(month_start("pickup_datetime").alias("trip_month")).agg(
        *(
            F.expr(f"sum(({count_expr}) * {multiplier})").alias(f"{category}_{unit}")
            for category, count_expr in count_exprs.items()
            for unit, multiplier in (("trips", 1), ("cents", "cents"))
        )
    )


def total_mismatches(clean: DataFrame) -> DataFrame:
    """Count trips whose total differs from the sum of charges, by file, vendor and discrepancy."""
    vendor_trips = F.sum("trips").over(Window.partitionBy("file_month", "vendor_id"))
    return (
        clean.groupBy(
            "file_month", "vendor_id", total_discrepancy_cents().alias("gap_cents")
        )
        .agg(F.count("*").alias("trips"))
        .withColumn("trip_share", F.col("trips") / vendor_trips)
        .filter("gap_cents <> 0")
    )


def reconcile(clean: DataFrame, trips_table: DataFrame) -> DataFrame:
    """Return pickup dates where the table and the cleaned files differ in row count or revenue."""

    def tag_source(df: DataFrame, in_file: bool) -> DataFrame:
        return df.select(
            calendar_date("pickup_datetime").alias("pickup_date"),
            F.zeroifnull(to_cents("total_amount")).alias("cents"),
            F.lit(in_file).alias("in_file"),
        )

    finding_expr = (
        "CASE WHEN table_rows = 0 THEN 'not_loaded' WHEN file_rows = 0 THEN 'no_file'"
        " ELSE 'differs' END"
    )
    return (
        tag_source(clean, True)
        .unionByName(tag_source(trips_table, False))
        .groupBy("pickup_date")
        .agg(
            F.expr("count_if(in_file) AS file_rows"),
            F.expr("count_if(NOT in_file) AS table_rows"),
            F.expr("sum(IF(in_file, cents, 0)) AS file_cents"),
            F.expr("sum(IF(in_file, 0, cents)) AS table_cents"),
        )
        .filter("file_rows <> table_rows OR file_cents <> table_cents")
        .withColumn("finding", F.expr(finding_expr))
    )
