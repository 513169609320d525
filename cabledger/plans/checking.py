"""Data quality checks for the marts: ten built-in checks plus any user-defined ones."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row

from cabledger.functions.labels import PAYMENT_TYPES, UNKNOWN
from cabledger.months import Month
from cabledger.operators.checks import AcceptedValues, Check, NotNull, run_checks
from cabledger.operators.conform import create_literal_df
from cabledger.schema import CHECK_HISTORY_SCHEMA
from cabledger.session import run_concurrently
from cabledger.sources.check_book import CheckCounts
from cabledger.sources.files import Location
from cabledger.sources.partitions import Months
from cabledger.sources.warehouse import (
    FACTS_TABLE,
    STAGING_VIEW,
    SUMMARY_TABLE,
    Warehouse,
)

log = logging.getLogger(__name__)

CHECK_NAME_TEMPLATE = "{} on {}.{}"

# The ten built-in checks that run after every build, keyed by table.
MART_CHECKS = {
    STAGING_VIEW: (
        NotNull("pickup_datetime"),
        NotNull("dropoff_datetime"),
        NotNull("trip_distance"),
        NotNull("fare_amount"),
        AcceptedValues("payment_type_desc", (*PAYMENT_TYPES.labels.values(), UNKNOWN)),
    ),
    FACTS_TABLE: (
        NotNull("pickup_datetime"),
        NotNull("trip_distance"),
        NotNull("total_amount"),
    ),
    SUMMARY_TABLE: (NotNull("trip_month"), NotNull("trip_count")),
}


@dataclass(frozen=True)
class CheckReport:
    """Table-level check results, with one row per check."""

    results: tuple[Row, ...]

    @property
    def problems(self) -> list[str]:
        """One message per failed check."""
        return [
            f"{row.check_name} on {row.table_name}.{row.column_name} ({row.failures} rows)"
            for row in self.results
            if not row.passed
        ]

    @property
    def passed(self) -> bool:
        return not self.problems

    def __str__(self) -> str:
        if self.passed:
            return f"run passed all {len(self.results)} checks"
        details = "; ".join(self.problems)
        return (
            f"run failed {len(self.problems)} of {len(self.results)} checks: {details}"
        )


def check_marts(
    warehouse: Warehouse, months: Months | None = None, run_month: Month | None = None
) -> CheckReport:
    """Run the mart checks and write the table-level results to ``check_results``.

    If ``months`` is given, scan only those months and any others that changed since their last
    check, reusing stored results for the rest. If ``run_month`` is given, also overwrite that
    month's partition of ``check_history`` with the results.
    """
    checks = get_checks(warehouse)
    monthly_counts = _get_current_results(warehouse, checks, months).values()
    results = sorted(
        _summarize_check(table, check, monthly_counts)
        for table in checks
        for check in checks[table]
    )
    records = [{"run_month": str(run_month), **result.asDict()} for result in results]
    results_df = create_literal_df(warehouse.spark, records, CHECK_HISTORY_SCHEMA)
    writes = [lambda: warehouse.check_results.overwrite(results_df)]
    if run_month:
        writes.append(
            lambda: warehouse.check_history.replace_months(results_df, [run_month])
        )
    run_concurrently(warehouse.spark, *writes)
    report = CheckReport(tuple(results))
    log.log(logging.INFO if report.passed else logging.ERROR, "%s", report)
    return report


def _get_current_results(
    warehouse: Warehouse, checks: Mapping[str, Sequence[Check]], months: Months | None
) -> dict[Month | None, CheckCounts]:
    counts_by_month, months_to_check = {}, None
    if months is not None:
        counts_by_month = warehouse.check_book.read()
        tables = warehouse.trips, warehouse.facts, warehouse.summary
        stored_months = {month for table in tables for month in table.stored_months()}
        months_to_check = stored_months.difference(counts_by_month).union(months)
        counts_by_month |= {month: {} for month in months_to_check}
    results_df = run_checks(
        _read_published_tables(warehouse, months_to_check), checks, by=["trip_month"]
    )
    for row in results_df.collect():
        counts = counts_by_month.setdefault(
            row.trip_month and Month.of(row.trip_month), {}
        )
        name = CHECK_NAME_TEMPLATE.format(
            row.check_name, row.table_name, row.column_name
        )
        counts[name] = row.checked_rows, row.failures
    warehouse.check_book.write(counts_by_month)
    return counts_by_month


def _summarize_check(
    table: str, check: Check, monthly_counts: Collection[CheckCounts]
) -> Row:
    check_counts = [
        counts.get(_format_check_name(table, check), (0, 0))
        for counts in monthly_counts
    ]
    failure_counts = [failed_rows for _, failed_rows in check_counts if failed_rows]
    return Row(
        table_name=table,
        column_name=check.column,
        check_name=check.name,
        checked_rows=sum(checked_rows for checked_rows, _ in check_counts),
        failures=sum(failure_counts),
        failing_months=len(failure_counts),
        passed=not failure_counts,
    )


def get_checks(warehouse: Warehouse) -> dict[str, list[Check]]:
    """Return the built-in checks and this warehouse's custom checks, keyed by table."""
    checks = {
        table: list(builtin_checks) for table, builtin_checks in MART_CHECKS.items()
    }
    for config in _custom_checks_path(warehouse).read_note().values():
        column = config["column"]
        values = config.get("values")
        check = (
            NotNull(column) if values is None else AcceptedValues(column, tuple(values))
        )
        checks[config["table"]].append(check)
    return checks


def add_check(warehouse: Warehouse, table: str, check: Check) -> None:
    """Register a custom check for future runs, replacing any of the same type on that column."""
    name = _format_check_name(table, check)
    config_path = _custom_checks_path(warehouse)
    if check.column not in _read_published_tables(warehouse)[table].columns:
        raise ValueError(f"{table} has no column {check.column}")
    if name in [
        _format_check_name(table, builtin_check) for builtin_check in MART_CHECKS[table]
    ]:
        raise ValueError(f"{name} is one of the ten fixed checks")
    warehouse.check_book.forget(None)
    config_path.write_note(
        {**config_path.read_note(), name: {"table": table, **asdict(check)}}
    )


def drop_checks(warehouse: Warehouse, table: str, column: str) -> None:
    """Remove all custom checks on a column."""
    config_path = _custom_checks_path(warehouse)
    remaining_checks = {
        name: config
        for name, config in config_path.read_note().items()
        if (config["table"], config["column"]) != (table, column)
    }
    config_path.write_note(remaining_checks)


def _format_check_name(table: str, check: Check) -> str:
    return CHECK_NAME_TEMPLATE.format(check.name, table, check.column)


def _custom_checks_path(warehouse: Warehouse) -> Location:
    return warehouse.root / "added_checks.json"


def _read_published_tables(
    warehouse: Warehouse, months: Months | None = None
) -> dict[str, DataFrame]:
    return {
        STAGING_VIEW: warehouse.staging(months),
        FACTS_TABLE: warehouse.facts.read(months),
        SUMMARY_TABLE: warehouse.summary.read(months),
    }
