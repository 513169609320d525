"""Declarative data checks. A check counts a table's offending rows and passes without any."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NotNull:
    """The column has a value in every row. NaN and empty text are values."""

    name: ClassVar[str] = "not_null"
    column: str

    def offends(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues:
    """The column holds only the listed values. Null is no offence."""

    name: ClassVar[str] = "accepted_values"
    column: str
    values: tuple

    def offends(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


Check = NotNull | AcceptedValues


def check_table(
    rows: DataFrame, table_name: str, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """One result for each check and each group of the columns ``by``.

    The rows are counted apart from the search for offending ones. Those are picked before any join
    inside a view, and Parquet's null counts let the not-null checks pass over a sound row group
    without reading it.
    """
    offences = {
        f"offends_{number}": check.offends() for number, check in enumerate(checks)
    }
    offending = rows.filter(reduce(or_, offences.values())).withColumns(offences)
    results = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            F.count("is_counted").alias("checked_rows"),
            F.count_if(offence).alias("failures"),
        )
        for check, offence in zip(checks, offences)
    ]
    return (
        rows.select(*by, F.lit(True).alias("is_counted"))
        .unionByName(offending.select(*by, *offences), allowMissingColumns=True)
        .groupBy(*by)
        .agg(F.array(*results).alias("results"))
        .select(*by, F.inline("results"))
        .withColumn("passed", F.col("failures") == 0)
    )


def run_checks(
    tables: Mapping[str, DataFrame],
    checks: Mapping[str, Sequence[Check]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run the checks listed under each table's name."""
    results = (
        check_table(tables[name], name, listed, by) for name, listed in checks.items()
    )
    return reduce(DataFrame.unionByName, results)
