"""Column expression helpers for processing arrays within a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression referenced inside a lambda for every array element, which
    would take quadratic time on long texts.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log2(n) passes, doubling the stride each pass."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        max_power = F.floor(F.log2(F.greatest(F.size(items), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_power), items, scan_step)

    return let(values, scan)


def binary_search_floor(sorted_values: Column, value: Column) -> Column:
    """Return the last index in an ascending array whose element is at most ``value``, or -1.

    Uses binary search because Spark's built-in array and map lookups are linear scans.
    """

    def search(target: Column) -> Column:
        def advance(index: Column, power: Column) -> Column:
            next_index = index + F.pow(F.lit(2), power).cast("int")
            return F.when(
                F.get(sorted_values, next_index) <= target, next_index
            ).otherwise(index)

        max_power = F.ceil(F.log2(F.size(sorted_values) + 1))
        return F.aggregate(F.sequence(max_power, F.lit(0)), F.lit(-1), advance)

    return let(value, search)
