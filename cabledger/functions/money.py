"""Rounding and aggregation of dollar amounts stored as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance, in hundredths, for treating a value as a rounding tie: 1.005 is stored slightly lower.
ROUNDING_TOLERANCE = 1e-7

# Fixed-point scale for sums. The unit is a binary fraction of a cent, coarse enough to absorb the
# floating-point error in whole-cent amounts and fine enough to preserve any other amount.
UNITS_PER_DOLLAR = 100.0 * 2**24


def _to_hundredths(value: Column) -> Column:
    return F.rint(value * 100 + F.signum(value) * ROUNDING_TOLERANCE)


def round_2(value: Column) -> Column:
    """Round to two decimals, half away from zero. Null, NaN and infinities pass through."""
    # Adding zero turns the -0.0 of a small negative value into 0.0.
    return _to_hundredths(value) / 100 + 0.0


def round_columns(*columns: str) -> dict[str, Column]:
    """Map each column name to its :func:`round_2` expression, for use with ``withColumns``."""
    return {name: round_2(F.col(name)) for name in columns}


def to_cents(column: str) -> Column:
    """Convert to the nearest whole cent as a bigint. Null, NaN and infinities become null."""
    return _to_hundredths(F.col(column)).try_cast("bigint")


def nan_to_null(column: str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.expr(f"nanvl({column}, NULL)")


def _to_fixed_point(amount: Column | str) -> Column:
    return F.rint(
        (F.col(amount) if isinstance(amount, str) else amount) * UNITS_PER_DOLLAR
    )


def money_sum(amount: Column | str) -> Column:
    """Sum an amount in fixed point, returning null if there are no non-null values.

    Doubles add whole cents exactly, so unlike a sum in dollars, the result does not drift with
    row count or row order.
    """
    return F.sum(_to_fixed_point(amount)) / UNITS_PER_DOLLAR


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return :func:`money_sum`, or 0 if there are no non-null values."""
    return F.coalesce(money_sum(amount), F.lit(0.0))


def money_mean(amount: Column | str) -> Column:
    """Average an amount using the same fixed-point arithmetic as :func:`money_sum`."""
    return F.avg(_to_fixed_point(amount)) / UNITS_PER_DOLLAR
