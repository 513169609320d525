"""Running totals over a whole table, without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.operators.saved import save


def with_running_totals(
    df: DataFrame,
    block: Column,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` for each amount.

    Rows are ordered by ascending ``block``, then by ``order``. Blocks are summed in parallel, and
    only one row per block goes through a single partition to compute the block offsets.
    """
    df = save(df.withColumn("block", block)).rows
    block_window = Window.orderBy("block")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = save(
        df.groupBy("block")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "block",
            *(
                F.sum(name).over(preceding_window).alias(f"running_{name}")
                for name in amounts
            ),
            *(F.sum(name).over(full_window).alias(f"total_{name}") for name in amounts),
        )
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.zeroifnull(f"running_{name}")
        + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        df.join(offsets.as_lookup(), "block").withColumns(running_totals).drop("block")
    )
