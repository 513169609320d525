"""Test that retrying a task that failed after emitting rows does not count or write them twice."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cabledger.months import Month
from cabledger.operators.saved import save
from tests.rows import table_rows, trip

ROWS = 50_000


@pytest.fixture
def failing_once(spark):
    """Return trips whose tasks each fail on the first attempt, after emitting their last row."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    trips_df = table_rows(spark, [trip()]).withColumn(
        "n", F.expr(f"explode(sequence(1, {ROWS}))")
    )
    return trips_df.repartition(2, "n").mapInArrow(
        yield_then_fail_once, trips_df.schema
    )


def test_task_retries_do_not_duplicate_table_writes(warehouse, failing_once):
    table = warehouse.trips
    assert table.append(failing_once) == table.read().count() == ROWS
    assert (
        table.replace_months(failing_once, [Month(2024, 1)])
        == table.read().count()
        == ROWS
    )


def test_task_retries_do_not_inflate_saved_rows_or_metrics(failing_once):
    saved = save(failing_once, total=F.sum("n"))
    assert saved.count == saved.rows.count() == ROWS
    assert saved.figures == {"total": ROWS * (ROWS + 1) // 2}
