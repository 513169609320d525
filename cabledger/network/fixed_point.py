"""Fixed-point iteration over per-zone values, accelerated to reduce the number of Spark jobs.

Plain iteration can take hundreds of steps. Anderson acceleration (Walker and Ni, 2011) cuts this to
tens by starting each pass from the combination of recent iterates that minimizes the residual. Each
zone's row stores its recent iterates (``results``) and residuals (``errors``), newest first. The
mixing weights come from the residuals' dot products, which Spark sums while materializing the pass.
"""

from collections.abc import Callable, Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.network.links import ZONES_PER_TASK
from cabledger.operators.saved import MaterializedResult, save

HISTORY_SIZE = 6
MAX_PASSES = 500

# Regularization that keeps the system solvable when the residuals are linearly dependent.
RIDGE = 1e-13

Step = Callable[[DataFrame], DataFrame]
"""An update function whose input and output have one (``zone``, ``value``) row per zone."""


def solve_fixed_point(
    start: DataFrame, step: Step, steps_per_pass: int, tolerance: float
) -> DataFrame:
    """Return the ``value`` per ``zone`` once a full pass changes none by more than ``tolerance``.

    ``step`` must converge without acceleration: if an accelerated pass increases the residual, it
    is discarded and the solver falls back to a plain pass.
    """
    history_exprs = ("array(value) AS results", "array()::ARRAY<DOUBLE> AS errors")
    state = save(start.selectExpr("zone", *history_exprs))
    history_depth = 0
    for _ in range(MAX_PASSES):
        weights = (
            _solve_mixing_weights(state.figures["products"], history_depth)
            if history_depth > 1
            else [1.0]
        )
        candidate = _run_pass(state, weights, [step] * steps_per_pass)
        if candidate.figures["largest_error"] <= tolerance:
            return candidate.rows.selectExpr("zone", "results[0] AS value")
        if len(weights) == 1 or _squared_error(candidate) <= _squared_error(state):
            state.release()
            state = candidate
            history_depth = history_depth + 1
        else:
            candidate.release()
            history_depth = 1
    raise RuntimeError(f"the values did not settle within {MAX_PASSES} passes")


def _run_pass(
    state: MaterializedResult, weights: Sequence[float], steps: Sequence[Step]
) -> MaterializedResult:
    weighted_results = F.zip_with(
        F.slice("results", 1, len(weights)), F.lit(weights), lambda a, b: a * b
    )
    initial_guess = F.aggregate(weighted_results, F.lit(0.0), lambda acc, x: acc + x)
    values_df = state.in_tasks_of(ZONES_PER_TASK).select(
        "zone", initial_guess.alias("value")
    )
    for step in steps:
        values_df = step(values_df)
    # A bad extrapolation can produce a null. Use NaN so it propagates to the sums and is detected.
    updated_df = (
        values_df.join(state.as_lookup().withColumn("guess", initial_guess), "zone")
        .selectExpr(
            "zone",
            f"slice(array_prepend(results, value), 1, {HISTORY_SIZE}) AS results",
            "coalesce(value - guess, double('NaN')) AS error",
            f"slice(array_prepend(errors, error), 1, {HISTORY_SIZE}) AS errors",
        )
        .drop("error")
    )
    index_pairs = product(range(HISTORY_SIZE), repeat=2)
    products = ", ".join(
        f"sum(get(errors, {i}) * get(errors, {j}))" for i, j in index_pairs
    )
    return save(
        updated_df,
        largest_error=F.expr("coalesce(max(abs(errors[0])), 0)"),
        products=F.expr(f"array({products})"),
    )


def _squared_error(state: MaterializedResult) -> float:
    return state.figures["products"][0]


def _solve_mixing_weights(
    products: Sequence[float | None], history_depth: int
) -> list[float]:
    """Return weights for the most recent passes that sum to 1 and minimize the squared residual."""
    gram = np.array(products, dtype=float).reshape(HISTORY_SIZE, -1)[
        :history_depth, :history_depth
    ]
    scales = 1 / np.sqrt(gram.diagonal())
    normalized_gram = gram * np.outer(scales, scales) + RIDGE * np.eye(len(gram))
    weights = scales * np.linalg.solve(normalized_gram, scales)
    return (weights / weights.sum()).tolist()
