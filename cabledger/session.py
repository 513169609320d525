"""Spark session setup for the CLI, and helpers for running Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12

# Performance tuning only. Results do not depend on these settings or on the session time zone.
TUNING_CONFIG = {
    # Split skewed join partitions when the smaller side is too large to broadcast.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spread even a single monthly file over all cores.
    "spark.sql.files.openCostInBytes": "256k",
    # A run has more stages than the default codegen cache holds, and loops reuse the same stages.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Do not record the Python call site of every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "cabledger") -> SparkSession.Builder:
    """Return a tuned session builder with the Spark UI disabled; master and resources are left unset."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=TUNING_CONFIG).config("spark.ui.enabled", "false")


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to the items concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results."""
    return map_concurrently(spark, lambda step: step(), steps)
