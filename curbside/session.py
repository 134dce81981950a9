"""Helpers for building a Spark session and running actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; these settings don't affect results.
RECOMMENDED_CONF = {
    # The JVM doesn't JIT-compile methods above this size, and casting all twelve fields in one stage exceeds it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A daily run has more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets streaming queries, which run in cloned sessions, share the cached classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Lets AQE coalesce the partitions of cached batches, so that a small load doesn't write hundreds of files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Avoids falling back to the slower, strict parser for pages with duplicate JSON keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Capturing the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the recommended settings and the web UI disabled; later ``config`` calls override them."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_CONF)
        .config("spark.ui.enabled", "false")
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, wait for all of them to finish and return their results."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
