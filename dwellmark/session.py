"""Helpers for creating and tuning the Spark session and running actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression makes wide projections several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One preprocessing run generates more classes than the default codegen cache holds, so reruns would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Tuning for this workload. These settings affect speed and memory usage, never results.
TUNING_DEFAULTS = {
    # Whole-stage codegen for 30 to 100 columns emits one huge method, which the JVM JIT-compiles late or not at all.
    "spark.sql.codegen.maxFields": "24",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One postal code or listing ID can account for a large share of rows, so skew join optimization always pays off.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Outputs have few partitions (two splits or a few months), so a task can write them concurrently without sorting.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Start limit-based size checks on several partitions, so a small table needs one job instead of three.
    "spark.sql.limit.initialNumPartitions": "8",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("dwellmark").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return apply_tuning((builder.master(master) if master else builder).getOrCreate())


def apply_tuning(spark: SparkSession) -> SparkSession:
    """Apply any `TUNING_DEFAULTS` that are not already set, and return the session."""
    for key, value in TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], parallelism: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in input order."""
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
