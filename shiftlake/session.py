"""Spark session configuration. These settings affect only performance, not results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

WRITE_SETTINGS = {
    # This is also the minimum split size. Staffing records compress to about ten bytes, so
    # with the default of 4 MB an entire load would run in only one or two tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Maximum split size. With the default of 128 MB, tasks would spill during the shuffle.
    "spark.sql.files.maxPartitionBytes": "32m",
    # A task writes about a dozen month partitions; keeping a writer open for each avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # The JVM does not JIT-compile methods above this size, which wide CSV parsing can reach.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
SESSION_SETTINGS = {
    **WRITE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # State for the facility-week totals never expires, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # One scheduled run generates more classes than the default of 100, and recompiling is slow.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster SQL settings take precedence over ``SESSION_SETTINGS``."""
    builder = SparkSession.builder.appName("shiftlake")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _apply_default_settings(spark, SESSION_SETTINGS)
    return spark


@contextmanager
def tuned_for_writing(
    spark: SparkSession, more: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply ``WRITE_SETTINGS`` and ``more``, skipping keys that are already set."""
    applied_keys = _apply_default_settings(spark, {**WRITE_SETTINGS, **(more or {})})
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently[Result](
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently, so that small jobs can use cores left idle by large ones.

    Errors are raised only after all jobs finish, so a retry never overlaps with a running job.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def write_concurrently(
    spark: SparkSession, writes: Iterable[Callable[[], object]]
) -> None:
    """Call ``run_concurrently`` with the write settings applied until all writes finish."""
    with tuned_for_writing(spark):
        run_concurrently(spark, writes)


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
