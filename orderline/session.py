"""Spark session configuration and helpers for running independent actions concurrently."""

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A refresh generates several times more classes than Spark's default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, which rows of 40 to 50 columns would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, extended or overridden by `settings`."""
    builder = SparkSession.builder.appName("orderline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def smaller_splits(spark: SparkSession, most_bytes: int) -> Iterator[None]:
    """Temporarily cap the input split size at `most_bytes`.

    The file open cost is scaled proportionally, so each task can still read as many small files.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    split_bytes = sql_conf.filesMaxPartitionBytes()
    open_cost = sql_conf.filesOpenCostInBytes()
    capped_bytes = min(split_bytes, most_bytes)
    overrides = {
        "spark.sql.files.maxPartitionBytes": capped_bytes,
        "spark.sql.files.openCostInBytes": open_cost * capped_bytes // split_bytes,
    }
    with changed_settings(spark, overrides):
        yield


@contextmanager
def smaller_partitions(spark: SparkSession, factor: int) -> Iterator[None]:
    """Temporarily divide the AQE target size for coalesced shuffle partitions by `factor`."""
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    jvm_spark = spark._jvm.org.apache.spark
    advisory_bytes = jvm_spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )
    with changed_settings(spark, {key: max(advisory_bytes // factor, 1)}):
        yield


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run Spark actions concurrently so that small jobs can use idle executors.

    Waits for all actions before raising the first failure, so no writes are left in progress.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Apply `action` to each item with `run_concurrently` and return the results keyed by item."""
    results = run_concurrently(spark, *[partial(action, item) for item in items])
    return dict(zip(items, results, strict=True))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for reuse and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        # Populate the cache first, or concurrent actions would each compute the missing blocks.
        rows.count()
        yield rows
    finally:
        rows.unpersist()
