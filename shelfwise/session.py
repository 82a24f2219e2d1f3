"""Helpers for configuring a Spark session and running concurrent jobs on it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_PARALLEL_JOBS = 6

_STARTUP_CONFIG = {
    "spark.app.name": "shelfwise",
    "spark.ui.enabled": "false",
    # Iterations and micro-batches reuse more plans than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Runtime settings that affect performance and memory usage without changing results.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions at lower thresholds, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    # Streams accept arbitrarily late events, so they need a disk-backed state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults without overriding existing session settings."""
    defaults = dict(RUNTIME_DEFAULTS)
    if is_local(spark):
        # Streams keep one state store per partition, so the default of 200 is slow in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_for_now(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a config value within the context, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.config(map={**_STARTUP_CONFIG, **(settings or {})})
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = _MAX_PARALLEL_JOBS,
) -> list[Result]:
    """Run independent Spark jobs concurrently so short stages can use otherwise idle executors."""
    with ThreadPoolExecutor(min(max_workers, _MAX_PARALLEL_JOBS)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
