"""Scratch space for intermediate results on shared storage.

Jobs truncate lineage by writing Parquet under ``spark.checkpoint.dir``, so intermediate results
survive executor loss. Each application uses its own unique subfolder, and nothing outside that
subfolder is ever deleted.
"""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfwise.session import default_for_now, is_local
from shelfwise.sources.files import locate, remove_temp_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is deleted when the current scope or application ends."""
    parent = _scope_folder.get() or _application_folder(spark, _shared_folder(spark))
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to scratch storage and read them back, giving Spark accurate size statistics."""
    path = scratch_path(rows.sparkSession, "rows")
    # Upstream shuffle files are never reused after the write, so clean them up eagerly.
    with default_for_now(rows.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute named aggregates in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *metric_cols))
    return materialized_df, observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running jobs do not leak storage."""
    folder = scratch_path(spark, "scope")
    try:
        with _use_scope_folder(folder):
            yield
    finally:
        remove_temp_folder(spark, folder)


class IterationScratch:
    """Scratch space for a loop in which each iteration only needs the previous one's output."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._previous: str | None = None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Start an iteration, and delete the previous iteration's data once it completes."""
        folder = scratch_path(self._spark, "round")
        with _use_scope_folder(folder):
            yield
        if self._previous:
            remove_temp_folder(self._spark, self._previous)
        self._previous = folder


@contextmanager
def _use_scope_folder(folder: str) -> Iterator[None]:
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


@cache
def _application_folder(spark: SparkSession, shared_folder: str) -> str:
    file_system, hadoop_path = locate(
        spark, f"{shared_folder}/shelfwise-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


def free_unused_shuffles(spark: SparkSession) -> None:
    """Force garbage collection, which Spark's ContextCleaner needs to detect unused RDDs."""
    gc.collect()
    spark._jvm.System.gc()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set a checkpoint directory if there is none, so MLlib can truncate iterative lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            _application_folder(spark, _shared_folder(spark))
        )
