"""Apply a NumPy kernel to two DataFrames cogrouped by block id, one block at a time."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.operators.joins import hash_salt

Step = Callable[..., pa.Table]

# Blocks may shrink to this fraction of their target size to keep all cores busy.
_MIN_SHARE = 0.005
# Above this limit, each task processes multiple blocks sequentially.
_MAX_PARTITIONS = 50_000


def block_count(spark: SparkSession, total_size: int, block_size: int) -> int:
    """Return the block count for at most ``block_size`` each, rounded up to use cores evenly."""
    cores = spark.sparkContext.defaultParallelism
    rounded_count = cores * math.ceil(total_size / block_size / cores)
    return max(1, min(rounded_count, math.ceil(total_size / (block_size * _MIN_SHARE))))


def block_id(key: str, num_blocks: int) -> Column:
    """Return a salted row's block id. A key's salts (``lane``) map to consecutive blocks."""
    return (hash_salt(num_blocks, key) + col("lane")) % num_blocks


def repartition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Repartition by the ``block`` column, distributing blocks evenly without hashing."""
    return df.repartitionById(min(num_blocks, _MAX_PARTITIONS), "block")


def map_blocks(
    left: DataFrame, right: DataFrame, step: Step, schema: str, **options: object
) -> DataFrame:
    """Apply ``step`` to each cogrouped block. Inputs come from :func:`repartition_by_block`."""
    # Aliasing assigns new attribute ids, avoiding ambiguity when both sides share lineage.
    left_blocks, right_blocks = (
        df.toDF(*df.columns).groupBy("block") for df in (left, right)
    )
    return left_blocks.cogroup(right_blocks).applyInArrow(
        lambda left_table, right_table: step(left_table, right_table, **options), schema
    )
