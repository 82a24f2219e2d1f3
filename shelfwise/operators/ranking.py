"""Rank rows within groups without sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shelfwise.operators.joins import skew_safe_join
from shelfwise.sources.scratch import materialize

DEFAULT_TOP_N = 10
MAX_WINDOW_ROWS = 100_000

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``pos``.

    Spark also applies limits of up to 1,000 before the shuffle, so each task shuffles at most
    ``n`` rows per group, regardless of the group's size.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("pos", position).filter(col("pos") <= n)


def top_overall(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the global top ``n`` rows, with their 1-based rank in ``pos``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("pos", row_number().over(Window.orderBy(*order_by)))


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    order_by: Order,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add each row's 1-based rank in its group (``pos``) and the group size (``list_length``).

    Uses a window function if no group exceeds ``max_window_rows``. Otherwise the rows are
    range-partitioned, and the sorted partitions are numbered in parallel.
    """
    if not df.groupBy(*by).count().filter(col("count") > max_window_rows).isEmpty():
        return _rank_by_range_partition(df, by, order_by)
    rank_window = Window.partitionBy(*by).orderBy(*order_by)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "pos": row_number().over(rank_window).cast("bigint"),
            "list_length": count("*").over(group_window),
        }
    )


def number_rows(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers in a new bigint column."""
    return (
        _rank_by_range_partition(df, [], order_by)
        .drop("list_length")
        .withColumnRenamed("pos", output_col)
    )


def compute_run_offsets(
    df: DataFrame, by: Sequence[str], run: Sequence[str]
) -> DataFrame:
    """Compute the offset (``shift``) that maps each run of consecutive ``serial`` values to ranks.

    Runs within a group are ordered by the ``run`` columns. The window operates on one row per
    run, so its size scales with the partition count rather than the row count.
    """
    runs = df.groupBy(*by, *run).agg(
        count("*").alias("size"), F.min("serial").alias("first")
    )
    group_window = Window.partitionBy(*by)
    preceding_count = F.sum("size").over(group_window.orderBy(*run)) - col("size")
    return runs.select(
        *by,
        *run,
        (preceding_count + 1 - col("first")).alias("shift"),
        F.sum("size").over(group_window).alias("list_length"),
    )


def _rank_by_range_partition(
    df: DataFrame, by: Sequence[str], order_by: Order
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both reads the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    offsets = compute_run_offsets(partitioned, by, ["part"])
    # Without grouping columns there is only one offset per partition, so broadcast the offsets.
    with_offsets = skew_safe_join(
        partitioned, offsets if by else broadcast(offsets), [*by, "part"]
    )
    position = col("serial") + col("shift")
    return with_offsets.select(*df.columns, position.alias("pos"), "list_length")
