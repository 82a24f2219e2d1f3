"""Join and salting utilities for skewed keys.

The ``lane`` column holds the salt: the rows of a hot key are split across several salt buckets,
which are then processed by different tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfwise.sources.scratch import materialize_with_metrics

MAX_BROADCAST_ROWS = 500_000
MAX_PUSHDOWN_KEYS = 500

# Parquet skips pages by value for IN lists up to this size, but only by min/max for longer ones.
_IN_PUSHDOWN_THRESHOLD = 10


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle, and a table that was just aggregated by the join key does not. Wrapping its keys in
    ``greatest`` preserves their values but forces that shuffle, unless Spark broadcasts the table.
    """
    join_keys = [on] if isinstance(on, str) else on
    return df.join(
        lookup.withColumns({key: greatest(key, key) for key in join_keys}), on, how
    )


def materialize_for_join(
    df: DataFrame, weight: Column | None = None, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    If ``weight`` is given, each row counts as that many rows, to account for array columns.
    """
    size = count("*") if weight is None else F.sum(weight)
    materialized, metrics = materialize_with_metrics(df, size=size)
    return (
        broadcast(materialized) if (metrics["size"] or 0) <= max_rows else materialized
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_by_keys(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Return the rows whose key occurs in ``keys``. With few keys, this needs only a scan."""
    return skew_safe_join(df, keys.select(on).distinct(), on, "left_semi")


def build_pushdown_filter(
    keys: DataFrame, column: str, max_keys: int = MAX_PUSHDOWN_KEYS
) -> Column:
    """Build a predicate that matches at least the rows whose ``column`` value occurs in ``keys``.

    On a table sorted by that column, Parquet reads about one page per key regardless of table
    size. Pushdown gains little above ``max_keys`` keys, so the predicate then matches every row.
    """
    values = [
        value for value, in keys.select(column).dropna().distinct().take(max_keys + 1)
    ]

    def build_in_predicate(chunk: list) -> Column:
        if len(chunk) <= _IN_PUSHDOWN_THRESHOLD:
            return col(column).isin(chunk)
        return build_in_predicate(chunk[::2]) | build_in_predicate(chunk[1::2])

    return build_in_predicate(values) if len(values) <= max_keys else lit(True)


def salt_count(group_size: Column, bucket_size: int) -> Column:
    """Return the number of salt buckets needed to hold about ``bucket_size`` each."""
    return greatest(ceil(group_size / bucket_size), lit(1)).cast("int")


def hash_salt(num_salts: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a salt. It is deterministic, so task retries produce the same value."""
    return pmod(xxhash64(*columns), lit(num_salts)).cast("int")


def explode_salts(num_salts: Column | int) -> Column:
    """Return a generator that emits one row per salt, for the replicated side of a salted join."""
    return explode(sequence(lit(0), lit(num_salts) - 1))


def salt_hot_keys(
    df: DataFrame, key: str, salt_by: str, bucket_size: int, weight: str | None = None
) -> DataFrame:
    """Salt hot keys, adding each key's salt count as ``lanes`` and each row's salt as ``lane``.

    A key gets one salt per ``bucket_size`` rows (or units of summed ``weight``), so only hot keys
    have more than one. Triggers a Spark job to count the rows and detect those keys.
    """
    size = count("*") if weight is None else F.sum(weight)
    hot_keys, metrics = materialize_with_metrics(
        df.groupBy(key)
        .agg(salt_count(size, bucket_size).alias("lanes"))
        .filter("lanes > 1"),
        keys=count("*"),
    )
    if not metrics["keys"]:
        return df.withColumns({"lanes": lit(1), "lane": lit(0)})
    with_salt_counts = df.join(hot_keys, key, "left").fillna({"lanes": 1})
    return with_salt_counts.withColumn("lane", hash_salt(col("lanes"), salt_by))
