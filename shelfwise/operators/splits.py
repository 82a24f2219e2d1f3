"""Split ratings into training and test sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    rand,
    substring,
    when,
    xxhash64,
)

SEED = 42
BUCKETS = 100
TRAIN_PERCENT = 80
METHODS = ("pair", "random")


def pair_bucket(item_col: str = "book_id", seed: int = SEED) -> Column:
    """Hash the seed, user and item into a deterministic bucket from 0 to 99."""
    digest = md5(concat_ws(":", lit(seed), "user_id", item_col))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS).cast("int")


def split_ratings(
    ratings: DataFrame,
    method: str = "pair",
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
    row_key: Sequence[Column | str] = (),
) -> DataFrame:
    """Assign each row to ``train`` or ``test`` in a new ``side`` column.

    The ``pair`` method also adds ``bucket``. It is deterministic across clusters and keeps
    duplicate user-book pairs together. The ``random`` method assigns each row independently, and
    is also deterministic if the ``row_key`` columns uniquely identify each row. Otherwise it
    depends on the partitioning, so materialize the result before reading it twice.
    """
    if method == "pair":
        ratings = ratings.withColumn("bucket", pair_bucket(seed=seed))
        split_value = col("bucket")
    elif method == "random" and row_key:
        split_value = pmod(xxhash64(lit(seed), *row_key), BUCKETS)
    elif method == "random":
        split_value = rand(seed) * BUCKETS
    else:
        raise ValueError(f"The split method must be one of {METHODS}, not {method!r}")
    return ratings.withColumn(
        "side", when(split_value < train_percent, "train").otherwise("test")
    )


def get_train_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets of a split."""
    return split_df.filter(col("side") == "train"), split_df.filter(
        col("side") == "test"
    )
