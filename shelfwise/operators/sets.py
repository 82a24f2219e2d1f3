"""Deduplication of rows, and of sets that are stored as rows and may be too large to collect."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from shelfwise.kernels.arrays import first_copies
from shelfwise.operators.joins import skew_safe_join


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame on a non-null key.

    Rows that share a key must be identical.
    """
    if df.isStreaming:
        # Spark deduplicates before the shuffle for batch queries, but not for streaming ones.
        df = df.mapInArrow(partial(first_copies, key=key), df.schema)
    return df.dropDuplicates([key])


def group_identical_sets(df: DataFrame, id_col: str, *member_cols: str) -> DataFrame:
    """Return each set's id, ``size`` and canonical id (``twin``), the lowest among identical sets.

    The input rows must be distinct. Sets are compared by size and by a 128-bit digest. The digest
    is order-independent, so it can be partially aggregated before the shuffle.
    """
    digest_cols = ["size", "digest_1", "digest_2"]
    set_digests = df.groupBy(id_col).agg(
        count("*").alias("size"),
        *(
            bit_xor(xxhash64(lit(name), *member_cols)).alias(name)
            for name in digest_cols[1:]
        ),
    )
    canonical_ids = set_digests.groupBy(*digest_cols).agg(F.min(id_col).alias("twin"))
    return skew_safe_join(set_digests, canonical_ids, digest_cols).select(
        id_col, "size", "twin"
    )
