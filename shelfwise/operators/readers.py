"""Find users who rated largely the same books, such as duplicate accounts."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from shelfwise.kernels.linking import min_hashes
from shelfwise.operators.joins import (
    explode_salts,
    hash_salt,
    salt_count,
    skew_safe_join,
)
from shelfwise.operators.serving import USER_BOOK_KEY
from shelfwise.operators.sets import group_identical_sets
from shelfwise.operators.splits import SEED
from shelfwise.sources.scratch import materialize

_BOOKS_PER_SALT = 10_000


def find_similar_readers(
    ratings: DataFrame,
    min_books: int = 20,
    min_jaccard: float = 0.5,
    recall: float = 0.98,
    band_width: int = 5,
    lane_size: int = 200,
) -> DataFrame:
    """Find pairs ``user_a`` < ``user_b`` with a Jaccard similarity of at least ``min_jaccard``.

    Users are compared by their sets of rated books. Identical sets are deduplicated first, and
    those pairs are always found. Other candidates come from MinHash LSH banding (Broder, 1997).
    Candidates that pass the size and signature filters are verified against the full sets, so
    ``shared_books`` and ``jaccard`` are exact, but false negatives are possible.

    Args:
        recall: Probability of finding a pair at the threshold. It is higher for more similar pairs.
        band_width: Hashes per band. Larger values reduce false candidates but require more bands.
        lane_size: Buckets with more users than this are salted across several tasks. Does not
            affect the result.
    """
    user_books = materialize(ratings.select(*USER_BOOK_KEY).distinct())
    readers = materialize(
        group_identical_sets(user_books, "user_id", "book_id").filter(
            col("size") >= min_books
        )
    )
    canonical_users = readers.filter(col("user_id") == col("twin")).select(
        "user_id", "size"
    )
    book_sets = user_books.join(canonical_users, "user_id")

    band_miss_prob = 1 - min_jaccard**band_width
    bands = (
        math.ceil(math.log(1 - recall) / math.log(band_miss_prob))
        if band_miss_prob
        else 1
    )
    signatures = materialize(_minhash_signatures(book_sets, bands, band_width))
    candidates = _candidate_pairs(
        signatures, bands * band_width, min_jaccard, lane_size
    )
    similar_pairs = _jaccard_similarities(candidates, book_sets).filter(
        col("jaccard") >= min_jaccard
    )
    self_pairs = canonical_users.select("user_id", "user_id", "size", lit(1.0))

    pairs = similar_pairs.union(self_pairs)
    for side in "ab":
        pairs = pairs.join(
            readers.select("twin", "user_id").toDF(side, f"user_{side}"), side
        )
    is_unique_pair = (col("a") != col("b")) | (col("user_a") < col("user_b"))
    return pairs.filter(is_unique_pair).select(
        least("user_a", "user_b").alias("user_a"),
        greatest("user_a", "user_b").alias("user_b"),
        "shared_books",
        "jaccard",
    )


def _minhash_signatures(book_sets: DataFrame, bands: int, band_width: int) -> DataFrame:
    """Compute each user's set ``size``, LSH ``buckets`` and packed lowest MinHash ``bits``."""
    salt = hash_salt(salt_count(col("size"), _BOOKS_PER_SALT), "book_id")
    hash_chunks = book_sets.groupBy("user_id", salt).agg(
        collect_list(xxhash64("book_id")).alias("hashes")
    )
    partial_signatures = hash_chunks.mapInArrow(
        partial(min_hashes, count=bands * band_width, seed=SEED),
        "user_id bigint, size int, signature array<int>",
    )
    parts = col("parts")
    merged_signature = aggregate(
        F.slice(parts, 2, size(parts)),
        parts[0],
        lambda acc, part: zip_with(acc, part, lambda x, y: least(x, y)),
    )
    bucket_keys = transform(
        sequence(lit(0), lit(bands - 1)),
        lambda band: xxhash64(
            band, F.slice("signature", band * band_width + 1, band_width)
        ),
    )
    packed_bits = transform(
        sequence(lit(1), size("signature"), lit(64)),
        lambda start: aggregate(
            F.slice("signature", start, 64),
            lit(0).cast("bigint"),
            lambda acc, value: shiftleft(acc, 1).bitwiseOR(value.bitwiseAND(1)),
        ),
    )
    return (
        partial_signatures.groupBy("user_id")
        .agg(collect_list("signature").alias("parts"), F.sum("size").alias("size"))
        .select("user_id", "size", merged_signature.alias("signature"))
        .select(
            "user_id", "size", bucket_keys.alias("buckets"), packed_bits.alias("bits")
        )
    )


def _candidate_pairs(
    signatures: DataFrame, num_hashes: int, min_jaccard: float, lane_size: int
) -> DataFrame:
    """Return distinct same-bucket pairs ``a`` < ``b`` that pass the size and signature filters.

    The filters run as part of the join, so hot buckets caused by best sellers do not emit rows
    for dissimilar users.
    """
    user_buckets = signatures.select("user_id", explode("buckets").alias("bucket"))
    collisions = skew_safe_join(
        user_buckets,
        user_buckets.groupBy("bucket").count().filter("count > 1"),
        "bucket",
    )
    bucket_members = materialize(collisions.join(signatures.drop("buckets"), "user_id"))
    num_salts = salt_count(col("count"), lane_size)
    left, right = (
        bucket_members.select(
            "bucket", salt.alias("lane"), struct("user_id", "size", "bits").alias(side)
        )
        for side, salt in (
            ("a", hash_salt(num_salts, "user_id")),
            ("b", explode_salts(num_salts)),
        )
    )
    sizes = col("a.size"), col("b.size")
    hamming_distance = sum(
        bit_count(col("a.bits")[i].bitwiseXOR(col("b.bits")[i]))
        for i in range(math.ceil(num_hashes / 64))
    )
    # A bit is half as likely to differ as its full hash. The cutoff of three standard deviations
    # drops about one in 700 pairs at the threshold.
    mismatch_prob = (1 - min_jaccard) / 2
    is_candidate = (
        (col("a.user_id") < col("b.user_id"))
        & (least(*sizes) >= min_jaccard * greatest(*sizes))
        & (
            hamming_distance
            <= num_hashes * mismatch_prob
            + 3 * math.sqrt(num_hashes * mismatch_prob * (1 - mismatch_prob))
        )
    )
    pairs = left.join(right, ["bucket", "lane"]).filter(is_candidate)
    return pairs.select("a.user_id", "b.user_id").toDF("a", "b").distinct()


def _jaccard_similarities(candidates: DataFrame, book_sets: DataFrame) -> DataFrame:
    books_a, books_b = (
        book_sets.select("user_id", "book_id", "size").toDF(
            side, "book_id", f"size_{side}"
        )
        for side in "ab"
    )
    shared_count = count("*")
    return (
        skew_safe_join(books_a, candidates, "a")
        .join(books_b, ["b", "book_id"])
        .groupBy("a", "b")
        .agg(
            shared_count.alias("shared_books"),
            (shared_count / (F.max("size_a") + F.max("size_b") - shared_count)).alias(
                "jaccard"
            ),
        )
    )
