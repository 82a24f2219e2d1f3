"""Incremental exact deduplication of a text corpus.

Texts are duplicates if they are identical after removing ASCII whitespace. Ingested texts are
stored in immutable snapshots, bucketed by digest, with one binary fuse filter per bucket. Each new
batch is grouped by digest, the distinct digests are checked against the filters, and only the
candidate matches are compared byte for byte with the stored texts.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    percentile_approx,
    replace,
    sha2,
    struct,
    when,
    xxhash64,
)

from shelfwise.llm.documents import (
    select_document_texts,
    with_surrogate_ids,
    deduplicate_by_id,
    exclude_doc_ids,
)
from shelfwise.llm.kernels.binary_fuse import build_bucket, screen_bucket
from shelfwise.operators.blocks import block_count, repartition_by_block, map_blocks
from shelfwise.operators.joins import (
    explode_salts,
    materialize_for_join,
    hash_salt,
    skew_safe_join,
    union_by_name,
)
from shelfwise.sources.files import read_json_metadata, write_note
from shelfwise.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_path,
)

BATCHES = 2
BUCKET_CHARS = 64 << 20
KEYS_PER_TASK = 1_000_000

# Per-entry overhead added to the text length. Limits the number of keys in a bucket of short texts.
_ENTRY_CHARS = 128
_ENTRIES = "bucket int, key bigint, doc_id bigint, content binary"
_FILTERS = "bucket int, seed bigint, segment_length bigint, cells binary"


@dataclass(frozen=True)
class Snapshot:
    """Distinct texts hashed into ``buckets`` buckets, with one ``filters`` row per bucket."""

    entries: DataFrame
    filters: DataFrame
    buckets: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Snapshot:
        """Load a complete snapshot written by :func:`ingest_batch`."""
        manifest = read_json_metadata(spark, f"{path}/manifest.json")
        if manifest is None:
            raise FileNotFoundError(f"There is no complete snapshot at {path}")
        entries = spark.read.schema(_ENTRIES).parquet(f"{path}/entries")
        filters = spark.read.schema(_FILTERS).parquet(f"{path}/filters")
        return cls(entries, filters, manifest["buckets"])

    def screen(self, keys: DataFrame, count: int) -> DataFrame:
        """Return the rows of ``keys`` that may be in this snapshot, including false positives.

        ``keys`` has ``count`` rows, each with a ``doc_id`` and a distinct ``key``.
        """
        num_salts = max(1, math.ceil(count / self.buckets / KEYS_PER_TASK))
        block = hash_salt(self.buckets, "key") * num_salts + hash_salt(
            num_salts, "doc_id"
        )
        filters = self.filters.withColumn("lane", explode_salts(num_salts))
        sides = (
            keys.select("doc_id", "key", block.alias("block")),
            filters.withColumn("block", col("bucket") * num_salts + col("lane")),
        )
        incoming, filters = (
            repartition_by_block(side, self.buckets * num_salts) for side in sides
        )
        return map_blocks(incoming, filters, screen_bucket, "doc_id bigint, key bigint")

    def confirm(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``known_id`` for candidates whose bytes match a stored text."""
        candidates = materialize_for_join(candidates)
        incoming = texts.join(candidates, "doc_id").select(
            "doc_id", "key", _build_dedup_key().alias("ours")
        )
        stored = self.entries.join(candidates, "key", "left_semi")
        pairs = incoming.join(stored.withColumnRenamed("doc_id", "known_id"), "key")
        # Comparing in the join condition would make Spark sort both sides by the full text.
        matched_id = F.min(when(col("ours") == col("content"), col("known_id")))
        return pairs.groupBy("doc_id").agg(matched_id.alias("known_id")).dropna()


def ingest_batch(
    batch: DataFrame, snapshots: Sequence[Snapshot] = (), path: str | None = None
) -> DataFrame:
    """Map each document in a batch to the ``first_id`` under which its text was first ingested.

    ``first_id`` is the id in the earliest snapshot containing the text, or else the smallest id
    among its duplicates in the batch. ``text_sha256`` is the digest excluding whitespace, and
    ``n_chars`` is the length including it. If ``path`` is given, the new texts are written there
    as a snapshot; it must not already contain data.
    """
    return _ingest_texts(select_document_texts(batch), snapshots, path)


def group_exact_duplicates(docs: DataFrame, num_batches: int = BATCHES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Each duplicate group keeps its longest text, with ties broken by the smallest id. Null, empty
    and blank texts form one group. Every row is counted, even if its id is duplicated or null.
    Null ids sort last, and ``kept`` is ``doc_id = keep_id``, so it is null if either id is. The
    corpus is ingested in ``num_batches`` id ranges; the batch count does not affect the result.
    """
    is_canonical = col("given_id") == col("keeper.given_id")
    return _with_canonical_ids(with_surrogate_ids(docs), num_batches).select(
        col("given_id").alias("doc_id"),
        col("keeper.given_id").alias("keep_id"),
        "group_size",
        is_canonical.alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the canonical row of each :func:`group_exact_duplicates` group, with all columns."""
    rows = with_surrogate_ids(docs)
    duplicates = _with_canonical_ids(rows, BATCHES).filter("doc_id != keeper.doc_id")
    return deduplicate_by_id(exclude_doc_ids(rows, duplicates)).select("row.*")


def _with_canonical_ids(rows: DataFrame, num_batches: int) -> DataFrame:
    """Return ``group_size`` and canonical ids (``keeper``) per :func:`with_surrogate_ids` row."""
    spark = rows.sparkSession
    texts = select_document_texts(rows)
    *earlier_ranges, last_range = _build_id_range_filters(texts, num_batches)
    snapshots, batch_results = [], []
    for in_range in earlier_ranges:
        path = scratch_path(spark, "snapshot")
        batch_results.append(_ingest_texts(texts.filter(in_range), snapshots, path))
        snapshots.append(Snapshot.load(spark, path))
    members = union_by_name(
        *batch_results, _ingest_texts(texts.filter(last_range), snapshots, None)
    )
    members = materialize(
        skew_safe_join(rows.select("doc_id", "given_id"), members, "doc_id")
    )
    groups = members.groupBy("first_id").agg(
        F.min(struct(-col("n_chars"), "doc_id", "given_id")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    return skew_safe_join(members, groups, "first_id")


def _build_dedup_key() -> Column:
    whitespace_chars = map(lit, string.whitespace)
    return reduce(replace, whitespace_chars, col("text")).cast("binary")


def _ingest_texts(
    texts: DataFrame, snapshots: Sequence[Snapshot], path: str | None
) -> DataFrame:
    digest = sha2(_build_dedup_key(), 256).alias("text_sha256")
    digests = materialize(
        texts.select("doc_id", digest, length("text").alias("n_chars"))
    )
    distinct_digests, metrics = materialize_with_metrics(
        digests.groupBy("text_sha256")
        .agg(F.min("doc_id").alias("doc_id"), F.min("n_chars").alias("n_chars"))
        .withColumn("key", xxhash64("text_sha256")),
        keys=F.count("*"),
        chars=F.sum(col("n_chars") + _ENTRY_CHARS),
    )
    resolved = distinct_digests.withColumn("first_id", lit(None).cast("bigint"))
    for snapshot in snapshots:
        matches = materialize_for_join(
            snapshot.confirm(snapshot.screen(distinct_digests, metrics["keys"]), texts)
        )
        resolved = resolved.join(matches, "doc_id", "left")
        resolved = resolved.withColumn("first_id", coalesce("first_id", "known_id"))
        resolved = resolved.drop("known_id")
    if path:
        new_keys = materialize_for_join(
            resolved.filter(col("first_id").isNull()).select("doc_id", "key")
        )
        _write_snapshot(texts.join(new_keys, "doc_id"), metrics["chars"] or 0, path)
    first_ids = resolved.select(
        "text_sha256", coalesce("first_id", "doc_id").alias("first_id")
    )
    return skew_safe_join(digests, first_ids, "text_sha256").select(
        *digests.columns, "first_id"
    )


def _write_snapshot(texts: DataFrame, chars: int, path: str) -> None:
    spark = texts.sparkSession
    num_buckets = block_count(spark, chars, BUCKET_CHARS)
    block = hash_salt(num_buckets, "key").alias("block")
    entries = repartition_by_block(
        texts.select(block, "key", "doc_id", _build_dedup_key().alias("content")),
        num_buckets,
    )
    entries = entries.withColumnRenamed("block", "bucket").sortWithinPartitions(
        "bucket", "key"
    )
    entries.write.parquet(f"{path}/entries")
    keys = (
        spark.read.schema(_ENTRIES)
        .parquet(f"{path}/entries")
        .select("bucket", "key", block)
    )
    filters = (
        repartition_by_block(keys, num_buckets)
        .groupBy("block")
        .applyInArrow(build_bucket, _FILTERS)
    )
    filters.write.parquet(f"{path}/filters")
    write_note(spark, f"{path}/manifest.json", {"buckets": num_buckets})


def _build_id_range_filters(texts: DataFrame, count: int) -> list[Column]:
    """Build predicates that split the documents into id ranges of roughly equal row count."""
    quantiles = [i / count for i in range(1, count)]
    bounds = (
        texts.agg(percentile_approx("doc_id", quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    predicates, above_previous = [], lit(True)
    for bound in bounds or ():
        predicates.append(above_previous & (col("doc_id") <= bound))
        above_previous = col("doc_id") > bound
    return [*predicates, above_previous]
