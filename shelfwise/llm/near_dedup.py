"""Near-duplicate detection using the weighted Jaccard similarity of word shingles.

BagMinHash signatures are split into locality-sensitive hashing (LSH) bands, and documents that
match in a band share a bucket. The clusters are identical to those from verifying every pair in
every bucket, but the full set of candidate pairs is never enumerated:

1. Documents with identical shingle multisets are collapsed to one representative.
2. Each document is verified against the leaders of a few of its buckets. This connects a large
   group of near duplicates in linear time.
3. Shared boilerplate puts many documents in the same hot buckets. A shingle count, also in linear
   time, prunes those with too much unique text to be a near duplicate of any other.
4. Buckets that still span several components are compared in tiles (block pairs) of bounded size,
   which skip already connected pairs and emit only edges that merge components.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log2,
    struct,
    when,
)

from shelfwise.llm.documents import (
    select_document_texts,
    with_surrogate_ids,
    deduplicate_by_id,
    filter_by_doc_ids,
    exclude_doc_ids,
)
from shelfwise.llm.kernels.bag_min_hash import (
    count_holders,
    find_tile_edges,
    sketch,
    verify_pairs,
)
from shelfwise.operators.graph import connected_components
from shelfwise.operators.joins import materialize_for_join, skew_safe_join
from shelfwise.operators.ranking import number_rows, top_per_group
from shelfwise.sources.scratch import materialize

_SKETCHES = "doc_id bigint, size bigint, digest_1 bigint, digest_2 bigint, buckets array<bigint>"
_LINKS = "node bigint, other bigint"
_HOLDERS = "shingle bigint, doc_id bigint, holders bigint"
# Each document counts as at least this many shingles when sizing blocks.
_SMALLEST_SEAT = 512


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s**band_size)**bands``,
    which is three in a million at the default threshold. ``leaders``, ``crowd`` and
    ``block_shingles`` only control how the work is partitioned and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    leaders: int = 3
    crowd: int = 256
    block_shingles: int = 1 << 20


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return each document's cluster as ``class_id`` and ``class_size``, with a ``kept`` flag.

    A cluster is a connected component of the similarity graph. Its minimum id is both the cluster
    id and the document to keep. Words are split on ASCII whitespace and lowercased. A text shorter
    than a shingle matches only texts with the same words, so null and blank texts form one
    cluster. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    assignments = materialize(_assign_clusters(select_document_texts(docs), settings))
    cluster_sizes = assignments.groupBy("class_id").agg(count("*").alias("class_size"))
    is_representative = col("doc_id") == col("class_id")
    return skew_safe_join(assignments, cluster_sizes, "class_id").select(
        "doc_id", "class_id", "class_size", is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep one row per cluster, with all columns. Rows with null or duplicate ids are clustered too."""
    rows = with_surrogate_ids(docs)
    duplicates = _assign_clusters(select_document_texts(rows), settings).filter(
        "doc_id != class_id"
    )
    return deduplicate_by_id(exclude_doc_ids(rows, duplicates)).select("row.*")


def _assign_clusters(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    sketch_fn = partial(
        sketch,
        shingle_words=settings.shingle_words,
        bands=settings.bands,
        band_size=settings.band_size,
    )
    sketches = materialize(texts.mapInArrow(sketch_fn, _SKETCHES))
    digest_cols = ["digest_1", "digest_2"]
    unique_sketches = materialize(
        sketches.groupBy(*digest_cols).agg(
            F.min("doc_id").alias("doc_id"),
            *(first(name).alias(name) for name in ("size", "buckets")),
        )
    )
    memberships = _get_shared_bucket_memberships(unique_sketches)
    candidate_texts = materialize(filter_by_doc_ids(texts, memberships))
    components = connected_components(
        _find_leader_edges(memberships, candidate_texts, settings)
    )
    unresolved = _get_unresolved_memberships(memberships, components)
    if not unresolved.isEmpty():
        edges = _tile_links(
            _prune_isolated_documents(unresolved, candidate_texts, settings),
            candidate_texts,
            settings,
        )
        components = connected_components(
            edges.union(components.select("node", "component"))
        )
    digest_components = _with_component(
        unique_sketches.select(*digest_cols, "doc_id"), components
    ).drop("doc_id")
    return skew_safe_join(sketches, digest_components, digest_cols).select(
        "doc_id", col("component").alias("class_id")
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    doc_components = materialize_for_join(
        components.withColumnRenamed("node", "doc_id")
    )
    joined = rows.join(doc_components, "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _get_shared_bucket_memberships(sketches: DataFrame) -> DataFrame:
    """Return one row per document and shared bucket, with the bucket's minimum id as ``leader``."""
    memberships = sketches.select("doc_id", "size", explode("buckets").alias("bucket"))
    buckets = memberships.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("n")
    )
    return materialize(
        memberships.join(
            materialize_for_join(buckets.filter("n > 1").drop("n")), "bucket"
        )
    )


def _find_leader_edges(
    seats: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return verified edges from each document to the leaders it shares the most buckets with."""
    shared_counts = seats.filter("doc_id != leader").groupBy("doc_id", "leader").count()
    pairs = top_per_group(
        shared_counts, ["doc_id"], [desc("count"), "leader"], settings.leaders
    )
    pairs = skew_safe_join(
        pairs.join(texts, "doc_id"), texts.toDF("leader", "other_text"), "leader"
    )
    verify_fn = partial(
        verify_pairs, shingle_words=settings.shingle_words, threshold=settings.threshold
    )
    return pairs.withColumnsRenamed({"doc_id": "node", "leader": "other"}).mapInArrow(
        verify_fn, _LINKS
    )


def _get_unresolved_memberships(seats: DataFrame, components: DataFrame) -> DataFrame:
    """Return the memberships of buckets that span multiple components.

    ``outsider`` flags documents outside the bucket's largest component.
    """
    seats = _with_component(seats, components)
    largest_component = F.max(struct("count", "component"))["component"]
    buckets = (
        seats.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest_component.alias("largest"), count("*").alias("components"))
    )
    unresolved_buckets = materialize_for_join(buckets.filter("components > 1"))
    is_outside_largest = col("component") != col("largest")
    return materialize(
        seats.join(unresolved_buckets, "bucket").withColumn(
            "outsider", is_outside_largest
        )
    )


def _prune_isolated_documents(
    seats: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Drop hot-bucket memberships of documents that provably have no near duplicate there.

    A shingle unique to one document across all hot buckets lowers the upper bound on that
    document's similarity to every other document in those buckets.
    """
    is_hot_bucket = col("components") > settings.crowd
    if seats.filter(is_hot_bucket).isEmpty():
        return seats
    unique_shingle_counts = (
        filter_by_doc_ids(texts, seats.filter(is_hot_bucket))
        .mapInArrow(
            partial(count_holders, shingle_words=settings.shingle_words), _HOLDERS
        )
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )
    max_similarity = (col("size") - coalesce("own", lit(0))) / col("size")
    with_counts = seats.join(
        materialize_for_join(unique_shingle_counts), "doc_id", "left"
    )
    return with_counts.filter(
        ~is_hot_bucket | (max_similarity >= settings.threshold)
    ).drop("own")


def _assign_blocks(seats: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each document a size-bounded ``block``, tending to co-locate members of a bucket."""
    relative_size = greatest(F.max("size") / _SMALLEST_SEAT, lit(1))
    documents = seats.groupBy("doc_id", "component").agg(
        ceil(log2(relative_size) / 2).alias("size_class"),
        F.min("leader").alias("leader"),
    )
    sort_cols = ["size_class", "leader", "component", "doc_id"]
    docs_per_block = ceil(block_shingles / (_SMALLEST_SEAT * F.pow(4.0, "size_class")))
    block_id = floor(col("place") / docs_per_block) * 32 + col("size_class")
    numbered = number_rows(materialize(documents), sort_cols, "place")
    return numbered.select("doc_id", block_id.alias("block"))


def _tile_links(
    seats: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return verified edges between the components of unresolved buckets.

    A document flagged ``outsider`` is paired with every block containing a member of its bucket.
    Other documents are paired only with blocks containing an ``outsider``, so a large component is
    never tiled against itself.
    """
    with_blocks = seats.join(
        materialize_for_join(_assign_blocks(seats, settings.block_shingles)), "doc_id"
    )
    outsider_flags = when(col("has_outsider"), lit([True, False])).otherwise(
        lit([True])
    )
    target_blocks = (
        with_blocks.groupBy("bucket", col("block").alias("host"))
        .agg(F.max("outsider").alias("has_outsider"))
        .select("bucket", "host", explode(outsider_flags).alias("outsider"))
    )
    tile_key = [
        least("block", "host").alias("low"),
        greatest("block", "host").alias("high"),
    ]
    tile_assignments = (
        with_blocks.join(materialize_for_join(target_blocks), ["bucket", "outsider"])
        .groupBy(*tile_key, "doc_id", "block", "component")
        .agg(collect_list("bucket").alias("buckets"))
    )
    shingle_words = settings.shingle_words
    threshold = settings.threshold
    tiles = tile_assignments.join(texts, "doc_id").groupBy("low", "high")
    return tiles.applyInArrow(
        lambda rows: find_tile_edges(rows, shingle_words, threshold), _LINKS
    )
