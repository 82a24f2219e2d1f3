"""Queries that run operators with default settings on a directory's ``documents`` and ``labels``.

Each query is a function of ``(spark, data_dir)``. Where an operator returns token ids or spans, its
query returns digests of them, which are cheap to store and to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from shelfwise.llm import byte_pairs
from shelfwise.llm.documents import is_held_out, read_table, select_training_labels
from shelfwise.llm.exact_dedup import group_exact_duplicates
from shelfwise.llm.licenses import scan_licenses
from shelfwise.llm.near_dedup import cluster_near_duplicates
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.personal_data.kinds import BASE_ENTITY_TYPES
from shelfwise.llm.personal_data.spans import find_personal_data
from shelfwise.llm.quality import QUALITY_THRESHOLD, fit_quality
from shelfwise.llm.substring_dedup import remove_duplicate_passages
from shelfwise.llm.tokenizer_files import resolve_tokenizer_path
from shelfwise.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, fit_toxicity

PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
BYTE_PAIR_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# DuckDB SQL equivalent of exact_duplicate_groups.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM bare
"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate text in an earlier document."""
    return remove_duplicate_passages(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks = byte_pairs.read_ranks(spark, resolve_tokenizer_path(BYTE_PAIR_RANKS_FILE))
    id_bytes = [rank.to_bytes(4, "little") for rank in range(max(ranks.values()) + 1)]
    ids = col("ids")
    return byte_pairs.encode(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        size(ids).cast("bigint").alias("n_tokens"),
        sha2(byte_pairs.concat_pieces(ids, id_bytes), 256).alias("ids_sha256"),
        sha2(byte_pairs.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's comma-separated licenses and their most restrictive category."""
    licenses = scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses.withColumn("licenses", array_join("licenses", ","))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Held-out labels are excluded from training."""
    scores = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return _with_predictions(scores, TOXICITY_THRESHOLD)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span counts by base entity type, base span digest and all spans."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name).alias(f"n_{kind.name}") for kind in BASE_ENTITY_TYPES),
        sha2(serialize_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(
        docs, select_training_labels(read_table(spark, data_dir, "labels"), "quality")
    )
    return _with_predictions(model.score(docs), QUALITY_THRESHOLD)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact duplicate group, ignoring whitespace."""
    return group_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, at 0.8 similarity on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labels in ``data_dir`` that are not held out."""
    labels = select_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents with the default tokenizer, returning pieces with ``ids`` and their checksum."""
    pieces = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
