"""Read a corpus and select documents from it, avoiding text shuffles where possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    crc32,
    first,
    isnull,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from shelfwise.operators.joins import materialize_for_join
from shelfwise.operators.ranking import number_rows
from shelfwise.session import apply_defaults
from shelfwise.sources.scratch import materialize, materialize_with_metrics

MAX_TRAINING_ROWS = 20_000

# Spark's default batch sizes assume narrow rows. Text batches reach tens of megabytes each, and
# Arrow's buffers are off-heap and cannot spill. These settings never affect results.
TEXT_CONF_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, applying ``TEXT_CONF_DEFAULTS`` for unset keys."""
    for key, value in TEXT_CONF_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return apply_defaults(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def sanitize_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_row_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text`` for every row."""
    return docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, dropping null ids and deduplicating by id."""
    return deduplicate_by_id(select_row_texts(docs).filter(col("doc_id").isNotNull()))


def with_surrogate_ids(docs: DataFrame) -> DataFrame:
    """Return each ``row`` as a struct with its ``text``, ``given_id`` and a non-null ``doc_id``.

    Rows share a surrogate ``doc_id`` only if both their original id and their text match.
    Surrogate ids preserve the order of the original ids, with nulls last.
    """
    original_id = col("doc_id").cast("bigint").alias("given_id")
    rows = docs.select(
        original_id, sanitize_text().alias("text"), struct("*").alias("row")
    )
    if (
        rows.groupBy("given_id")
        .count()
        .filter("count > 1 OR given_id IS NULL")
        .isEmpty()
    ):
        return rows.withColumn("doc_id", col("given_id"))
    digest = unhex(sha2("text", 256)).alias("digest")
    rows = rows.withColumn(
        "key", struct(isnull("given_id").alias("last"), "given_id", digest)
    )
    surrogate_ids = number_rows(
        materialize(rows.select("key").distinct()), ["key"], "doc_id"
    )
    return rows.join(materialize_for_join(surrogate_ids), "key").drop("key")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping a row whose text sorts last. Null ids pass through."""
    counts = docs.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = materialize_for_join(
        counts.filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    join_condition = docs["doc_id"] == duplicate_ids["doc_id"]
    duplicates = docs.join(duplicate_ids, join_condition, "left_semi")
    deduplicated = duplicates.groupBy("doc_id").agg(
        max_by(struct("*"), sanitize_text()).alias("row")
    )
    return docs.join(duplicate_ids, join_condition, "left_anti").union(
        deduplicated.select("row.*")
    )


def filter_by_doc_ids(docs: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``included_ids``."""
    ids = materialize_for_join(included_ids.select("doc_id").distinct())
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_semi")


def exclude_doc_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in ``excluded_ids``."""
    ids = materialize_for_join(excluded_ids.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% of ids whose labels are held out for testing."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def select_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select ``doc_id`` and ``label_col`` as ``label``, excluding held-out ids."""
    return labels.filter(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, num_folds: int
) -> tuple[DataFrame, int, int]:
    """Return a materialized sample of distinct labelled texts, its size and its positive count.

    Samples the ``max_rows`` labelled documents with the lowest id hashes. Labels other than 0 and
    1 are ignored, and 1 takes precedence when an id or text has conflicting labels. Each text is
    hashed to a ``key``, which determines its ``fold``.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = materialize_for_join(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    distinct_texts = (
        select_row_texts(docs)
        .join(sampled_labels, "doc_id")
        .groupBy(xxhash64("text").alias("key"))
        .agg(first("text").alias("text"), F.max("label").alias("label"))
        .withColumn("fold", pmod("key", lit(num_folds)).cast("int"))
    )
    sample, counts = materialize_with_metrics(
        distinct_texts, size=count("*"), positive=count_if(col("label") == 1)
    )
    return sample, counts["size"], counts["positive"]
