"""Queries that ingest and audit the raw files and prepare ratings for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs import book_ids, ingest, merge_events
from shelfwise.jobs.prepare import prepare
from shelfwise.operators import activity, audits, sketches
from shelfwise.operators.cleaning import clean_ratings
from shelfwise.operators.preparation import active_ratings, encode_item_ids
from shelfwise.sources.files import write_table
from shelfwise.sources.scratch import scratch_path
from shelfwise.sources.tables import Tables


def prepare_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean ratings, filter by activity, add book ids and titles, and write the result."""
    path = output or scratch_path(spark, "prepared")
    catalog_csv, ratings_csv = Tables(spark, data_dir).as_csv(
        "raw_books", "raw_ratings"
    )
    return prepare(spark, catalog_csv, ratings_csv, path, multiline=True).ratings


def ingest_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the catalog to one title per ISBN, flagging duplicates and title conflicts."""
    path = output or scratch_path(spark, "catalog")
    [catalog_csv] = Tables(spark, data_dir).as_csv("raw_books")
    return ingest.ingest_catalog(spark, catalog_csv, path)


def ingest_raw_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse every raw rating into a typed row, with a status that determines where it is written."""
    path = output or scratch_path(spark, "lines")
    [ratings_csv] = Tables(spark, data_dir).as_csv("raw_ratings")
    return ingest.ingest_raw_ratings(spark, ratings_csv, path, multiline=True)


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count explicit ratings per user, per ISBN and overall, before any activity filter."""
    return activity.with_grand_total(
        activity.activity_counts(_load_clean_ratings(spark, data_dir))
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of rating counts per user and per ISBN, to measure skew."""
    return sketches.activity_quantiles(
        activity.activity_counts(_load_clean_ratings(spark, data_dir))
    )


def approx_isbn_raters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct raters per ISBN from persisted sketches of each ingestion batch."""
    path = output or scratch_path(spark, "summaries")
    rater_sketches = sketches.build_rater_sketches(_load_clean_ratings(spark, data_dir))
    return sketches.estimate_raters(write_table(rater_sketches, path))


def activity_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core: the largest subset where every user and ISBN has at least 20 ratings."""
    columns = ["src_order", "user_id", "isbn", "rating"]
    return activity.activity_core(
        _load_clean_ratings(spark, data_dir).select(*columns)
    ).select(*columns)


def activity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data different activity thresholds retain, to tune them before training."""
    return audits.threshold_sweep(_load_clean_ratings(spark, data_dir))


def preparation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, users and ISBNs remaining after each preparation stage."""
    tables = Tables(spark, data_dir)
    return audits.preparation_funnel(tables["raw_books"], tables["raw_ratings"])


def untitled_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated ISBNs with no catalog title and count the prepared ratings dropped for each."""
    return audits.untitled_isbns(
        Tables(spark, data_dir)["raw_books"], _load_clean_ratings(spark, data_dir)
    )


def misspelt_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated ISBNs that differ from a catalog ISBN only by hyphens, spaces, a prefix or case."""
    return audits.misspelt_isbns(
        Tables(spark, data_dir)["raw_books"], _load_clean_ratings(spark, data_dir)
    )


def encode_book_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the mapping from ISBN to the book id assigned during preparation."""
    path = output or scratch_path(spark, "dictionary")
    id_mapping = encode_item_ids(active_ratings(Tables(spark, data_dir)["raw_ratings"]))
    return write_table(id_mapping, path)


def extend_book_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extend the ISBN-to-id mapping with each ingestion batch, keeping existing ids stable."""
    path = output or scratch_path(spark, "dictionary")
    raw_ratings = Tables(spark, data_dir)["raw_ratings"]
    return book_ids.extend_book_ids(raw_ratings, path)


def validate_prepared_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count nulls, out-of-range ratings, ids that overflow int32, duplicates and title conflicts."""
    path = output or scratch_path(spark, "model-input")
    [ratings_csv] = Tables(spark, data_dir).as_csv("book_ratings")
    return ingest.validate_prepared_ratings(spark, ratings_csv, path)


def merge_rating_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert rating events into the ratings table, keeping the latest rating per user and book."""
    path = output or scratch_path(spark, "ratings")
    tables = Tables(spark, data_dir)
    return merge_events.merge_rating_events(
        tables["rating_events"], path, tables["book_ratings"]
    )


def _load_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ratings(Tables(spark, data_dir)["raw_ratings"])
