"""Queries that run a streaming job over all available input and return its persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.popularity import item_stats
from shelfwise.sources.csv_files import land_raw_ratings, stream_raw_ratings
from shelfwise.sources.scratch import materialize, scratch_path
from shelfwise.sources.tables import Tables
from shelfwise.streaming import audit, deliveries, live_lists, ratings, requests


def stream_ingest_raw_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest rating files from a landing directory and return the clean rows."""
    path = output or scratch_path(spark, "stream")
    landing = land_raw_ratings(
        Tables(spark, data_dir).stream("raw_ratings"), f"{path}/landing"
    )
    return deliveries.ingest(
        stream_raw_ratings(spark, landing, multiline=True), path
    ).catch_up()


def stream_prepare_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return ratings with titles, buffering rows until they meet the activity thresholds."""
    path = output or scratch_path(spark, "stream")
    tables = Tables(spark, data_dir)
    return deliveries.prepare(
        tables.stream("raw_ratings"), tables["raw_books"], path
    ).catch_up()


def stream_delivery_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit each rating delivery for rejected rows, new users and ISBNs, resends and drift."""
    path = output or scratch_path(spark, "stream")
    raw_ratings = Tables(spark, data_dir).stream("raw_ratings")
    landing = land_raw_ratings(raw_ratings, f"{path}/landing", by_date=True)
    return audit.audit_deliveries(spark, landing, path, multiline=True).catch_up()


def stream_live_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit users with rating events on their current ratings; return the top 10 unrated books."""
    path = output or scratch_path(spark, "stream")
    tables = Tables(spark, data_dir)
    static = tables["book_ratings"], tables["book_factors"]
    return live_lists.live_recommendations(
        tables.stream("rating_events"), *static, path
    ).catch_up()


def stream_book_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each book's rater count and mean rating from the rating event stream."""
    path = output or scratch_path(spark, "stream")
    tables = Tables(spark, data_dir)
    job = ratings.book_stats(
        tables.stream("rating_events"), tables["book_ratings"], path
    )
    return job.catch_up().select("book_id", "title", "rated_by_users", "avg_rating")


def stream_daily_popular_books(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the 10 most-rated books per day."""
    path = output or scratch_path(spark, "stream")
    tables = Tables(spark, data_dir)
    return ratings.daily_popular_books(tables.stream("rating_events"), path).catch_up()


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest rating per user and book, handling late events, duplicates and updates."""
    path = output or scratch_path(spark, "stream")
    tables = Tables(spark, data_dir)
    return ratings.latest_ratings(tables.stream("rating_events"), path).catch_up()


def stream_model_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the saved model's daily error and coverage to show when it needs retraining."""
    path = output or scratch_path(spark, "stream")
    tables = Tables(spark, data_dir)
    job = ratings.model_error(tables.stream("rating_events"), tables.model(), path)
    return job.catch_up().select(
        "rated_on", "usable_events", "scored_events", "rmse", "mae"
    )


def stream_user_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one response per recommendation request, including rejected requests."""
    path = output or scratch_path(spark, "stream")
    tables = Tables(spark, data_dir)
    job = requests.answer_user_requests(
        tables.stream("user_requests"), tables["exported_recs"], path
    )
    return job.catch_up()


def stream_search_targets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the outcome and best-matching book for each title search request."""
    path = output or scratch_path(spark, "stream")
    tables = Tables(spark, data_dir)
    stats = materialize(item_stats(tables["book_ratings"]))
    return requests.answer_searches(
        tables.stream("search_requests"), stats, path
    ).catch_up()


def stream_recommendation_uptake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return recommended books that users rated within a week of their request."""
    path = output or scratch_path(spark, "stream")
    tables = Tables(spark, data_dir)
    streams = tables.stream("user_requests"), tables.stream("rating_events")
    return requests.recommendation_uptake(
        *streams, tables["exported_recs"], path
    ).catch_up()
