"""Queries on the currently served recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs.export import repair_export
from shelfwise.jobs.serve import ServingTables
from shelfwise.operators import co_likes, serving
from shelfwise.operators.popularity import item_stats
from shelfwise.sources.scratch import materialize, scratch_path
from shelfwise.sources.tables import Tables


def build_serving_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the serving table: one row per user-book pair, with the book's rater count."""
    path = output or scratch_path(spark, "serving")
    ratings_csv, recs_csv = Tables(spark, data_dir).as_csv(
        "book_ratings", "exported_recs"
    )
    return ServingTables.build(spark, ratings_csv, recs_csv, path).recommendations


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked recommendations with score bands for each request with a valid user ID."""
    tables = Tables(spark, data_dir)
    requests = tables["user_requests"]
    requested_recs = serving.filter_to_requested_users(
        tables["exported_recs"], requests
    )
    enriched = serving.enrich_recommendations(
        requested_recs, item_stats(tables["book_ratings"])
    )
    return serving.user_recommendations(requests, materialize(enriched))


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid requester's recommendations, falling back to the most-rated books."""
    tables = Tables(spark, data_dir)
    users = serving.requested_users(tables["user_requests"])
    stats = item_stats(tables["book_ratings"])
    return serving.recommend_with_fallback(users, tables["exported_recs"], stats)


def dedupe_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the export by user and book, adding each pair's rank and original row count."""
    path = output or scratch_path(spark, "export")
    [recs_csv] = Tables(spark, data_dir).as_csv("exported_recs")
    return repair_export(spark, recs_csv, path)


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's recommendation counts, overall and by score band, and its rater count."""
    tables = Tables(spark, data_dir)
    return serving.exposure(tables["exported_recs"], tables["book_ratings"])


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each served recommendation by the user's liked book with the most co-likes."""
    tables = Tables(spark, data_dir)
    return co_likes.explain(
        tables["exported_recs"], co_likes.likes_of(tables["book_ratings"])
    )
