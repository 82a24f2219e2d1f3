"""Scoring queries that use the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs import export
from shelfwise.model import scoring
from shelfwise.operators import serving
from shelfwise.operators.cleaning import to_model_input
from shelfwise.operators.editions import resolve_main_editions
from shelfwise.operators.popularity import item_stats
from shelfwise.sources.files import write_table
from shelfwise.sources.scratch import materialize, scratch_path
from shelfwise.sources.tables import Tables


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout ratings with predictions for the users and books in the model."""
    tables = Tables(spark, data_dir)
    return scoring.predict_ratings(
        tables.model(), to_model_input(tables["holdout_ratings"])
    )


def export_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each user's top 10 books with titles to CSV and read the result back."""
    path = output or scratch_path(spark, "export")
    tables = Tables(spark, data_dir)
    exported = export.export_recommendations(
        tables.model(), tables["book_ratings"], path
    )
    return exported.select("user_id", "pos", "book_id", "score", "title")


def recommend_for_requested_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the top 10 books for requested users only and write one nested row per user."""
    path = output or scratch_path(spark, "lists")
    tables = Tables(spark, data_dir)
    recs = scoring.recommend_top_k(
        tables.model(), serving.requested_users(tables["user_requests"])
    )
    nested = write_table(scoring.nest_recommendations(recs), path)
    return scoring.flatten_recommendations(nested)


def recommend_unseen_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 books, excluding those they have already rated."""
    tables = Tables(spark, data_dir)
    recs = scoring.recommend_top_k(tables.model(), seen=tables["book_ratings"])
    return serving.attach_titles(recs, tables["book_ratings"])


def recommend_unread_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 distinct works, excluding those they rated in any edition."""
    tables = Tables(spark, data_dir)
    model = tables.model()
    ratings = tables["book_ratings"]
    stats = materialize(item_stats(ratings))
    editions = materialize(resolve_main_editions(model.books, stats))
    recs = scoring.recommend_new_works(model, editions, ratings)
    return serving.attach_titles(recs, stats)


def approx_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top 10, scoring only candidate books recommended to some user."""
    return scoring.recommend_approximately(Tables(spark, data_dir).model())


def book_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top 10 users by predicted score, excluding those who rated it."""
    tables = Tables(spark, data_dir)
    return scoring.recommend_users_for_books(tables.model(), tables["book_ratings"])


def similar_books_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's 10 nearest neighbors in factor space, even for books with no likes."""
    return scoring.find_nearest_books(Tables(spark, data_dir)["book_factors"])


def refresh_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the served recommendations, recomputed for users with new ratings."""
    path = output or scratch_path(spark, "lists")
    tables = Tables(spark, data_dir)
    return export.refresh_recommendations(
        tables.model(), tables["rating_events"], path, tables["exported_recs"]
    )


def recommendation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-user churn between the served export and the saved model's recommendations."""
    tables = Tables(spark, data_dir)
    return serving.churn(
        tables["exported_recs"], scoring.recommend_top_k(tables.model())
    )
