"""Prepare training data from raw ratings and catalog rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfwise.operators.activity import MIN_RATINGS, filter_active_users
from shelfwise.operators.cleaning import catalog_titles, clean_ratings
from shelfwise.operators.ranking import number_rows
from shelfwise.sources.scratch import materialize, materialize_with_metrics


class NoRatingsLeftError(ValueError):
    """Raised when the activity filters remove every rating."""


def active_ratings(raw: DataFrame, min_user: int = MIN_RATINGS) -> DataFrame:
    """Return active users' clean ratings. Parsed rows are materialized to avoid reparsing."""
    clean = materialize(
        clean_ratings(raw).select("src_order", "user_id", "isbn", "rating")
    )
    return filter_active_users(clean, min_user)


def encode_item_ids(active: DataFrame, min_item: int = MIN_RATINGS) -> DataFrame:
    """Assign 1-based ids to ISBNs with at least ``min_item`` rows, in order of first appearance."""
    isbns = active.groupBy("isbn").agg(
        F.min("src_order").alias("first_src_order"), count("*").alias("ratings")
    )
    popular = isbns.filter(col("ratings") >= min_item)
    with_ids = number_rows(popular, ["first_src_order", "isbn"], "book_id")
    return with_ids.select("isbn", "book_id", "first_src_order", "ratings")


def prepare_ratings(
    books: DataFrame,
    raw: DataFrame,
    min_user: int = MIN_RATINGS,
    min_item: int = MIN_RATINGS,
) -> DataFrame:
    """Clean the ratings, filter users and then books by activity, and add book ids and titles.

    Ids are assigned before untitled books are dropped, so they may have gaps.

    Raises:
        NoRatingsLeftError: If no rating passes both activity filters.
    """
    active = materialize(active_ratings(raw, min_user))
    book_ids = encode_item_ids(active, min_item).select("isbn", "book_id")
    popular, metrics = materialize_with_metrics(
        book_ids.join(catalog_titles(books), "isbn", "left"), books=count("*")
    )
    if not metrics["books"]:
        raise NoRatingsLeftError(
            f"No book has {min_item} ratings from users with {min_user} ratings; "
            "lower the thresholds"
        )
    # A single join filters the books and looks up their ids and titles.
    return active.join(popular.dropna(), "isbn").select(
        "user_id", "book_id", "rating", "title"
    )
