"""Queries for book discovery without a model: leaderboards, search and co-likes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import co_likes, editions, popularity, search
from shelfwise.operators.cleaning import clean_ratings, to_model_input
from shelfwise.operators.content import similar_by_content
from shelfwise.operators.readers import find_similar_readers
from shelfwise.operators.spelling import suggest_spellings
from shelfwise.sources.files import write_lookup_table
from shelfwise.sources.scratch import materialize, scratch_path
from shelfwise.sources.tables import Tables


def book_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rater count and mean rating for each book."""
    return popularity.item_stats(_load_ratings(spark, data_dir))


def popular_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most rated books and the ten highest rated with at least 20 raters."""
    return popularity.leaderboards(book_stats(spark, data_dir))


def title_edition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rater count and mean rating across editions with the same title."""
    return popularity.title_stats(_load_ratings(spark, data_dir))


def match_book_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each catalog ISBN to the work it is an edition of."""
    return editions.match_editions(Tables(spark, data_dir)["raw_books"])


def work_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rater count and mean rating per work from the raw files, across its matched ISBNs."""
    ratings = clean_ratings(Tables(spark, data_dir)["raw_ratings"])
    return editions.work_stats(
        materialize(match_book_editions(spark, data_dir)), ratings
    )


def search_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's top matches, plus the best match, its fans and other books they liked."""
    searches, stats = _load_searches_and_stats(spark, data_dir)
    return search.search(searches, _load_ratings(spark, data_dir), stats)


def search_titles_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matches per query, treating regex metacharacters as literal text."""
    return search.literal_matches(*_load_searches_and_stats(spark, data_dir))


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the request count and outcome of each search query, to find gaps in the catalog."""
    return search.search_outcomes(*_load_searches_and_stats(spark, data_dir))


def correct_failed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a spelling correction and its best matching book for each search with no results."""
    searches, stats = _load_searches_and_stats(spark, data_dir)
    failed = search.search_outcomes(searches, stats).filter("outcome = 'no_match'")
    return suggest_spellings(
        materialize(failed.select("query_text", "requests")), stats
    )


def similar_books_by_content(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an ISBN lookup table of each catalog book's most similar books by title and author."""
    path = output or scratch_path(spark, "similar")
    similar = materialize(similar_by_content(Tables(spark, data_dir)["raw_books"]))
    return write_lookup_table(similar, path, "target_isbn", "pos")


def top_fans_all_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest fan ratings for each book."""
    return co_likes.top_fans_per_book(_load_likes(spark, data_dir))


def similar_books_all(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a lookup table, keyed by book, of the other books that its fans liked."""
    path = output or scratch_path(spark, "similar")
    similar = co_likes.similar_items(_load_likes(spark, data_dir))
    return write_lookup_table(similar, path, "target_id", "pos")


def approx_similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each book's co-liked books, keeping the cost bounded for highly active users."""
    return co_likes.approx_similar_items(_load_likes(spark, data_dir))


def co_like_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unrated books per user, ranked by co-likes with books they liked."""
    return co_likes.recommend_by_co_likes(_load_ratings(spark, data_dir))


def co_like_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster books (e.g. into series) by connected components of the mutual co-like graph."""
    return co_likes.co_like_clusters(_load_likes(spark, data_dir))


def approx_similar_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who rated largely the same books, such as duplicate accounts."""
    return find_similar_readers(to_model_input(_load_ratings(spark, data_dir)))


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["book_ratings"]


def _load_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_likes.likes_of(_load_ratings(spark, data_dir))


def _load_searches_and_stats(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    searches = search.parse_searches(Tables(spark, data_dir)["search_requests"])
    return searches, materialize(book_stats(spark, data_dir))
