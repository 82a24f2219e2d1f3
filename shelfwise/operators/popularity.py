"""Book popularity statistics: rater counts, mean ratings and leaderboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, desc, lit

from shelfwise.functions.ratings import finite_or_null, format_score
from shelfwise.functions.text import is_blank, title_key
from shelfwise.operators.ranking import DEFAULT_TOP_N, top_overall

MIN_RATERS = 20

# Composite key for a book as readers see it. An id with two title variants counts as two books.
BOOK_KEY = ["book_id", "title"]


def titled(ratings: DataFrame) -> DataFrame:
    """Return the rows that have both a book id and a title."""
    return ratings.filter(col("book_id").isNotNull() & col("title").isNotNull())


def rating_aggregates() -> tuple[Column, Column]:
    """Return the aggregates ``rated_by_users`` (distinct users) and ``avg_rating`` (all rows)."""
    return (
        count_distinct("user_id").alias("rated_by_users"),
        avg(finite_or_null(col("rating"))).alias("avg_rating"),
    )


def item_stats(ratings: DataFrame) -> DataFrame:
    """Compute ``rated_by_users`` and ``avg_rating`` for each book."""
    return titled(ratings).groupBy(*BOOK_KEY).agg(*rating_aggregates())


def book_titles(ratings: DataFrame) -> DataFrame:
    """Return the minimum ``title`` per ``book_id``."""
    # min() on strings uses sort-based aggregation, so deduplicate with a hash aggregate first.
    distinct_titles = titled(ratings).select(*BOOK_KEY).distinct()
    return distinct_titles.groupBy("book_id").agg(F.min("title").alias("title"))


def count_raters_per_book(ratings: DataFrame) -> DataFrame:
    """Count distinct raters per ``book_id``, regardless of title, as ``rated_by_users``."""
    with_book_id = ratings.filter(col("book_id").isNotNull())
    return with_book_id.groupBy("book_id").agg(
        count_distinct("user_id").alias("rated_by_users")
    )


def most_rated(stats: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` books by rater count, with a 1-based ``pos``."""
    key_cols = [column for column in BOOK_KEY if column in stats.columns]
    return top_overall(stats, [desc("rated_by_users"), *key_cols], n)


def highest_rated(
    stats: DataFrame, min_users: int = MIN_RATERS, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top ``n`` books by mean rating among those with at least ``min_users`` raters."""
    is_eligible = (col("rated_by_users") >= min_users) & col("avg_rating").isNotNull()
    return top_overall(stats.filter(is_eligible), [desc("avg_rating"), *BOOK_KEY], n)


def leaderboards(
    stats: DataFrame, min_users: int = MIN_RATERS, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Union both leaderboards, labelled by ``board``, and add a formatted mean rating."""
    boards = {
        "most_rated": most_rated(stats, n),
        "highest_rated": highest_rated(stats, min_users, n),
    }
    by_count, by_rating = (
        df.withColumn("board", lit(name)) for name, df in boards.items()
    )
    avg_text = format_score(col("avg_rating"), 2).alias("avg_text")
    return by_count.union(by_rating).select(
        "board", "pos", *BOOK_KEY, "rated_by_users", "avg_rating", avg_text
    )


def title_stats(ratings: DataFrame) -> DataFrame:
    """Compute statistics per ``title_key``, merging titles that differ only in case or spacing."""
    valid = titled(ratings).filter(~is_blank(col("title")))
    key = title_key(col("title")).alias("title_key")
    editions = (
        valid.select(*BOOK_KEY)
        .distinct()
        .groupBy(key)
        .agg(
            count_distinct("book_id").alias("editions"),
            F.min("book_id").alias("first_book_id"),
        )
    )
    return editions.join(valid.groupBy(key).agg(*rating_aggregates()), "title_key")
