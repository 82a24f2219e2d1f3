"""Typing and validating raw rating lines, catalog lines, events and prepared ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from shelfwise.functions.parsing import is_present, parse_account, parse_rating
from shelfwise.functions.ratings import is_valid_rating_row
from shelfwise.operators.sets import deduplicate_by_key

CLEAN = "clean"
IMPLICIT = "implicit"
REJECTED_STATUSES = ("ragged", "incomplete", "bad_user", "bad_rating")

TYPED_COLUMNS = ("user_id", "isbn", "rating")
TEXT_COLUMNS = ("user_text", "isbn_text", "rating_text")
# The whole text of a line that has more cells than its file's header.
RAGGED_LINE = "ragged_line"


def coerce_ratings(raw: DataFrame) -> DataFrame:
    """Type every raw line and give it a ``status``, keeping its cells as ``*_text``.

    The status is the first that applies: ``ragged`` (too many cells), ``incomplete`` (a cell is
    missing), ``bad_user``, ``bad_rating``, ``implicit`` (a zero: the book was picked up but not
    rated) and ``clean``.
    """
    if RAGGED_LINE not in raw.columns:
        raw = raw.withColumn(RAGGED_LINE, lit(None).cast("string"))
    lines = raw.withColumnsRenamed(dict(zip(TYPED_COLUMNS, TEXT_COLUMNS)))
    user, isbn, rating = map(col, TEXT_COLUMNS)
    parsed = struct(
        parse_account(user).alias("user_id"),
        when(is_present(isbn), isbn).alias("isbn"),
        parse_rating(rating).alias("rating"),
    )
    has_user, has_isbn, has_rating = (col(name).isNotNull() for name in TYPED_COLUMNS)
    kind = when(col("rating") == 0, IMPLICIT).otherwise(CLEAN)
    status = (
        when(has_user & has_isbn & has_rating, kind)
        .when(col(RAGGED_LINE).isNotNull(), "ragged")
        .when(~(is_present(user) & has_isbn & is_present(rating)), "incomplete")
        .when(~has_user, "bad_user")
        .otherwise("bad_rating")
    )
    # Behind a generator the cells are parsed once, not again in every filter that uses them.
    return lines.select("*", inline(array(parsed))).withColumn("status", status)


def filter_by_status(typed: DataFrame, *statuses: str) -> DataFrame:
    """The typed columns of the lines with one of the statuses."""
    chosen = typed.filter(col("status").isin(*statuses))
    return chosen.drop(*TEXT_COLUMNS, RAGGED_LINE, "status")


def get_rejected_rows(typed: DataFrame) -> DataFrame:
    """The lines that cannot be used, with their original text and their status."""
    return typed.filter(~col("status").isin(CLEAN, IMPLICIT)).drop(*TYPED_COLUMNS)


def clean_ratings(raw: DataFrame) -> DataFrame:
    """The readable explicit ratings. Repeated, negative and off-scale ones stay."""
    return filter_by_status(coerce_ratings(raw), CLEAN)


def get_interactions(raw: DataFrame) -> DataFrame:
    """All readable lines, whether they rate the book or only record that it was picked up."""
    return filter_by_status(coerce_ratings(raw), CLEAN, IMPLICIT)


def clean_catalog(books: DataFrame) -> DataFrame:
    """The catalog lines that have both an ISBN and a title."""
    return books.filter(is_present(col("isbn")) & is_present(col("title")))


def catalog_titles(books: DataFrame) -> DataFrame:
    """One ``title`` per ``isbn``, the least, so that a repeated line multiplies nothing."""
    return clean_catalog(books).groupBy("isbn").agg(F.min("title").alias("title"))


def catalog_summary(books: DataFrame) -> DataFrame:
    """Each ISBN's title, with how often it is listed and under how many titles."""
    spellings = clean_catalog(books).groupBy("isbn", "title").count()
    return spellings.groupBy("isbn").agg(
        F.min("title").alias("title"),
        F.sum("count").alias("catalog_rows"),
        count("*").alias("distinct_titles"),
    )


def to_model_input(ratings: DataFrame) -> DataFrame:
    """``user_id``, ``book_id`` and ``rating`` of the rows with both ids and a finite rating."""
    return ratings.filter(is_valid_rating_row()).select("user_id", "book_id", "rating")


def usable_events(events: DataFrame) -> DataFrame:
    """The events that give a known user's explicit rating of a known book. Copies remain."""
    return events.filter(is_valid_rating_row() & (col("rating") != 0))


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """``event_id`` and some columns of each usable event once, for a table or a stream."""
    return deduplicate_by_key(
        usable_events(events).select("event_id", *columns), "event_id"
    )
