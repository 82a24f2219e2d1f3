"""Thresholds, validation and formatting for ratings and predicted scores."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, greatest, least, when

# Thresholds on the rating scale of 1 to 10.
MIN_RATING = 1.0
RELEVANCE_THRESHOLD = 4.0
YELLOW_THRESHOLD = 6.0
GREEN_THRESHOLD = 8.0
LIKED_THRESHOLD = 8.0
MAX_RATING = 10.0

RATING_BANDS = ("green", "yellow", "red")

MAX_INT = 2**31 - 1


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above them), and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), value)


def has_ids() -> Column:
    """Return whether both ``user_id`` and ``book_id`` are non-null."""
    return col("user_id").isNotNull() & col("book_id").isNotNull()


def has_id_outside_int32() -> Column:
    """Return whether ``user_id`` or ``book_id`` is outside the signed 32-bit range."""
    user_id = col("user_id")
    book_id = col("book_id")
    return (least(user_id, book_id) < -MAX_INT - 1) | (
        greatest(user_id, book_id) > MAX_INT
    )


def is_valid_rating_row() -> Column:
    """Return whether a row has both ids and a finite rating, as training and testing require."""
    return has_ids() & is_finite(col("rating"))


def score_band(
    score: Column, green: float = GREEN_THRESHOLD, yellow: float = YELLOW_THRESHOLD
) -> Column:
    """Map a score to its green, yellow or red display band."""
    high, middle, low = RATING_BANDS
    return when(score >= green, high).when(score >= yellow, middle).otherwise(low)


def format_score(value: Column, decimals: int) -> Column:
    """Format a value with a fixed number of decimal places, preserving nulls."""
    return when(
        value.isNotNull(), format_string(f"%.{decimals}f", value.cast("double"))
    )
