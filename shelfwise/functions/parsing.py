"""Parse numbers from raw files or user input. Invalid text yields null instead of an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, regexp_replace, when

from shelfwise.functions.ratings import finite_or_null
from shelfwise.functions.text import WHITE_SPACE

# Missing-value markers that spreadsheets and DataFrame libraries write to CSV.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Fast path: nearly all ratings are one of these values and can skip the regex.
_COMMON_RATING_STRINGS = tuple(map(str, range(11)))

_INPUT_ID_PATTERN = rf"\A{WHITE_SPACE}*+([0-9]++){WHITE_SPACE}*+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_present(text: Column) -> Column:
    """Return whether a raw field is neither null nor a missing-value marker."""
    return text.isNotNull() & ~text.isin(*MISSING_MARKERS)


def parse_account(text: Column) -> Column:
    """Parse a raw account number (ASCII digits with an optional sign) as a 64-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_whole_number(text: Column) -> Column:
    """Parse an id from a prepared file with full 64-bit precision, accepting forms like ``7.0``."""
    integer_text = regexp_replace(text, r"(?<=[0-9])\.0*+ *+\z", "")
    # Failed casts throw internally, which is slow, so only cast the form that can succeed.
    return when(text.contains("."), integer_text).otherwise(text).try_cast("bigint")


def parse_rating(text: Column) -> Column:
    """Parse a raw decimal rating as a finite 32-bit float."""
    decimal = finite_or_null(when(text.rlike(_DECIMAL_PATTERN), text.try_cast("float")))
    return when(
        text.isin(*_COMMON_RATING_STRINGS), text.try_cast("int").cast("float")
    ).otherwise(decimal)


def parse_user_id(text: Column) -> Column:
    """Parse a user id from form input. Only ASCII digits are accepted, and ``007`` is user 7."""
    return nullif(regexp_extract(text, _INPUT_ID_PATTERN, 1), lit("")).try_cast(
        "bigint"
    )
