"""Whitespace and case normalization for titles and user input."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)

# Regex matching one character with the Unicode White_Space property.
WHITE_SPACE = r"\p{IsWhite_Space}"

# All cased letters lie in the first two Unicode planes.
_CASED_CODE_POINTS = range(0x20000)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return text.rlike(rf"\A{WHITE_SPACE}*+\z")


def title_key(title: Column) -> Column:
    """Lowercase a title and normalize its whitespace to form a key shared across editions."""
    return trim(regexp_replace(lower(title), f"{WHITE_SPACE}+", " "))


def tokenize_words(text: Column) -> Column:
    """Split the text into lowercase tokens of Unicode letters, marks and numbers."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]++"), 0)


def fold_case(text: Column) -> Column:
    """Case-fold the text consistently with case-insensitive regex matching.

    Unlike ``lower``, this maps each character independently, so a substring always folds
    to a substring of the folded text.
    """
    return translate(text, *_build_case_fold_table())


@cache
def _build_case_fold_table() -> tuple[str, str]:
    letters, folded_letters = [], []
    for letter in map(chr, _CASED_CODE_POINTS):
        upper = letter.upper()
        folded = (upper if len(upper) == 1 else letter).lower()[0]
        if folded != letter:
            letters.append(letter)
            folded_letters.append(folded)
    return "".join(letters), "".join(folded_letters)
