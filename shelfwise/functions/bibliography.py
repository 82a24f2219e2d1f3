"""Normalization of ISBNs, titles and author names for matching across spelling variants."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    lit,
    nullif,
    overlay,
    regexp_extract,
    regexp_replace,
    sequence,
    split,
    substring_index,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from shelfwise.functions.text import fold_case

# Subtitles that describe the edition or genre rather than the content.
EDITION_NOTE_PATTERN = (
    r"\A((the|an?) )?(novel|novella|memoir|stories|poems|reissue|reprint|large print|paperback"
    r"|hardcover|(un)?abridged|illustrated|(.* )?edition)\z"
    r"|\Aan? (\S+ ){0,3}(novel|novella|memoir|mystery|thriller|romance|story|tale|fable|saga"
    r"|fantasy|adventure|biography|history|play)( (of|in|from|about|for) .*)?\z"
)
_VOLUME_PATTERN = r"\b(?:book|vol|volume|part|no)\b\.? ?([0-9]+)"
_BRACKETED_VOLUME_PATTERN = rf"[(\[][^()\[\]]*?{_VOLUME_PATTERN}[^()\[\]]*[)\]]"
_BRACKETED_TEXT_PATTERN = r"\([^()]*\)|\[[^\[\]]*\]"
_SUBTITLE_SEPARATOR_PATTERN = r"[:;]|\s[/\p{Pd}]+\s"
_ACCENT_ENTITY_PATTERN = r"&(\p{L})(?:acute|grave|circ|uml|tilde|cedil|ring|slash);"
_LATIN_GREEK_CODE_POINTS = (*range(0xC0, 0x400), *range(0x1E00, 0x2000))


def normalize_isbn(text: Column) -> Column:
    """Return the ISBN-10 without its label, hyphens or spaces, or null if it is malformed."""
    isbn = translate(regexp_replace(text, r"(?i)\A *isbn:?|[- ]", ""), "x", "X")
    return when(isbn.rlike(r"\A[0-9]{9}[0-9X]\z"), isbn)


def split_title(title: Column) -> Column:
    """Split a title into its normalized main title and subtitles, removing leading articles.

    Bracketed notes and subtitles like "A Novel" are dropped. A bracketed volume number is kept
    as a separate element because it distinguishes books in a series.
    """
    text = regexp_replace(_normalize_text(title), _BRACKETED_VOLUME_PATTERN, ":vol $1:")
    text = regexp_replace(text, _BRACKETED_TEXT_PATTERN, " ")
    text = regexp_replace(text, _VOLUME_PATTERN, "vol $1")
    parts = F.filter(
        transform(split(text, _SUBTITLE_SEPARATOR_PATTERN), _normalize_separators),
        lambda part, index: (part != "")
        & ((index == 0) | ~part.rlike(EDITION_NOTE_PATTERN)),
    )
    return transform(parts, lambda part: regexp_replace(part, r"\A(the|an?) ", ""))


def normalize_author_name(author: Column) -> Column:
    """Return the normalized name with the surname last, or null if no letters or digits remain."""
    reordered = regexp_replace(
        _normalize_text(author), r"(?s)\A([^,]*),(.*)\z", "$2 $1"
    )
    return nullif(
        _normalize_separators(regexp_replace(reordered, r"\b(jr|sr|dr|phd)\b", "")),
        lit(""),
    )


def surname_variants(name: Column) -> Column:
    """Return blocking keys that overlap for names with the same initial and a similar surname."""
    variants = word_variants(substring_index(name, " ", -1))
    return transform(variants, lambda variant: xxhash64(name.substr(1, 1), variant))


def extract_given_name(name: Column) -> Column:
    """Return the first word of a name, or null if it is an initial or the surname."""
    return nullif(regexp_extract(name, r"\A([^ ]{2,}) ", 1), lit(""))


def word_variants(word: Column) -> Column:
    """Hash a word and, if it has at least five characters, each single-character deletion."""
    length = F.length(word)
    positions = sequence(when(length >= 5, 1).otherwise(length + 1), length + 1)
    hashes = transform(positions, lambda pos: xxhash64(overlay(word, lit(""), pos, 1)))
    return array_distinct(hashes)


def _normalize_text(text: Column) -> Column:
    """Case-fold the text and remove accents, apostrophes and HTML entities."""
    text = regexp_replace(
        translate(fold_case(text), *_build_accent_table()), _ACCENT_ENTITY_PATTERN, "$1"
    )
    text = regexp_replace(
        text, r"&(?!amp;)#?\w+;|['\x{2019}\p{InCombiningDiacriticalMarks}]", ""
    )
    return regexp_replace(text, "&(amp;)?", " and ")


def _normalize_separators(text: Column) -> Column:
    return trim(regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " "))


@cache
def _build_accent_table() -> tuple[str, str]:
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, _LATIN_GREEK_CODE_POINTS)
    }
    accent_map = {
        letter: base for letter, base in base_letters.items() if base != letter
    }
    return "".join(accent_map), "".join(accent_map.values())
