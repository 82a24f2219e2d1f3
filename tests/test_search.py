"""Tests that title matching via the trigram join agrees with brute-force pattern matching."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, format_string, lit, regexp_like

from shelfwise.kernels.long_matches import match_long_texts
from shelfwise.operators import search, title_match
from shelfwise.operators.popularity import item_stats
from shelfwise.operators.search import distinct_queries, match_book_stats
from shelfwise.sources import schemas
from tests.support import rows, table


@pytest.mark.parametrize("literal", [False, True])
def test_random_patterns_match_brute_force(spark, literal):
    # Titles and patterns are randomly generated test data.
    rng = random.Random(1)
    letters = [
        *"aAbb ",
        "ab",
        "aba",
        "bab",
        "ſ",
        "s",
        "ς",
        "Σ",
        "İ",
        "i",
        "ᾈ",
        "ᾀ",
        "\N{OWL}",
    ]
    syntax = [
        *".?*+|()^$",
        "|",
        "(ab)",
        "(a|b)",
        "[ab]",
        "{0}",
        "{2}",
        r"\b",
        r"\Q",
        "(?-i)",
        "(?!a)",
        "\n",
        *(
            r"\(",
            r"\.",
            r"\x61",
            r"\pL",
            r"\1",
            "[]a]",
            "[^]|]",
            "[a[b]]",
            "[(]",
            "(?x)",
            "(?:",
        ),
    ]
    titles = {
        "".join(rng.choices(letters * 4 + syntax, k=rng.randint(0, 14)))
        for _ in range(250)
    }
    patterns = {
        "".join(rng.choices(letters * 3 + syntax, k=rng.randint(1, 6)))
        for _ in range(2500)
    }
    books_df = table(spark, "title string", [(title,) for title in titles])
    queries_df = distinct_queries(
        table(spark, "query_text string", [(text,) for text in patterns]), literal
    )

    all_pairs_df = queries_df.filter("fault IS NULL").withColumn(
        "title", explode(lit(sorted(titles)))
    )
    pattern = format_string(r"(?iu)\Q%s" if literal else "(?iu)%s", "query_text")
    expected = rows(
        all_pairs_df.filter(regexp_like("title", pattern)), "query_text", "title"
    )
    assert len(expected) > 3000
    assert (
        rows(match_book_stats(books_df, queries_df, literal), "query_text", "title")
        == expected
    )


def test_query_validation_uses_java_regex_syntax(spark):
    expected_errors = {
        "": "blank",
        "(": "invalid",
        "a{": "invalid",
        "(?P<x>a)": "invalid",
        r"\p{Lu}": None,
        "a]": None,
    }
    searches_df = table(
        spark, "query_text string", [(text,) for text in expected_errors]
    )
    assert (
        dict(rows(distinct_queries(searches_df), "query_text", "fault"))
        == expected_errors
    )


def test_patterns_with_classes_and_escapes_are_indexed_by_literal_trigrams(spark):
    books_df = table(spark, "title string", [("book",), ("grey (ii",), ("sea",)])
    expected = {
        "book [1-3]": "ok ",
        r"Grey \(II\)": "ii)",
        "(a|b)+ sea{2}": " se",
        "^(sea)$": "sea",
    }
    queries_df = table(spark, "query_text string", [(text,) for text in expected])
    index_df = title_match._index_queries(
        queries_df, title_match.trigram_counts(books_df), literal=False
    )
    assert rows(index_df, "query_text", "gram") == sorted(expected.items())


def test_title_that_overflows_regex_stack_is_evaluated_or_reported_undecided(spark):
    ratings_df = table(
        spark, schemas.BOOK_RATINGS, [(1, 1, 9.0, "ab" * 200_000), (1, 2, 8.0, "abab")]
    )
    patterns = [r"^(.|\n)*$", r"^(\w|\s)+c?[0-9]", r"^(\p{javaLowerCase}|\n)*$"]
    searches_df = table(
        spark, "request_id long, query_text string", enumerate(patterns)
    )
    stats_df = item_stats(ratings_df)
    outcomes = rows(
        search.search_outcomes(searches_df, stats_df), "outcome", "match_count"
    )
    assert outcomes == [("matched", 2), ("no_match", 0), ("undecided", 0)]
    targets = rows(
        search.search_targets(searches_df, stats_df), "request_id", "outcome", "book_id"
    )
    assert targets == [(0, "matched", 1), (1, "no_match", None), (2, "undecided", None)]
    assert rows(
        search.search(searches_df, ratings_df, stats_df),
        "request_id",
        "section",
        "book_id",
    ) == [
        (0, "fan", None),
        (0, "match", 1),
        (0, "match", 2),
        (0, "similar", 2),
        (0, "target", 1),
        (2, "undecided", 1),
    ]


def test_fallback_matcher_agrees_with_java_regex(spark):
    # Titles and patterns are randomly generated test data.
    rng = random.Random(2)
    tokens = [
        *"aÉ1 .$^|",
        *(rf"\{char}" for char in "wWdsShzZ."),
        r"[\w.]",
        "[^a$]",
        r"\Q.\E",
    ]
    tokens += ["(a|.)*", r"(\w|\s)+", r"\x{e9}", "[a-z&&[^b]]", "(?-i)"]
    titles = [
        "".join(rng.choices("aAbé1٣ .\n\xa0", k=rng.randrange(5))) for _ in range(4000)
    ]
    cases = [(title, "".join(rng.choices(tokens, k=3))) for title in titles]
    pairs_df = table(spark, "title string, query string", cases)
    expected = pairs_df.selectExpr(
        "*", "regexp_like(title, '(?iu)' || query) AS java"
    ).toArrow()
    assert (
        pa.chunked_array([match_long_texts(expected["title"], expected["query"])])
        == expected["java"]
    )
