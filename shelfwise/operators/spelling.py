"""Spelling suggestions ("did you mean") for title searches with no results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    collect_list,
    count_distinct,
    explode,
    flatten,
    forall,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from shelfwise.functions.text import tokenize_words
from shelfwise.operators.joins import skew_safe_join
from shelfwise.operators.ranking import top_per_group
from shelfwise.operators.search import popularity_order
from shelfwise.sources.scratch import materialize

MAX_EDITS = 2

# If two words are within two edits, their prefixes match after at most two deletions from each.
_PREFIX_LENGTH = 7


def suggest_spellings(queries: DataFrame, stats: DataFrame) -> DataFrame:
    """Return a ``suggestion`` per distinct ``query_text``, and the top book with all its words.

    Each word is replaced by the closest word in the title vocabulary. The edit distance must be
    at most two and less than half the word's length. Ties are broken by highest book count, then
    lexicographically. The suggestion is null if the query has no words or any word has no match.
    """
    titles = materialize(
        stats.withColumn("words", array_distinct(tokenize_words(col("title"))))
    )
    title_words = titles.withColumn("known", explode("words"))
    vocabulary = title_words.groupBy("known").agg(
        count_distinct("book_id").alias("books")
    )
    query_words = queries.select(
        "query_text", posexplode(tokenize_words(col("query_text"))).alias("at", "word")
    )
    corrected_words = sort_array(collect_list(struct("at", "known")))["known"]
    suggestions = materialize(
        skew_safe_join(
            query_words,
            _find_closest_words(query_words.select("word").distinct(), vocabulary),
            "word",
            "left",
        )
        .groupBy("query_text")
        .agg(
            corrected_words.alias("wanted"),
            F.min(struct("books", "known"))["known"].alias("known"),
        )
        .filter(forall("wanted", lambda word: word.isNotNull()))
    )
    # Join on each suggestion's rarest word to limit the number of candidate titles.
    full_matches = title_words.join(suggestions, "known").filter(
        size(array_except("wanted", "words")) == 0
    )
    matched_books = full_matches.select("query_text", *stats.columns)
    top_books = top_per_group(
        matched_books, ["query_text"], popularity_order(), 1
    ).drop("pos")
    corrected_queries = suggestions.select(
        "query_text", array_join("wanted", " ").alias("suggestion")
    )
    return queries.join(corrected_queries, "query_text", "left").join(
        top_books, "query_text", "left"
    )


def _find_closest_words(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the closest ``known`` word and its ``books`` count for each ``word`` with a match."""
    word_variants = words.withColumn("key", explode(_deletion_variants(col("word"))))
    candidates = word_variants.join(
        vocabulary.withColumn("key", explode(_deletion_variants(col("known")))), "key"
    )
    edit_distance = col("edits")
    scored = candidates.withColumn("edits", levenshtein("word", "known", MAX_EDITS))
    matches = scored.filter((edit_distance >= 0) & (2 * edit_distance < length("word")))
    best_match = F.min(struct(edit_distance, -col("books"), "known", "books")).alias(
        "best"
    )
    return (
        matches.groupBy("word")
        .agg(best_match)
        .select("word", "best.known", "best.books")
    )


def _deletion_variants(word: Column) -> Column:
    """Return a word's prefix and its variants with up to ``MAX_EDITS`` characters deleted."""

    def delete_one_char(text: Column) -> Column:
        positions = sequence(lit(1), length(text) + 1)
        return transform(
            positions, lambda position: overlay(text, lit(""), position, 1)
        )

    variants = array(left(word, lit(_PREFIX_LENGTH)))
    for _ in range(MAX_EDITS):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return variants
