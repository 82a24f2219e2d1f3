"""Match search queries against titles in bulk using a trigram index.

Each query is indexed by the rarest trigram that its matches must contain, so an equi-join pairs
it only with titles containing that trigram. A query with no required trigram, such as ``^a.c$``,
must be compared with every title, so that work is salted across many buckets (tiles).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrow_udf,
    col,
    collect_set,
    concat,
    contains,
    count_if,
    explode,
    explode_outer,
    flatten,
    lit,
    nvl,
    posexplode,
    regexp_like,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from shelfwise.functions import patterns
from shelfwise.functions.text import fold_case
from shelfwise.kernels.long_matches import match_long_texts
from shelfwise.operators.joins import hash_salt, skew_safe_join
from shelfwise.sources.scratch import materialize, materialize_with_metrics

_TILES = 256


def trigram_counts(books: DataFrame) -> DataFrame:
    """Return the ``count`` of titles containing each ``gram``. Persist it for repeated searches."""
    grams = patterns.trigrams(fold_case(col("title")))
    return books.select(explode(grams).alias("gram")).groupBy("gram").count()


def filter_matching_titles(
    df: DataFrame, *columns: str, literal: bool = False, known: Column | None = None
) -> DataFrame:
    """Materialize the given columns of the rows whose ``title`` matches their valid ``query_text``.

    Titles that cause a JVM stack overflow are retried with a fallback matcher. If that is also
    inconclusive, the row is kept and marked ``undecided``. Rows where ``known`` is true count as
    matches without evaluating the regex.
    """
    title, query = col("title"), col("query_text")
    query = patterns.quote(query) if literal else query
    known = lit(False) if known is None else known
    may_overflow = patterns.has_quantified_group(query)
    # Apply the fast filter first, so the slow, overflow-safe matcher only sees the remaining rows.
    df = df.filter(
        known
        | may_overflow
        | regexp_like(title, patterns.to_case_insensitive_pattern(query))
    )
    is_match = explode(
        array(known | ~may_overflow | patterns.safe_regex_match(title, query))
    )
    output_cols = ["query_text", *columns]

    def drop_non_matches(evaluated: DataFrame) -> DataFrame:
        undecided = col("matches").isNull().alias("undecided")
        return evaluated.filter("matches IS NOT FALSE").select(*output_cols, undecided)

    matches, overflow_metrics = materialize_with_metrics(
        drop_non_matches(df.select(*output_cols, is_match.alias("matches"))),
        rows=count_if("undecided"),
    )
    if not overflow_metrics["rows"]:
        return matches

    @arrow_udf("boolean")
    def retry_match(titles: pa.Array, queries: pa.Array) -> pa.Array:
        return match_long_texts(titles, queries)

    retried = materialize(
        matches.filter("undecided").withColumn("matches", retry_match(title, query))
    )
    return matches.filter("NOT undecided").union(drop_non_matches(retried))


def match_titles(
    books: DataFrame,
    queries: DataFrame,
    literal: bool = False,
    trigrams: DataFrame | None = None,
) -> DataFrame:
    """Join ``books`` to each matching ``query_text``; see :func:`filter_matching_titles`.

    Args:
        books: Read twice, so it should ideally be materialized.
        queries: Distinct ``query_text`` values; valid regular expressions unless ``literal``.
        trigrams: Precomputed :func:`trigram_counts` for ``books``, if available.
    """
    gram_counts = trigram_counts(books) if trigrams is None else trigrams
    query_index = materialize(_index_queries(queries, gram_counts, literal))
    titles = books.withColumn("folded", fold_case(col("title")))
    join_keys = array_append(
        patterns.trigrams(col("folded")), _tile_key(hash_salt(_TILES, *books.columns))
    )
    joined = titles.withColumn("gram", explode(join_keys)).join(query_index, "gram")

    # A query with alternation can be indexed under several trigrams. To avoid duplicates, keep
    # only the first of its trigrams that the title contains.
    is_first_gram = col("earlier").isNull() | ~regexp_like("folded", col("earlier"))
    literal_text = col("plain")
    candidates = joined.filter(
        is_first_gram & (literal_text.isNull() | contains("folded", literal_text))
    )
    return filter_matching_titles(
        candidates, *books.columns, known=literal_text.isNotNull()
    )


def _tile_key(number: Column) -> Column:
    """Build a salted join key that cannot collide with a trigram."""
    return concat(lit("tile"), number)


def _index_queries(
    queries: DataFrame, gram_counts: DataFrame, literal: bool
) -> DataFrame:
    """Return one row per query and ``gram``, with a regex for any ``earlier`` grams it has."""
    query = col("query_text")
    alternatives = (
        array(array(query)) if literal else patterns.extract_required_literals(query)
    )
    grams = flatten(transform("texts", lambda text: patterns.trigrams(fold_case(text))))
    branches = queries.select(
        query, posexplode(alternatives).alias("alternative", "texts")
    )
    candidate_grams = branches.select(
        query, "alternative", explode_outer(grams).alias("gram")
    )
    rarest = F.min(struct(nvl("count", lit(0)), nvl("gram", lit("")).alias("gram")))
    selected_grams = (
        skew_safe_join(candidate_grams, gram_counts, "gram", "left")
        .groupBy(query, "alternative")
        .agg(rarest["gram"].alias("gram"))
        .groupBy(query)
        .agg(sort_array(collect_set("gram")).alias("grams"))
    )
    earlier_pattern = array_join(
        transform(F.slice("grams", 1, col("place")), patterns.quote), "|"
    )
    all_tile_keys = transform(sequence(lit(0), lit(_TILES - 1)), _tile_key)
    join_keys = when(col("gram") == "", all_tile_keys).otherwise(array("gram"))
    return selected_grams.select(
        "*", posexplode("grams").alias("place", "gram")
    ).select(
        query,
        explode(join_keys).alias("gram"),
        when(col("place") > 0, earlier_pattern).alias("earlier"),
        when(lit(literal) | patterns.is_literal_pattern(query), fold_case(query)).alias(
            "plain"
        ),
    )
