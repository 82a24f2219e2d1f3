"""Batch title search over a request log. Each distinct query is evaluated once.

If no matcher can evaluate a query against some title, the query is marked ``undecided`` instead
of returning partial results. The ``trigrams`` parameters take precomputed title trigram counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    nvl,
    when,
)

from shelfwise.functions import patterns
from shelfwise.functions.ratings import LIKED_THRESHOLD
from shelfwise.functions.text import strip
from shelfwise.operators.co_likes import likes_of, similar_items, top_fans
from shelfwise.operators.joins import skew_safe_join, filter_by_keys, union_by_name
from shelfwise.operators.popularity import BOOK_KEY
from shelfwise.operators.ranking import DEFAULT_TOP_N, top_per_group
from shelfwise.operators.sets import deduplicate_by_key, group_identical_sets
from shelfwise.operators.title_match import filter_matching_titles, match_titles
from shelfwise.sources.scratch import materialize


def parse_searches(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id`` and strip ``query_text``, mapping null to an empty string."""
    query_text = nvl(strip(col("query_text")), lit(""))
    return deduplicate_by_key(
        requests.select("request_id", query_text.alias("query_text")), "request_id"
    )


def distinct_queries(searches: DataFrame, literal: bool = False) -> DataFrame:
    """Count ``requests`` per ``query_text`` and record any validation error in ``fault``."""
    query = col("query_text")
    validation_error = when(query == "", "blank")
    if not literal:
        validation_error = validation_error.when(~patterns.is_valid(query), "invalid")
    request_counts = searches.groupBy(query).agg(count("*").alias("requests"))
    # Materialize so that the optimizer cannot evaluate a pattern before it is validated.
    return materialize(request_counts.withColumn("fault", validation_error))


def match_book_stats(
    stats: DataFrame,
    queries: DataFrame,
    literal: bool = False,
    trigrams: DataFrame | None = None,
) -> DataFrame:
    """Return the statistics of the matching or ``undecided`` books for each valid query."""
    return match_titles(stats, queries.filter(col("fault").isNull()), literal, trigrams)


def popularity_order() -> list[Column | str]:
    """Return the sort order for matching books: rater count, then mean rating, both descending."""
    return [desc("rated_by_users"), desc_nulls_last("avg_rating"), *BOOK_KEY]


def top_matches(matches: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each query's top ``n`` matches. The first is its target or an ``undecided`` row."""
    return top_per_group(
        matches, ["query_text"], [desc("undecided"), *popularity_order()], n
    )


def literal_matches(
    searches: DataFrame, stats: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top matches and total ``match_count`` of each query, treated as literal text."""
    matches = match_book_stats(
        stats, distinct_queries(searches, literal=True), literal=True
    )
    results = top_matches(matches, n).join(_match_counts(matches), "query_text")
    return results.select(
        "query_text", "pos", *BOOK_KEY, "rated_by_users", "avg_rating", "match_count"
    )


def search_outcomes(
    searches: DataFrame, stats: DataFrame, trigrams: DataFrame | None = None
) -> DataFrame:
    """Return each distinct query with its ``requests``, ``outcome`` and ``match_count``."""
    queries = distinct_queries(searches)
    counts = _match_counts(match_book_stats(stats, queries, trigrams=trigrams))
    match_count = (
        when(~col("undecided"), col("match_count")).otherwise(0).alias("match_count")
    )
    with_counts = queries.join(counts, "query_text", "left")
    return with_counts.select("query_text", "requests", _outcome(), match_count)


def search_targets(
    searches: DataFrame, stats: DataFrame, trigrams: DataFrame | None = None
) -> DataFrame:
    """Return each request with its ``outcome`` and its best matching book, if any."""
    queries = distinct_queries(searches)
    best_matches = top_matches(match_book_stats(stats, queries, trigrams=trigrams), 1)
    book_cols = [when(~col("undecided"), col(name)).alias(name) for name in BOOK_KEY]
    targets = queries.join(best_matches, "query_text", "left")
    return skew_safe_join(searches, targets, "query_text").select(
        "request_id", _outcome(), *book_cols
    )


def search(
    searches: DataFrame,
    ratings: DataFrame,
    stats: DataFrame,
    like_threshold: float = LIKED_THRESHOLD,
    n: int = DEFAULT_TOP_N,
    literal: bool = False,
    trigrams: DataFrame | None = None,
) -> DataFrame:
    """Return four result sections per request. Blank, invalid and unmatched queries yield no rows.

    * ``match``: the best matching books.
    * ``target``: the top-ranked match.
    * ``fan``: the highest-rated likes of the target's book id, under any matching title.
    * ``similar``: other books liked by the target's fans, including fans that are not shown.

    An ``undecided`` query instead returns one row in the ``undecided`` section, with the title
    that could not be evaluated.
    """
    queries = distinct_queries(searches, literal)
    ranked = top_matches(match_book_stats(stats, queries, literal, trigrams), n)
    ranked = ranked.withColumn(
        "undecided", F.max("undecided").over(Window.partitionBy("query_text"))
    )
    ranked = materialize(ranked.withColumn("match_id", monotonically_increasing_id()))
    matches = ranked.filter("NOT undecided")
    targets = matches.filter(col("pos") == 1)
    query_targets, target_books = _deduplicate_targets(targets, stats, literal)

    likes = likes_of(ratings, like_threshold)
    fan_likes = materialize(likes.join(target_books, BOOK_KEY).drop("title"))
    likes = materialize(filter_by_keys(likes, fan_likes, "user_id"))
    fans = fan_likes.select(
        "target_id", col("book_id").alias("own_book"), "user_id"
    ).distinct()
    sections = {
        "undecided": ranked.filter("undecided AND pos = 1"),
        "match": matches,
        "target": targets,
        "fan": skew_safe_join(
            query_targets, top_fans(fan_likes, "target_id", n), "target_id"
        ),
        "similar": skew_safe_join(
            query_targets, similar_items(likes, fans, n), "target_id"
        ),
    }
    column_mapping = {
        "rated_by_users": "readers",
        "shared_fans": "readers",
        "avg_rating": "rating",
    }
    labelled = (df.withColumn("section", lit(name)) for name, df in sections.items())
    results = union_by_name(*(df.withColumnsRenamed(column_mapping) for df in labelled))
    responses = skew_safe_join(searches, results, "query_text")
    return responses.select(
        "request_id", "section", "pos", *BOOK_KEY, "user_id", "readers", "rating"
    )


def _deduplicate_targets(
    targets: DataFrame, stats: DataFrame, literal: bool
) -> tuple[DataFrame, DataFrame]:
    """Assign one ``target_id`` to all queries that match the same titles of the same target.

    Many queries resolve to the same best seller, so this avoids recomputing its fans. Returns the
    query-to-``target_id`` mapping and the books for each ``target_id``.
    """
    title_variants = targets.select("match_id", "query_text", "book_id").join(
        stats, "book_id"
    )
    matched = filter_matching_titles(
        title_variants, "match_id", *BOOK_KEY, literal=literal
    )
    target_ids = group_identical_sets(matched, "match_id", *BOOK_KEY).withColumnRenamed(
        "twin", "target_id"
    )
    with_target_ids = materialize(matched.join(target_ids, "match_id"))
    target_books = with_target_ids.filter(col("match_id") == col("target_id")).select(
        "target_id", *BOOK_KEY
    )
    return with_target_ids.select("query_text", "target_id").distinct(), target_books


def _match_counts(matches: DataFrame) -> DataFrame:
    return matches.groupBy("query_text").agg(
        count("*").alias("match_count"), F.max("undecided").alias("undecided")
    )


def _outcome() -> Column:
    undecided = col("undecided")
    result = (
        when(undecided, "undecided").when(~undecided, "matched").otherwise("no_match")
    )
    return coalesce("fault", result).alias("outcome")
