"""Serve exported recommendations and report on their exposure and churn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    min_by,
    nvl,
    sort_array,
    struct,
    when,
)

from shelfwise.functions.parsing import parse_user_id
from shelfwise.functions.ratings import RATING_BANDS, format_score, score_band
from shelfwise.operators.joins import skew_safe_join, filter_by_keys, union_by_name
from shelfwise.operators.popularity import (
    BOOK_KEY,
    book_titles,
    most_rated,
    count_raters_per_book,
)
from shelfwise.operators.ranking import DEFAULT_TOP_N, top_per_group, with_rank
from shelfwise.operators.reports import total
from shelfwise.operators.sets import deduplicate_by_key
from shelfwise.sources.scratch import materialize, materialize_with_metrics

USER_BOOK_KEY = ["user_id", "book_id"]

_MAX_BROADCAST_TITLES = 250_000


def recommendation_order() -> list[Column | str]:
    """Return the sort order for a user's recommendations: descending score, then book id."""
    return [desc("score"), "book_id"]


def max_score_per_pair(recs: DataFrame) -> DataFrame:
    """Return the highest ``score`` for each user-book pair."""
    return recs.groupBy(*USER_BOOK_KEY).agg(F.max("score").alias("score"))


def dedupe_recommendations(recs: DataFrame) -> DataFrame:
    """Deduplicate user-book pairs, with max ``score``, min ``title`` and a count of ``copies``."""
    return recs.groupBy(*USER_BOOK_KEY).agg(
        F.max("score").alias("score"),
        F.min("title").alias("title"),
        count("*").alias("copies"),
    )


def rank_recommendations(recs: DataFrame) -> DataFrame:
    """Add ``pos`` and ``list_length`` to distinct user-book pairs, without truncating the lists."""
    ranked = with_rank(recs, ["user_id"], recommendation_order())
    return ranked.withColumns(
        {name: col(name).cast("int") for name in ("pos", "list_length")}
    )


def attach_titles(
    recs: DataFrame, ratings: DataFrame, stored: bool = False
) -> DataFrame:
    """Add each book's ``title`` from the ratings, or null. No rows are dropped or duplicated.

    Args:
        stored: Whether ``recs`` is cheap to read twice. If so, and it has few distinct books,
            their titles are computed and broadcast to avoid shuffling ``recs``.
    """
    titles = book_titles(ratings)
    if stored:
        book_ids, metrics = materialize_with_metrics(
            recs.select("book_id").distinct(), books=count("*")
        )
        if metrics["books"] <= _MAX_BROADCAST_TITLES:
            filtered_ratings = ratings.join(broadcast(book_ids), "book_id", "left_semi")
            titles = broadcast(materialize(book_titles(filtered_ratings)))
    return skew_safe_join(recs, titles, "book_id", "left").select(
        *recs.columns, "title"
    )


def attach_popularity(recs: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``rated_by_users`` from each book's lexicographically first title, defaulting to 0."""
    raters = stats.groupBy("book_id").agg(
        min_by("rated_by_users", "title").alias("raters")
    )
    rater_count = nvl("raters", lit(0)).alias("rated_by_users")
    return skew_safe_join(recs, raters, "book_id", "left").select(
        *recs.columns, rater_count
    )


def enrich_recommendations(recs: DataFrame, stats: DataFrame) -> DataFrame:
    """Return deduplicated pairs with ``score``, ``title`` and ``rated_by_users`` for serving."""
    return attach_popularity(dedupe_recommendations(recs).drop("copies"), stats)


def parse_user_ids(requests: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``request_id``, with ``user_id`` (null if invalid) and any ``columns``."""
    user_id = parse_user_id(col("user_text")).alias("user_id")
    return deduplicate_by_key(
        requests.select("request_id", user_id, *columns), "request_id"
    )


def requested_users(requests: DataFrame) -> DataFrame:
    """Return the distinct valid ``user_id`` values in the requests."""
    return (
        requests.select(parse_user_id(col("user_text")).alias("user_id"))
        .dropna()
        .distinct()
    )


def filter_to_requested_users(recs: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter recommendations to users that appear in a valid request."""
    return filter_by_keys(recs, requested_users(requests), "user_id")


def user_recommendations(requests: DataFrame, enriched_recs: DataFrame) -> DataFrame:
    """Return the user's full recommendation list for each valid request, formatted for display.

    Args:
        enriched_recs: Output of :func:`enrich_recommendations`, ideally prefiltered with
            :func:`filter_to_requested_users`.
    """
    ranked = rank_recommendations(enriched_recs)
    score = col("score")
    ranked = ranked.withColumns(
        {"band": score_band(score), "score_text": format_score(score, 3)}
    )
    display_cols = [
        "title",
        "rated_by_users",
        "score",
        "band",
        "score_text",
        "list_length",
    ]
    responses = skew_safe_join(parse_user_ids(requests), ranked, "user_id")
    return responses.select("request_id", "pos", *USER_BOOK_KEY, *display_cols)


def respond_to_requests(parsed_requests: DataFrame, recs: DataFrame) -> DataFrame:
    """Build one response per parsed request, with its ``outcome`` and comma-separated book ids."""
    sorted_recs = sort_array(collect_list(struct(-col("score"), "book_id")))
    rec_lists = (
        max_score_per_pair(filter_by_keys(recs, parsed_requests, "user_id"))
        .groupBy("user_id")
        .agg(
            array_join(sorted_recs["book_id"].cast("array<string>"), ",").alias(
                "book_ids"
            ),
            count("*").cast("int").alias("list_length"),
        )
    )
    outcome = (
        when(col("user_id").isNull(), "invalid")
        .when(col("book_ids").isNull(), "unknown_user")
        .otherwise("served")
    )
    responses = skew_safe_join(parsed_requests, rec_lists, "user_id", "left").fillna(
        {"list_length": 0}
    )
    return responses.select(
        "request_id", outcome.alias("outcome"), "user_id", "book_ids", "list_length"
    )


def recommend_with_fallback(
    users: DataFrame, recs: DataFrame, stats: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each user's recommendations, or the ``n`` most rated books for cold-start users.

    The ``origin`` column records which source was used.
    """
    user_recs = dedupe_recommendations(filter_by_keys(recs, users, "user_id"))
    personalized = rank_recommendations(materialize(user_recs))
    top_books = most_rated(stats, n).agg(collect_list(struct("pos", *BOOK_KEY)))
    cold_start_users = users.join(
        recs.select("user_id").distinct(), "user_id", "left_anti"
    )
    fallback = cold_start_users.withColumn("board", top_books.scalar()).select(
        "user_id", inline("board")
    )
    return union_by_name(
        personalized.select(
            "user_id", "pos", *BOOK_KEY, "score", lit("personal").alias("origin")
        ),
        fallback.withColumn("origin", lit("popular")),
    )


def exposure(recs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count each book's recommendations (total, per score band and ranked first) and raters."""
    pairs = max_score_per_pair(recs)
    band = score_band(col("score"))
    indicators = pairs.select(
        "book_id",
        lit(1).alias("recommended_to"),
        *((band == name).cast("int").alias(name) for name in RATING_BANDS),
    )
    top_recs = top_per_group(pairs, ["user_id"], recommendation_order(), 1)
    top_recs = top_recs.select("book_id", lit(1).alias("first_places"))
    raters = count_raters_per_book(ratings).withColumnRenamed(
        "rated_by_users", "raters"
    )
    counts = union_by_name(indicators, top_recs, raters)
    totals = [total(name).alias(name) for name in counts.columns[1:]]
    return counts.groupBy("book_id").agg(*totals)


def churn(old_recs: DataFrame, new_recs: DataFrame) -> DataFrame:
    """Count books ``kept``, ``added`` and ``dropped`` per user, and report each list's top book."""
    combined = union_by_name(
        old_recs.select(*USER_BOOK_KEY, col("score").alias("old")),
        new_recs.select(*USER_BOOK_KEY, col("score").alias("new")),
    )
    pairs = combined.groupBy(*USER_BOOK_KEY).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    in_old = col("old").isNotNull()
    in_new = col("new").isNotNull()

    def get_top_book(score_col: str) -> Column:
        sort_key = when(col(score_col).isNotNull(), struct(-col(score_col), "book_id"))
        return F.min(sort_key)["book_id"].alias(f"{score_col}_first")

    return pairs.groupBy("user_id").agg(
        count_if(in_old & in_new).cast("int").alias("kept"),
        count_if(~in_old).cast("int").alias("added"),
        count_if(~in_new).cast("int").alias("dropped"),
        get_top_book("old"),
        get_top_book("new"),
    )
