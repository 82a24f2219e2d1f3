"""Streaming jobs over requests. Each job stores its table and checkpoint under ``path``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, floor, lit, timestamp_diff

from shelfwise.functions.ratings import LIKED_THRESHOLD
from shelfwise.operators import search, serving
from shelfwise.operators.cleaning import deduplicate_events
from shelfwise.operators.joins import explode_salts, hash_salt, build_pushdown_filter
from shelfwise.operators.title_match import trigram_counts
from shelfwise.sources.files import write_lookup_table
from shelfwise.sources.scratch import materialize, scratch_path
from shelfwise.sources.stored_table import VersionedTable
from shelfwise.streaming.runner import StreamJob, append_to_files, apply_batches

RESPONSES_SCHEMA = "request_id bigint, outcome string, user_id bigint, book_ids string, list_length int"
SEARCH_RESULTS_SCHEMA = (
    "request_id bigint, outcome string, book_id bigint, title string"
)

UPTAKE_WINDOW = timedelta(hours=168)


def answer_user_requests(requests: DataFrame, recs: DataFrame, path: str) -> StreamJob:
    """Write one response per recommendation request, including rejected requests."""
    table = VersionedTable(requests.sparkSession, f"{path}/table", RESPONSES_SCHEMA)
    lookup_path = scratch_path(requests.sparkSession, "lists")
    recs_lookup = write_lookup_table(
        serving.max_score_per_pair(recs), lookup_path, *serving.USER_BOOK_KEY
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        batch_recs = recs_lookup.filter(build_pushdown_filter(batch, "user_id"))
        table.append(serving.respond_to_requests(batch, batch_recs), version)

    return apply_batches(serving.parse_user_ids(requests), process_batch, table, path)


def answer_searches(requests: DataFrame, stats: DataFrame, path: str) -> StreamJob:
    """Write the best match per title search. Invalid patterns set ``outcome`` and do not raise."""
    table = VersionedTable(
        requests.sparkSession, f"{path}/table", SEARCH_RESULTS_SCHEMA
    )
    trigrams = materialize(trigram_counts(stats))

    def process_batch(batch: DataFrame, version: int) -> None:
        table.append(search.search_targets(batch, stats, trigrams), version)

    return apply_batches(search.parse_searches(requests), process_batch, table, path)


def recommendation_uptake(
    requests: DataFrame,
    events: DataFrame,
    recs: DataFrame,
    path: str,
    window: timedelta = UPTAKE_WINDOW,
    liked_threshold: float = LIKED_THRESHOLD,
    num_salts: int = 4,
) -> StreamJob:
    """Record the recommended books that users rated within ``window`` after their request.

    The stream-stream join key is user, time bucket (``period``) and salt (``lane``), which spreads
    a user with many requests over many state keys. Each request has one bucket and one salt. Each
    event is replicated across all salts of the two buckets it can match, which is cheap because
    few events remain after filtering to recommended books.
    """

    def get_time_bucket(timestamp_col: str) -> Column:
        epoch_seconds = timestamp_diff(
            "SECOND", lit("1970-01-01").cast("timestamp_ntz"), timestamp_col
        )
        return floor(epoch_seconds / (window.total_seconds() + 1))

    salted_requests = serving.parse_user_ids(requests, "requested_at").withColumns(
        {
            "period": get_time_bucket("requested_at"),
            "lane": hash_salt(num_salts, "request_id"),
        }
    )
    recommended = materialize(recs.select(*serving.USER_BOOK_KEY).distinct())
    salted_events = (
        deduplicate_events(
            events.join(recommended, serving.USER_BOOK_KEY),
            "rated_at",
            *serving.USER_BOOK_KEY,
            "rating",
        )
        .withColumn(
            "period",
            explode(
                array(get_time_bucket("rated_at") - 1, get_time_bucket("rated_at"))
            ),
        )
        .withColumn("lane", explode_salts(num_salts))
    )
    requested_at = col("requested_at")
    in_window = col("rated_at").between(requested_at, requested_at + lit(window))
    matches = salted_requests.join(salted_events, ["user_id", "period", "lane"]).filter(
        in_window
    )
    liked = (col("rating") >= liked_threshold).alias("liked")
    return append_to_files(
        matches.select(
            "request_id", "event_id", *serving.USER_BOOK_KEY, "rating", liked
        ),
        path,
    )
