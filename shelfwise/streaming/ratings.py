"""Streaming jobs over rating events. Each job stores its tables and checkpoint under ``path``.

Events are deduplicated and attributed to their event date, no matter how late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    sqrt,
    struct,
    to_date,
    try_divide,
)
from pyspark.sql.types import StructType

from shelfwise.functions.ratings import finite_or_null
from shelfwise.model.factors import FactorModel
from shelfwise.model.scoring import with_predictions
from shelfwise.operators.cleaning import deduplicate_events
from shelfwise.operators.joins import filter_by_keys, union_by_name
from shelfwise.operators.popularity import BOOK_KEY, titled
from shelfwise.operators.ranking import DEFAULT_TOP_N, top_per_group
from shelfwise.operators.reports import total
from shelfwise.operators.serving import USER_BOOK_KEY
from shelfwise.sources.scratch import materialize, scratch_scope
from shelfwise.sources.stored_table import VersionedTable
from shelfwise.streaming.runner import StreamJob, apply_batches

_STATS_SCHEMA = (
    "rated_by_users bigint, avg_rating double, rating_sum double, ratings bigint"
)
LATEST_RATINGS_SCHEMA = (
    "user_id bigint, book_id bigint, event_id bigint, rating float, versions bigint"
)
LEADERBOARD_SCHEMA = (
    "rated_on date, pos int, book_id bigint, rated_by_users bigint, avg_rating double"
)
ERROR_METRICS_SCHEMA = (
    "rated_on date, usable_events bigint, scored_events bigint, rmse double, mae double, "
    "squared_error double, absolute_error double"
)


def latest_ratings(events: DataFrame, path: str) -> StreamJob:
    """Maintain the latest rating and the ``versions`` count for each user-book pair."""
    table = VersionedTable(
        events.sparkSession,
        f"{path}/table",
        LATEST_RATINGS_SCHEMA,
        tuple(USER_BOOK_KEY),
    )
    return apply_batches(
        get_latest_ratings(events), table.upsert, table, path, "update"
    )


def get_latest_ratings(events: DataFrame) -> DataFrame:
    """Return the latest rating per user-book pair. Update mode emits only each batch's pairs."""
    return (
        deduplicate_events(events, "rated_at", *USER_BOOK_KEY, "rating")
        .groupBy(*USER_BOOK_KEY)
        .agg(
            F.max(struct("rated_at", "event_id", "rating")).alias("latest"),
            count("*").alias("versions"),
        )
        .select(*USER_BOOK_KEY, "latest.*", "versions")
    )


def book_stats(events: DataFrame, ratings: DataFrame, path: str) -> StreamJob:
    """Maintain each book's distinct rater count and mean rating over ``ratings`` plus events."""
    stats = _RunningStats(events.sparkSession, path, "book_id bigint, title string")
    if stats.table.last_version() is None:
        with scratch_scope(events.sparkSession):
            stats.add(titled(ratings), version=0)
    unique_events = deduplicate_events(titled(events), *BOOK_KEY, "user_id", "rating")
    return apply_batches(unique_events, stats.add, stats.table, path)


def daily_popular_books(
    events: DataFrame, path: str, n: int = DEFAULT_TOP_N
) -> StreamJob:
    """Maintain each day's ``n`` most rated books, updating past leaderboards for late events."""
    stats = _RunningStats(
        events.sparkSession, f"{path}/books", "rated_on date, book_id bigint"
    )
    leaderboards = VersionedTable(
        events.sparkSession, f"{path}/table", LEADERBOARD_SCHEMA, ("rated_on",)
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        updated_stats = stats.add(batch, version)
        # Counts never decrease, so a book can enter a leaderboard only in a batch that updates it.
        existing = leaderboards.read(version, keys=updated_stats)
        unchanged = existing.join(updated_stats, ["rated_on", "book_id"], "left_anti")
        candidates = union_by_name(updated_stats, unchanged.drop("pos"))
        order_by = [desc("rated_by_users"), "book_id"]
        leaderboards.upsert(
            top_per_group(candidates, ["rated_on"], order_by, n), version
        )

    return apply_batches(
        _deduplicate_daily_events(events), process_batch, leaderboards, path
    )


def model_error(events: DataFrame, model: FactorModel, path: str) -> StreamJob:
    """Maintain daily coverage and error metrics for a fixed model on incoming ratings."""
    table = VersionedTable(
        events.sparkSession, f"{path}/table", ERROR_METRICS_SCHEMA, ("rated_on",)
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        batch_model = FactorModel(
            filter_by_keys(model.users, batch, "user_id"),
            filter_by_keys(model.books, batch, "book_id"),
            model.rank,
        )
        error = col("prediction") - col("rating")
        increments = with_predictions(batch_model, batch).select(
            "rated_on",
            lit(1).alias("usable_events"),
            error.isNotNull().cast("int").alias("scored_events"),
            F.pow(error, 2).alias("squared_error"),
            F.abs(error).alias("absolute_error"),
        )
        daily_metrics = _accumulate_totals(
            table, version, batch, increments
        ).withColumns(
            {
                "rmse": sqrt(try_divide("squared_error", "scored_events")),
                "mae": try_divide("absolute_error", "scored_events"),
            }
        )
        table.upsert(daily_metrics, version)

    return apply_batches(_deduplicate_daily_events(events), process_batch, table, path)


class _RunningStats:
    """Exact distinct rater count and mean rating per key in ``table``, plus seen-rater state."""

    def __init__(self, spark: SparkSession, path: str, key_schema: str) -> None:
        key_cols = tuple(StructType.fromDDL(key_schema).names)
        self._raters = VersionedTable(
            spark,
            f"{path}/raters",
            f"{key_schema}, user_id bigint",
            sorted_by="user_id",
        )
        self.table = VersionedTable(
            spark, f"{path}/table", f"{key_schema}, {_STATS_SCHEMA}", key_cols
        )

    def add(self, batch: DataFrame, version: int) -> DataFrame:
        """Merge a batch into the totals and return updated statistics for the affected keys."""
        rater_key = [*self.table.key, "user_id"]
        rating = finite_or_null(col("rating"))
        seen_raters = filter_by_keys(
            self._raters.read(version, keys=batch), batch, rater_key
        )
        seen_raters = seen_raters.withColumn("known", lit(1))
        is_new_rater = col("user_id").isNotNull() & (count("known") == 0)
        rater_stats = materialize(
            union_by_name(batch, seen_raters)
            .groupBy(*rater_key)
            .agg(
                is_new_rater.cast("int").alias("rated_by_users"),
                F.sum(rating).alias("rating_sum"),
                count(rating).alias("ratings"),
            )
        )
        self._raters.append(rater_stats.filter("rated_by_users = 1"), version)
        totals = _accumulate_totals(
            self.table, version, batch, rater_stats.drop("user_id")
        )
        updated_stats = materialize(
            totals.withColumn("avg_rating", try_divide("rating_sum", "ratings"))
        )
        self.table.upsert(updated_stats, version)
        return updated_stats


def _deduplicate_daily_events(events: DataFrame) -> DataFrame:
    dated_events = events.withColumn("rated_on", to_date("rated_at"))
    return deduplicate_events(dated_events, "rated_on", *USER_BOOK_KEY, "rating")


def _accumulate_totals(
    table: VersionedTable, version: int, batch: DataFrame, increments: DataFrame
) -> DataFrame:
    """Add ``increments`` to the totals stored before ``version``, for each key in the batch."""
    existing = table.read(version, keys=batch).select(*increments.columns)
    sum_exprs = [
        total(name).alias(name) for name in increments.columns if name not in table.key
    ]
    return increments.union(existing).groupBy(*table.key).agg(*sum_exprs)
