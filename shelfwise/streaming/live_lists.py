"""Incremental recommendation updates from new ratings, without retraining the model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.model.als import solve_side
from shelfwise.model.settings import AlsSettings
from shelfwise.operators.cleaning import to_model_input
from shelfwise.operators.ranking import DEFAULT_TOP_N
from shelfwise.operators.serving import USER_BOOK_KEY
from shelfwise.operators.vector_search import top_k_by_dot
from shelfwise.sources import schemas
from shelfwise.sources.scratch import materialize
from shelfwise.sources.stored_table import VersionedTable
from shelfwise.streaming.ratings import get_latest_ratings
from shelfwise.streaming.runner import StreamJob, apply_batches

RECOMMENDATIONS_SCHEMA = (
    "user_id bigint, pos int, book_id bigint, score double, ratings bigint"
)
USER_VECTORS_SCHEMA = "user_id bigint, features array<double>, ratings bigint"


def live_recommendations(
    events: DataFrame,
    ratings: DataFrame,
    book_factors: DataFrame,
    path: str,
    k: int = DEFAULT_TOP_N,
    reg: float = AlsSettings.reg,
) -> StreamJob:
    """Maintain the ``vectors`` table and the top ``k`` unrated books for users with new ratings.

    The latest event for a user-book pair overrides its rows in ``ratings``. For each micro-batch,
    the affected users' factors are solved exactly from all their current ratings with
    ``book_factors`` held fixed, and all their recommendations are replaced in one commit.
    """
    spark = events.sparkSession
    user_key = ("user_id",)
    ratings_table = VersionedTable(
        spark, f"{path}/ratings", schemas.HOLDOUT_RATINGS, tuple(USER_BOOK_KEY)
    )
    vectors_table = VersionedTable(
        spark, f"{path}/vectors", USER_VECTORS_SCHEMA, user_key
    )
    recs_table = VersionedTable(
        spark, f"{path}/table", RECOMMENDATIONS_SCHEMA, user_key
    )
    ratings_table.initialize(to_model_input(ratings))

    def process_batch(batch: DataFrame, version: int) -> None:
        ratings_table.upsert(batch, version)
        user_ratings = materialize(
            ratings_table.read(version + 1, keys=batch.select("user_id"))
        )
        user_factors = materialize(solve_side("user", user_ratings, book_factors, reg))
        vectors_table.upsert(user_factors, version)
        recs = top_k_by_dot(user_factors, book_factors, k, user_ratings).join(
            user_factors.drop("features"), "user_id"
        )
        recs_table.upsert(recs, version, clear=user_factors)

    return apply_batches(
        get_latest_ratings(events), process_batch, recs_table, path, "update"
    )
