"""Jobs that export, repair or refresh recommendations for serving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwise.model.factors import FactorModel
from shelfwise.model.scoring import recommend_top_k
from shelfwise.operators import serving
from shelfwise.operators.cleaning import usable_events
from shelfwise.operators.joins import filter_by_keys
from shelfwise.operators.ranking import DEFAULT_TOP_N
from shelfwise.sources import csv_files, files
from shelfwise.sources.scratch import materialize
from shelfwise.sources.stored_table import VersionedTable

_RECOMMENDATIONS_SCHEMA = (
    "user_id bigint, pos int, book_id bigint, score double, refreshed boolean"
)


def export_recommendations(
    model: FactorModel,
    ratings: DataFrame,
    output_path: str,
    k: int = DEFAULT_TOP_N,
    unseen_only: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Overwrite the CSV export with each user's top-k books, using titles from ``ratings``."""
    recs = materialize(
        recommend_top_k(model, k=k, seen=ratings if unseen_only else None)
    )
    recs_with_titles = serving.attach_titles(recs, ratings, stored=True)
    return csv_files.write_recommendations(recs_with_titles, output_path, single_file)


def repair_export(
    spark: SparkSession, recommendations_path: str, output_path: str
) -> DataFrame:
    """Deduplicate and re-rank an export, reporting each user-book pair's count as ``copies``."""
    files.require_disjoint_paths(spark, output_path, [recommendations_path])
    recs = csv_files.read_recommendations(spark, recommendations_path)
    ranked = serving.rank_recommendations(
        materialize(serving.dedupe_recommendations(recs))
    )
    csv_files.write_recommendations(ranked, output_path)
    return ranked.select(*serving.USER_BOOK_KEY, "pos", "score", "title", "copies")


def refresh_recommendations(
    model: FactorModel,
    events: DataFrame,
    table_path: str,
    export: DataFrame,
    k: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Upsert recommendations for users with rating events, excluding the books they just rated.

    The first run initializes the table from ``export``. Each run's updates commit atomically.
    """
    table = VersionedTable(
        events.sparkSession, table_path, _RECOMMENDATIONS_SCHEMA, key=("user_id",)
    )
    if table.last_version() is None:
        initial_recs = serving.rank_recommendations(
            materialize(serving.max_score_per_pair(export))
        )
        table.initialize(initial_recs.withColumn("refreshed", lit(False)))
    valid_events = usable_events(events)
    user_factors = materialize(filter_by_keys(model.users, valid_events, "user_id"))
    recs = recommend_top_k(
        FactorModel(user_factors, model.books), k=k, seen=valid_events
    )
    table.upsert(recs.withColumn("refreshed", lit(True)), clear=user_factors)
    return table.read()
