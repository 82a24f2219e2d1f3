"""Streaming jobs over raw ratings. Each job stores its tables and checkpoint under ``path``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfwise.jobs.activity_gate import IncrementalActivityFilter
from shelfwise.operators import cleaning
from shelfwise.operators.activity import MIN_RATINGS
from shelfwise.sources.scratch import materialize
from shelfwise.sources.stored_table import VersionedTable
from shelfwise.streaming.runner import StreamJob, apply_batches

CLEAN_SCHEMA = (
    "src_order bigint, user_id bigint, isbn string, rating float, received_on date"
)
QUARANTINE_SCHEMA = (
    "src_order bigint, user_text string, isbn_text string, rating_text string, "
    "received_on date, status string, ragged_line string"
)
PREPARED_SCHEMA = (
    "src_order bigint, user_id bigint, isbn string, rating float, title string"
)


def ingest(raw: DataFrame, path: str) -> StreamJob:
    """Append valid rows to ``table`` and malformed rows, with raw values, to ``quarantine``."""
    clean_table = VersionedTable(raw.sparkSession, f"{path}/table", CLEAN_SCHEMA)
    quarantine_table = VersionedTable(
        raw.sparkSession, f"{path}/quarantine", QUARANTINE_SCHEMA
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        quarantine_table.append(cleaning.get_rejected_rows(batch), version)
        clean_table.append(cleaning.filter_by_status(batch, cleaning.CLEAN), version)

    return apply_batches(cleaning.coerce_ratings(raw), process_batch, clean_table, path)


def prepare(
    raw: DataFrame,
    books: DataFrame,
    path: str,
    min_user: int = MIN_RATINGS,
    min_item: int = MIN_RATINGS,
) -> StreamJob:
    """Incrementally filter ratings by activity and join titles, matching a full batch run.

    A row is buffered until both its user and its ISBN meet the activity thresholds.
    """
    table = VersionedTable(raw.sparkSession, f"{path}/table", PREPARED_SCHEMA)
    activity_filter = IncrementalActivityFilter(
        raw.sparkSession, f"{path}/activity", min_user, min_item
    )
    titles = materialize(cleaning.catalog_titles(books))

    def process_batch(batch: DataFrame, version: int) -> None:
        eligible = activity_filter.admit(
            batch.withColumn("step", lit(version)), version
        )
        table.append(eligible.join(titles, "isbn"), version)

    return apply_batches(cleaning.clean_ratings(raw), process_batch, table, path)
