"""An append-only ISBN dictionary that keeps book ids stable across incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    struct,
    unix_date,
)

from shelfwise.jobs.activity_gate import IncrementalActivityFilter
from shelfwise.operators.activity import MIN_RATINGS
from shelfwise.operators.cleaning import clean_ratings
from shelfwise.operators.ranking import number_rows
from shelfwise.sources.scratch import materialize_with_metrics, scratch_scope
from shelfwise.sources.stored_table import VersionedTable

_DICTIONARY_SCHEMA = "isbn string, book_id bigint, assigned_on date"


def extend_book_ids(
    raw_ratings: DataFrame,
    path: str,
    min_user: int = MIN_RATINGS,
    min_item: int = MIN_RATINGS,
) -> DataFrame:
    """Assign sequential ids to new ISBNs that pass the activity filters; return the dictionary.

    A delivery is all raw rows with the same ``received_on`` date. ``raw_ratings`` may hold any
    number of complete deliveries. Loaded ones are skipped, and new ones are processed in one pass.

    Raises:
        ValueError: If a new delivery is older than one that is already loaded.
    """
    spark = raw_ratings.sparkSession
    dictionary = VersionedTable(spark, f"{path}/dictionary", _DICTIONARY_SCHEMA)
    activity_filter = IncrementalActivityFilter(
        spark, f"{path}/activity", min_user, min_item
    )
    version = dictionary.last_version() or 0
    loaded_days = [
        day for i in range(version) for day in dictionary.note(i + 1)["days"]
    ]
    received_day = unix_date("received_on")

    with scratch_scope(spark):
        new_ratings, metrics = materialize_with_metrics(
            clean_ratings(
                raw_ratings.filter(~received_day.isin(loaded_days))
            ).withColumn("step", received_day),
            days=collect_set("step"),
        )
        pending_days = sorted(metrics["days"])
        if pending_days and loaded_days and pending_days[0] < max(loaded_days):
            raise ValueError(
                "Deliveries must be loaded in the order of their received_on dates"
            )
        while pending_days:
            version += 1
            # Complete any interrupted run first, using its original deliveries.
            batch_days = activity_filter.note_of(version).get("days", pending_days)
            if batch_days != pending_days[: len(batch_days)]:
                raise ValueError(
                    "The deliveries of the run that stopped must be loaded first"
                )
            qualified_rows = activity_filter.admit(
                new_ratings.filter(col("step").isin(batch_days)),
                version,
                {"days": batch_days},
            )
            dictionary.append(
                _assign_new_ids(qualified_rows, dictionary.read()),
                version,
                {"days": batch_days},
            )
            pending_days = pending_days[len(batch_days) :]
    return dictionary.read()


def _assign_new_ids(qualified_rows: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Assign ids to new ISBNs by qualifying day, then by lowest ``src_order`` as of that day."""
    per_day = qualified_rows.groupBy("isbn", "step").agg(
        F.min("src_order").alias("src_order")
    )
    first_seen = per_day.groupBy("isbn").agg(
        F.min(struct("step", "src_order")).alias("first")
    )
    new_isbns = first_seen.join(existing_ids, "isbn", "left_anti").select(
        "isbn", "first.*"
    )
    return number_rows(new_isbns, ["step", "src_order", "isbn"], "number").select(
        "isbn",
        (col("number") + existing_ids.count()).alias("book_id"),
        date_from_unix_date(col("step").cast("int")).alias("assigned_on"),
    )
