"""Stateful activity filters for incremental loads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from shelfwise.operators.joins import skew_safe_join, union_by_name
from shelfwise.sources.scratch import materialize
from shelfwise.sources.stored_table import VersionedTable

_ROW_COLUMNS = ["src_order", "user_id", "isbn", "rating", "step"]
_STATE_LOG_SCHEMA = "src_order bigint, user_id bigint, isbn string, rating float, step bigint, opens boolean"


@dataclass(frozen=True)
class MinCountFilter:
    """Buffers each key's rows until their count reaches ``minimum``, then emits all of its rows.

    Counts never decrease, so the state log (``ledger``) is append-only. Per key, it holds fewer
    than ``minimum`` buffered rows, plus one ``opens`` marker once the key qualifies. Emitted rows
    are never stored or read again.
    """

    ledger: VersionedTable
    key: str
    minimum: int

    def admit(
        self, batch: DataFrame, version: int, metadata: dict | None = None
    ) -> DataFrame:
        """Return the new and buffered rows that pass in this version. Idempotent per version.

        ``step`` is a row's arrival step on input and the step at which it passed on output. One
        version may span multiple steps, with the same result as processing them one at a time.
        """
        key, is_marker = self.key, col("opens")
        state = self.ledger.read(before=version, keys=batch)
        pending = skew_safe_join(batch, state.filter(is_marker), key, "left_anti")
        buffered = (
            state.filter(~is_marker)
            .join(state.filter(is_marker), key, "left_anti")
            .select(*_ROW_COLUMNS)
        )

        step_counts = pending.unionByName(buffered).groupBy(key, "step").count()
        running_count = F.sum("count").over(Window.partitionBy(key).orderBy("step"))
        qualifying_steps = step_counts.withColumn("so_far", running_count).filter(
            col("so_far") >= self.minimum
        )
        newly_qualified = materialize(
            qualifying_steps.groupBy(key).agg(F.min("step").alias("step"))
        )
        to_buffer = pending.join(newly_qualified, key, "left_anti").withColumn(
            "opens", lit(False)
        )
        state_updates = union_by_name(
            to_buffer, newly_qualified.withColumn("opens", lit(True))
        )
        self.ledger.append(state_updates, version, metadata)

        qualified_keys = (
            state.filter(is_marker)
            .select(key, "step")
            .union(newly_qualified)
            .toDF(key, "opened")
        )
        qualified_rows = skew_safe_join(
            batch.unionByName(buffered), qualified_keys, key
        )
        return qualified_rows.withColumn("step", greatest("step", "opened")).select(
            *_ROW_COLUMNS
        )


class IncrementalActivityFilter:
    """Applies the user filter and then the ISBN filter, persisting their state under ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, min_user: int, min_item: int
    ) -> None:
        user_state, isbn_state = (
            VersionedTable(spark, f"{path}/{name}", _STATE_LOG_SCHEMA, sorted_by=key)
            for name, key in (("users", "user_id"), ("isbns", "isbn"))
        )
        self._users = MinCountFilter(user_state, "user_id", min_user)
        self._isbns = MinCountFilter(isbn_state, "isbn", min_item)

    def note_of(self, version: int) -> dict:
        """Return the metadata of a started (possibly incomplete) version, or an empty dict."""
        return self._users.ledger.note(version) or {}

    def admit(
        self, batch: DataFrame, version: int, metadata: dict | None = None
    ) -> DataFrame:
        """Process cleaned rows with a ``step`` column and return all that newly pass both filters."""
        active_user_rows = materialize(
            self._users.admit(batch.select(*_ROW_COLUMNS), version, metadata)
        )
        return self._isbns.admit(active_user_rows, version)
