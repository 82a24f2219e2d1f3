"""A versioned Parquet table with appends and upserts that are safe across job restarts."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from shelfwise.operators.joins import (
    skew_safe_join,
    filter_by_keys,
    build_pushdown_filter,
    union_by_name,
)
from shelfwise.sources import files

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as an optional base snapshot (version 0) plus deltas (versions 1, 2, ...).

    Commits are atomic: each attempt writes to a new subfolder, then writes a commit marker that
    points to it. They are also idempotent: rewriting a committed version is a no-op, so batches can
    be replayed safely.

    Write cost scales with the size of the changes, not of the table. To limit read amplification,
    every ``merge_every``-th version also compacts the deltas since the last such version, and so on
    for each power of that number. Rows are stored sorted, so key lookups can skip unrelated data.
    Concurrent writers are not supported.

    A writer deletes its own data files once they have been compacted into a later version and
    ``history`` more versions have followed. Commit markers and files from earlier runs are kept.

    Attributes:
        key: Upsert key columns. Multiple rows may share a key.
        sorted_by: Sort column used for lookups. Defaults to the first key column.
        history: Number of later versions for which a snapshot is retained, for replays and slow
            readers.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()
    merge_every: int = 8
    sorted_by: str | None = None
    history: int = 8
    _written: dict[int, str] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if self.merge_every < 2 or self.history < 1:
            raise ValueError("merge_every must be at least 2, and history at least 1")

    def last_version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        markers = files.glob_paths(self.spark, f"{self.path}/*/{_COMMIT_MARKER}")
        return int(markers[-1].split("/")[-2]) if markers else None

    def note(self, version: int) -> dict | None:
        """Return a version's commit metadata, or None if it is not committed."""
        marker = self._marker(version)
        return marker and marker["note"]

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot or the one ``before`` a version, optionally filtered by key.

        ``keys`` must contain the table's sort column and may include other key columns.
        """
        snapshot_version = (self.last_version() or 0) if before is None else before - 1
        deltas = [
            self._scan(version) for version in self._chain(snapshot_version, after=0)
        ]
        has_base = snapshot_version >= 0 and self._marker(0)
        base_df = (
            self._scan(0)
            if has_base
            else files.empty_table(self.spark, self._stored_schema)
        )
        if keys is not None:
            lookup_cols = [name for name in self._order if name in keys.columns]
            predicate = (
                build_pushdown_filter(keys, lookup_cols[0])
                if has_base or deltas
                else lit(False)
            )
            base_df, *deltas = (
                filter_by_keys(df.filter(predicate), keys, lookup_cols)
                for df in (base_df, *deltas)
            )
        if self.key and deltas:
            changed_keys_df = union_by_name(*deltas).select(*self.key).distinct()
            base_df = skew_safe_join(
                base_df, changed_keys_df, list(self.key), "left_anti"
            )
        merged_df = union_by_name(self._newest(deltas), base_df) if deltas else base_df
        return self._conform(merged_df.filter(~col("removed"))).drop("removed")

    def initialize(self, df: DataFrame, note: dict | None = None) -> None:
        """Write the base snapshot (version 0), unless it is already committed."""
        self._commit(self._conform(df), 0, note)

    def append(self, df: DataFrame, version: int, note: dict | None = None) -> None:
        """Append rows to a table that has no key."""
        self._commit(self._conform(df), version, note)

    def upsert(
        self, df: DataFrame, version: int | None = None, clear: DataFrame | None = None
    ) -> None:
        """Replace all rows for each key in ``df``, and delete keys found only in ``clear``."""
        changes_df = self._conform(df)
        if clear is not None:
            changes_df = union_by_name(
                changes_df, clear.select(*self.key, lit(True).alias("removed"))
            )
        self._commit(
            changes_df, (self.last_version() or 0) + 1 if version is None else version
        )

    def _commit(
        self, changes_df: DataFrame, version: int, note: dict | None = None
    ) -> None:
        if self._marker(version):
            return
        if version > 1 and not self._marker(version - 1):
            raise ValueError(
                f"{self.path} lacks version {version - 1}, so {version} cannot follow"
            )
        versions_to_compact = self._chain(
            version - 1, after=version - self._span(version)
        )
        df = self._newest([changes_df, *map(self._scan, versions_to_compact)])
        folder = self._folder(version)
        marker = {"attempt": uuid.uuid4().hex, "note": note or {}}
        if self._order:
            salt = xxhash64(*df.columns)
            df = (
                df.repartitionByRange(*self._order, salt) if versions_to_compact else df
            )
            df = df.sortWithinPartitions(*self._order)
        attempt_path = f"{folder}/{marker['attempt']}"
        df.write.options(**files.SMALL_PAGES).parquet(attempt_path)
        files.write_note(self.spark, f"{folder}/{_COMMIT_MARKER}", marker)
        self._written[version] = attempt_path
        self._expire(oldest=version - self.history)

    def _expire(self, oldest: int) -> None:
        """Delete this writer's data files that no snapshot from version ``oldest`` onward needs."""
        retained = {0, *self._chain(oldest, after=0)}
        for version in [v for v in self._written if v < oldest and v not in retained]:
            files.remove_temp_folder(self.spark, self._written.pop(version))

    def _newest(self, deltas: list[DataFrame]) -> DataFrame:
        """Merge deltas, ordered newest first, keeping each key's rows from its latest delta."""
        if not self.key or len(deltas) == 1:
            return union_by_name(*deltas)
        combined_df = union_by_name(
            *(df.withColumn("age", lit(age)) for age, df in enumerate(deltas))
        )
        latest_df = combined_df.groupBy(*self.key).agg(F.min("age").alias("age"))
        return skew_safe_join(
            combined_df, latest_df, [*self.key, "age"], "left_semi"
        ).drop("age")

    def _span(self, version: int) -> int:
        """Return the number of versions whose changes are stored in this version's folder."""
        span = 1
        while version and version % (span * self.merge_every) == 0:
            span *= self.merge_every
        return span

    def _chain(self, last: int, after: int) -> list[int]:
        """List the versions, newest first, whose folders cover all changes in ``(after, last]``."""
        return (
            [last, *self._chain(last - self._span(last), after)] if last > after else []
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        columns = StructType.fromDDL(self.schema)
        typed_cols = [col(column.name).cast(column.dataType) for column in columns]
        return df.select(*typed_cols, lit(False).alias("removed"))

    def _folder(self, version: int) -> str:
        return f"{self.path}/{version:012d}"

    def _marker(self, version: int) -> dict | None:
        return files.read_json_metadata(
            self.spark, f"{self._folder(version)}/{_COMMIT_MARKER}"
        )

    def _scan(self, version: int) -> DataFrame:
        marker = self._marker(version)
        if marker is None:
            raise ValueError(f"{self.path} lacks version {version}")
        reader = self.spark.read.schema(self._stored_schema)
        return reader.parquet(f"{self._folder(version)}/{marker['attempt']}")

    @property
    def _order(self) -> list[str]:
        return [name for name in dict.fromkeys([self.sorted_by, *self.key]) if name]

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, removed boolean"
