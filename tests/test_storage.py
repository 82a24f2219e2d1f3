"""Tests for versioned tables, saved models and scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import xxhash64

from shelfwise.model.factors import FactorModel
from shelfwise.sources import files, schemas
from shelfwise.sources.scratch import (
    IterationScratch,
    materialize,
    scratch_path,
    scratch_scope,
)
from shelfwise.sources.stored_table import VersionedTable
from tests.support import rows, stop_before, table

SCHEMA = "key long, value string"


def make_factor_model(spark, users, books=((1, [1.0, 2.0]),)):
    return FactorModel(
        table(spark, schemas.USER_FACTORS, users),
        table(spark, schemas.BOOK_FACTORS, books),
    )


def test_upsert_replaces_all_rows_for_key_across_compactions(spark, tmp_path):
    target = VersionedTable(spark, str(tmp_path), SCHEMA, ("key",), merge_every=2)
    assert rows(target.read()) == []
    expected = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, "d")]
    target.initialize(table(spark, SCHEMA, expected))
    steps = [
        ([(1, "x"), (5, "e")], 2),
        ([(1, "y"), (1, "z")], 5),
        ([(2, "w")], 3),
        ([(5, None)], 5),
    ]
    for changes, deleted_key in steps:
        target.upsert(
            table(spark, SCHEMA, changes),
            clear=table(spark, "key long", [(deleted_key,)]),
        )
        replaced_keys = {deleted_key, *(key for key, _ in changes)}
        expected = sorted(
            [row for row in expected if row[0] not in replaced_keys] + changes
        )
        assert rows(target.read()) == expected
    assert {int(path.split("/")[-3]) for path in target.read().inputFiles()} == {0, 4}
    assert rows(target.read(keys=table(spark, "key long", [(3,), (4,)]))) == [(4, "d")]
    assert rows(target.read(before=2)) == [(1, "x"), (3, "c"), (4, "d"), (5, "e")]


def test_append_is_idempotent_and_visible_only_after_commit(
    spark, tmp_path, monkeypatch
):
    target = VersionedTable(spark, str(tmp_path), SCHEMA, merge_every=2)
    target.append(table(spark, SCHEMA, [(1, "a")]), 1)
    with stop_before(monkeypatch, files, "write_note", lambda *_: True):
        target.append(table(spark, SCHEMA, [(2, "lost")]), 2)
    assert rows(target.read()) == [(1, "a")]
    for _ in range(2):
        target.append(table(spark, SCHEMA, [(2, "b")]), 2)
    assert rows(target.read()) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError, match="lacks version 3"):
        target.append(table(spark, SCHEMA, []), 4)


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path):
    previous_writer, writer = (
        VersionedTable(spark, str(tmp_path), "id long", merge_every=2, history=1)
        for _ in range(2)
    )
    previous_writer.append(spark.range(1, 2), 1)
    for version in range(2, 8):
        writer.append(spark.range(version, version + 1), version)
        assert rows(writer.read(before=version)) == rows(spark.range(1, version))
    assert {int(path.parts[-3]) for path in tmp_path.glob("*/*/*.parquet")} == {
        1,
        4,
        6,
        7,
    }
    writer.append(spark.range(100), 3)
    assert rows(writer.read()) == rows(spark.range(1, 8))


def count_scanned_rows(df):
    """Collect the DataFrame and return the number of rows output by its Parquet scans."""

    def sum_scan_rows(node):
        if "QueryStage" in node.nodeName():
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        children = node.children()
        return sum(sum_scan_rows(children.apply(i)) for i in range(children.size()))

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan().executedPlan())


def test_key_lookup_scan_stays_bounded_as_history_grows(spark, tmp_path):
    history = VersionedTable(
        spark, str(tmp_path), "key long", merge_every=2, sorted_by="key"
    )
    keys_df = spark.range(12).select(xxhash64("id").alias("key"))
    scanned_row_counts = []
    for version in range(1, 9):
        batch_df = spark.range((version - 1) * 60_000, version * 60_000)
        history.append(batch_df.select(xxhash64("id").alias("key")), version)
        if version in (2, 8):
            assert rows(history.read(keys=keys_df)) == rows(keys_df)
            scanned_row_counts.append(count_scanned_rows(history.read(keys=keys_df)))
    assert 0 < min(scanned_row_counts) and max(scanned_row_counts) <= 12 * 2_000


def test_iteration_deletes_scratch_files_from_previous_iteration(spark):
    iteration_scratch = IterationScratch(spark)
    dfs = [spark.range(3)]
    for _ in range(3):
        with iteration_scratch.next():
            dfs.append(materialize(dfs[-1]))
    assert [bool(files.glob_paths(spark, df.inputFiles()[0])) for df in dfs[1:]] == [
        0,
        0,
        1,
    ]


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def write_scratch_file():
        return Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file:"))

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_file = write_scratch_file()
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "rows")
