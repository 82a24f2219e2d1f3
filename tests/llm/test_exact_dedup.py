"""Tests for exact deduplication: the binary fuse filter, snapshots and canonical row selection."""

import dataclasses

import duckdb
import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from shelfwise.llm import exact_dedup, queries
from shelfwise.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    group_exact_duplicates,
    ingest_batch,
)
from shelfwise.llm.kernels.binary_fuse import build_filter
from tests.llm.corpus import documents
from tests.support import assert_tables_equal, rows, table


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1_000, 200_000])
def test_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63 - 1, size + 200_000)
    fuse_filter = build_filter(np.repeat(keys[:size], 2))
    assert fuse_filter.contains(keys[:size]).all()
    assert fuse_filter.contains(keys[size:]).sum() < 15
    assert size < 200_000 or len(fuse_filter.cells) < 1.2 * size


def test_query_matches_reference_sql(spark, folders):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folders['small']}/documents.parquet'"
        )
        expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_tables_equal(
        queries.exact_duplicate_groups(spark, folders["small"]).toArrow(), expected
    )


@pytest.mark.parametrize("batches", [1, 3])
def test_keeps_longest_duplicate_regardless_of_batch_count(spark, batches, monkeypatch):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_TASK", 1)
    texts = ["ab", "Ab", "a b", "c", "a\xa0b", "c", "a\v\f\r\nb", "\ta  b "]
    actual = rows(
        group_exact_duplicates(documents(spark, texts), batches),
        "doc_id",
        "keep_id",
        "group_size",
    )
    assert [row[1:] for row in actual] == [
        (6, 4),
        (1, 1),
        (6, 4),
        (3, 2),
        (4, 1),
        (3, 2),
        (6, 4),
        (6, 4),
    ]


def test_deduplicates_new_batch_against_stored_snapshots(spark, tmp_path):
    first_path, second_path = (str(tmp_path / name) for name in "ab")
    ingest_batch(documents(spark, {7: "salt", 8: "s alt"}), path=first_path)
    snapshots = [Snapshot.load(spark, first_path)]
    ingest_batch(documents(spark, {1: "salt", 2: "road"}), snapshots, second_path)
    snapshots.append(Snapshot.load(spark, second_path))
    assert [rows(snapshot.entries, "doc_id") for snapshot in snapshots] == [
        [(7,)],
        [(2,)],
    ]
    actual = ingest_batch(
        documents(spark, {3: "ro ad", 4: "salt\n", 5: "sea", 6: "sea"}), snapshots
    )
    assert rows(actual, "doc_id", "first_id") == [(3, 2), (4, 7), (5, 5), (6, 5)]
    with pytest.raises(AnalysisException, match="already exists"):
        ingest_batch(documents(spark, ["sea"]), path=first_path)
    with pytest.raises(FileNotFoundError):
        Snapshot.load(spark, str(tmp_path))


def test_hash_collision_is_not_treated_as_duplicate(spark, tmp_path):
    ingest_batch(documents(spark, {1: "salt"}), path=str(tmp_path))
    snapshot = Snapshot.load(spark, str(tmp_path))
    # Corrupt the stored text to simulate a hash collision.
    corrupted = snapshot.entries.withColumn("content", lit(b"road"))
    actual = ingest_batch(
        documents(spark, {2: "salt"}),
        [dataclasses.replace(snapshot, entries=corrupted)],
    )
    assert rows(actual, "first_id") == [(2,)]


def test_handles_edge_case_rows(odd):
    large_id = 2**62
    assert rows(group_exact_duplicates(odd), "doc_id", "keep_id", "group_size") == [
        (None, None, 1),
        (-large_id, -large_id, 2),
        (1, 3, 3),
        (2, 3, 3),
        (3, 3, 3),
        (4, 4, 2),
        (4, 4, 2),
        (5, 5, 1),
        (5, 5, 1),
        (large_id, -large_id, 2),
    ]
    deduplicated = drop_exact_duplicates(odd)
    assert deduplicated.columns == odd.columns
    assert rows(deduplicated, "doc_id") == [
        (None,),
        (-large_id,),
        (3,),
        (4,),
        (5,),
        (5,),
    ]
    assert rows(deduplicated.filter("doc_id = 5"), "text") == [("one",), ("other",)]


def test_counts_repeated_and_null_ids_and_drops_only_duplicate_texts(spark):
    records = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "b "),
        (None, "a"),
        (None, "c"),
        (None, "c"),
    ]
    records += [(3, "d"), (None, " d"), (4, "e"), (4, "e "), (4, "f")]
    docs = table(spark, "doc_id bigint, text string", records)
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_tables_equal(group_exact_duplicates(docs).toArrow(), expected)
    assert rows(drop_exact_duplicates(docs)) == [
        (None, " d"),
        (None, "c"),
        (1, "a"),
        (2, "b "),
        (4, "e "),
        (4, "f"),
    ]


def test_handles_empty_input(empty):
    assert group_exact_duplicates(empty).isEmpty()
