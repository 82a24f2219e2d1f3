"""Tests for Arrow batch size limits and batch coalescing."""

import pyarrow as pa

from shelfwise.llm.documents import read_table
from shelfwise.llm.kernels import words
from tests import support
from tests.llm.corpus import documents


def test_coalesce_batches_preserves_rows_and_order(monkeypatch):
    monkeypatch.setattr(words, "LARGE_BATCH_BYTES", 2_500)
    texts = [letter * 1_000 for letter in "abcd"] + ["e" * 9_000, ""]
    coalesced = words.coalesce_batches(
        pa.record_batch({"text": [text]}) for text in texts
    )
    assert [batch["text"].to_pylist() for batch in coalesced] == [
        texts[:3],
        texts[3:5],
        texts[5:],
    ]
    assert not list(words.coalesce_batches([]))


def test_read_table_limits_arrow_batch_size_for_long_texts(spark, tmp_path):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    documents(spark, ["word " * 20_000] * 120).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    docs = read_table(spark, tmp_path, "documents")
    row_counts, byte_sizes = zip(
        *docs.mapInArrow(measure_batches, "rows bigint, bytes bigint").collect()
    )
    assert sum(row_counts) == 120
    assert max(byte_sizes) < 4 << 20


def test_read_table_preserves_configured_batch_size(spark, tmp_path):
    key = "spark.sql.parquet.columnarReaderBatchSize"
    documents(spark, ["word"]).write.parquet(f"{tmp_path}/documents.parquet")
    with support.settings(spark, {key: "7"}):
        read_table(spark, tmp_path, "documents")
        assert spark.conf.get(key) == "7"
