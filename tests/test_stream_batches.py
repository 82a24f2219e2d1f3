"""Tests that a micro-batch of non-splittable files uses all cores."""

from shelfwise.sources import csv_files, files
from shelfwise.sources.stored_table import VersionedTable
from shelfwise.streaming import deliveries


def test_micro_batch_includes_one_large_multiline_file_per_core(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "_BATCH_BYTES_PER_CORE", 100)
    landing_dir = tmp_path / "landing"
    num_cores = spark.sparkContext.defaultParallelism
    landing_dir.mkdir()
    for user in range(num_cores):
        (landing_dir / f"{user}.csv").write_text(
            "User-ID,ISBN,Book-Rating\n" + f"{user},A,8\n" * 100
        )
    raw_df = csv_files.stream_raw_ratings(spark, str(landing_dir), multiline=True)
    assert (
        deliveries.ingest(raw_df, f"{tmp_path}/job").catch_up().count()
        == 100 * num_cores
    )
    assert (
        VersionedTable(
            spark, f"{tmp_path}/job/table", deliveries.CLEAN_SCHEMA
        ).last_version()
        == 1
    )
