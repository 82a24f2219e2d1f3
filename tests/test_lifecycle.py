"""Tests for operational jobs: training, promotion, imports and delivery audits."""

from datetime import date

import numpy as np
import pytest

from shelfwise.jobs.ingest import import_ratings
from shelfwise.plans import training
from shelfwise.sources import files
from shelfwise.sources.stored_table import VersionedTable
from shelfwise.streaming import audit
from tests.support import rows, stop_before, table


def test_import_quarantines_invalid_rows_with_raw_text(spark, tmp_path):
    csv_text = 'title,rating,bookId,userId\n"A\nB",0,2.0,1\nC, D,5,2,1\nE,good,2.5,1\n'
    (tmp_path / "in.csv").write_text(csv_text)
    import_ratings(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out")
    loaded_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/out/table={name}")
        for name in ("loaded", "quarantine")
    )
    assert rows(loaded_df, "user_id", "book_id", "rating", "title") == [
        (1, 2, 0.0, "A\nB")
    ]
    assert rows(quarantine_df, "status", "book_text", "rating_text", "ragged_line") == [
        ("incomplete", "2.5", "good", None),
        ("ragged", None, None, "C, D,5,2,1"),
    ]


def test_late_delivery_updates_audit_of_subsequent_dates(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def deliver_and_audit(file_name, content):
        (landing_dir / file_name).write_text(content)
        return run_audit()

    def run_audit():
        return rows(
            audit.audit_deliveries(
                spark, str(landing_dir), f"{tmp_path}/job"
            ).catch_up()
        )

    june, may = date(2031, 6, 1), date(2031, 5, 1)
    csv_text = "User-ID,ISBN,Book-Rating\n7,A,8\n07,A,8\n8,B,2\n8,C,0\n9,A,7,5\n"
    assert deliver_and_audit("2031-06-01.csv", csv_text) == [
        (june, 3, 1, 1, 2, 2, 0, None)
    ]
    (landing_dir / "2031-05-01 [1].csv").write_text("User-ID,ISBN,Book-Rating\n5,A,4\n")
    with stop_before(
        monkeypatch, files, "write_note", lambda _, path, metadata: "/tallies/" in path
    ):
        deliver_and_audit("2031-05-01.csv", "Book-Rating,ISBN,User-ID\n4,A,7\n")
    assert run_audit() == [
        (may, 2, 0, 0, 2, 1, 0, None),
        (june, 3, 1, 1, 1, 1, 2, pytest.approx(2 / 3)),
    ]
    quarantine_df = VersionedTable(
        spark, f"{tmp_path}/job/quarantine", audit.QUARANTINE_SCHEMA
    ).read()
    assert rows(quarantine_df, "received_on", "ragged_line") == [(june, "9,A,7,5")]
    with pytest.raises(Exception, match="lacks required columns: ISBN"):
        deliver_and_audit("2031-07-01.csv", "User-ID,Book-Rating\n1,1\n")
