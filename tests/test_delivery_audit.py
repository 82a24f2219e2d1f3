"""Tests for auditing multiple deliveries in one run."""

from datetime import date

from shelfwise.sources import csv_splitting
from shelfwise.streaming.audit import audit_deliveries
from tests.support import rows


def test_skips_file_splitting_when_deliveries_saturate_cores(
    spark, tmp_path, monkeypatch
):
    split_calls = []
    split = csv_splitting.cut_between_records
    monkeypatch.setattr(csv_splitting, "_SPLITS_PER_FILE", 0)
    monkeypatch.setattr(
        csv_splitting,
        "cut_between_records",
        lambda *args: split_calls.append(args) or split(*args),
    )
    landing = tmp_path / "landing"
    days = [date(2031, month, 1) for month in (1, 2, 3, 4)]
    landing.mkdir()
    for day in days:
        (landing / f"{day}.csv").write_text(
            f"User-ID,ISBN,Book-Rating\n9,A,8\n{day.month},A,8\n"
        )
    report = audit_deliveries(
        spark, str(landing), f"{tmp_path}/job", multiline=True
    ).catch_up()
    subsequent_rows = [(day, 2, 0, 0, 1, 0, 1, 0.0) for day in days[1:]]
    assert rows(report) == [(days[0], 2, 0, 0, 2, 1, 0, None), *subsequent_rows]
    assert not split_calls
