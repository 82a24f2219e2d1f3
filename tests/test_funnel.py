"""Tests for the preparation funnel on data skewed toward one ISBN."""

from pyspark.sql.functions import input_file_name

from shelfwise.operators import audits
from shelfwise.sources.scratch import materialize
from tests.support import rows, table


def test_hot_key_is_split_across_tasks_and_counted_once(spark, monkeypatch):
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(audits, "materialize", materialize_spy)
    monkeypatch.setattr(audits, "_TASK_ROWS", 40)
    monkeypatch.setattr(audits, "_LANE_ROWS", 10)
    records = [
        (str(user), isbn, "7")
        for user in range(100)
        for isbn in ("best", f"own {user}")
    ]
    records += [("0", "untitled", "7")] * 30 + [
        ("100", "best", "7"),
        ("101", "seen", "0"),
    ]
    raw = table(
        spark,
        "user_id string, isbn string, rating string",
        [*records, ("x", None, "7")],
    )
    books = table(spark, "isbn string, title string", [("best", "Best")])
    assert list(map(tuple, audits.preparation_funnel(books, raw, 2, 2).collect())) == [
        ("raw", 233, 102, 103),
        ("parsed", 232, 102, 103),
        ("clean", 231, 101, 102),
        ("active", 230, 100, 102),
        ("popular", 130, 100, 2),
        ("titled", 100, 100, 1),
    ]
    rows_per_task = (
        materialized[-1].filter("isbn = 'best'").groupBy(input_file_name()).count()
    )
    assert max(rows(rows_per_task, "count")) < (60,)
