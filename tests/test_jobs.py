"""Tests for batch job entry points, error handling and recovery after an interruption."""

import logging
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit, month

from shelfwise import cli
from shelfwise.jobs.book_ids import extend_book_ids
from shelfwise.jobs.export import refresh_recommendations, repair_export
from shelfwise.jobs.ingest import ingest_raw_ratings
from shelfwise.jobs.prepare import prepare
from shelfwise.jobs.update_model import fold_in_new_entities, refit
from shelfwise.model.factors import FactorModel
from shelfwise.model.scoring import predict_ratings
from shelfwise.operators.preparation import NoRatingsLeftError
from shelfwise.plans import preparation_sql
from shelfwise.plans.training import split_ratings_random
from shelfwise.sources import files, schemas
from shelfwise.sources.stored_table import VersionedTable
from shelfwise.sources.tables import Tables
from shelfwise.streaming import deliveries
from tests import awkward_tables
from tests.support import assert_tables_equal, rows, run_sql, stop_before, table

# Synthetic test data, including malformed rows.
CATALOG_CSV = (
    "ISBN,Book-Title,Book-Author\n0A,Alpha,X\n0B,Beta,Y\n0B,Beta II,Y\n0C,Gamma,Z\n"
)
RAW_RATINGS_CSV = """User-ID,ISBN,Book-Rating
1,0X,7
1,0B,9
1,0A,8
2,0A,10
2,0X,6
3,0B,5
3,0C,4
4,0C,9
4,0A,0
5,0A,3
5,0A,5
6,0B,oops
6,0A,7
,0A,8
"""
PREPARED_CSV = """userId,bookId,rating,title
1,1,9,Red Fox
1,1,8,Red Fox
2,1,8,Red Fox
3,1,7,Red Fox
1,2,10,red sky
2,2,4,red sky
1,3,8,Blue Sea
2,3,9,Blue Sea
4,5,5,Grey (II)
"""
EXPORT_CSV = "book_id,user_id,score,title\n3,7,6.5,Blue Sea\n1,7,8.25,Red Fox\n1,7,8.25,Red Fox\n"


@pytest.fixture
def raw_files(tmp_path):
    (tmp_path / "books.csv").write_text(CATALOG_CSV)
    (tmp_path / "ratings.csv").write_text(RAW_RATINGS_CSV)
    return f"{tmp_path}/books.csv", f"{tmp_path}/ratings.csv"


@pytest.fixture
def awkward(spark, folders):
    return Tables(spark, folders["awkward"])


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test session and returns the exit code and output."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return cli.main([*args, *flags]), "".join(capsys.readouterr())

    return run_cli


def test_prepare_filters_once_and_assigns_ids_before_dropping_untitled_books(
    spark, raw_files, tmp_path
):
    prepared = prepare(spark, *raw_files, f"{tmp_path}/out", min_user=2, min_item=2)
    assert prepared.rows == 6
    with pytest.raises(NoRatingsLeftError):
        prepare(spark, *raw_files, f"{tmp_path}/out")
    with pytest.raises(ValueError, match="would overwrite"):
        prepare(spark, *raw_files, str(tmp_path), min_user=2, min_item=2)
    assert rows(prepared.ratings) == [
        (1, 2, 9, "Beta"),
        (1, 3, 8, "Alpha"),
        (2, 3, 10, "Alpha"),
        (3, 2, 5, "Beta"),
        (5, 3, 3, "Alpha"),
        (5, 3, 5, "Alpha"),
    ]


def test_invalid_rows_are_quarantined_with_raw_text(spark, raw_files, tmp_path):
    ingest_raw_ratings(spark, raw_files[1], f"{tmp_path}/out")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/table=quarantine")
    assert rows(
        quarantine_df, "src_order", "user_text", "isbn_text", "rating_text", "status"
    ) == [
        (12, "6", "0B", "oops", "bad_rating"),
        (14, None, "0A", "8", "incomplete"),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out/table=implicit"), "src_order") == [
        (9,)
    ]


def test_cli_serving_commands(spark, command, tmp_path):
    (tmp_path / "prepared.csv").write_text(PREPARED_CSV)
    (tmp_path / "recs.csv").write_text(EXPORT_CSV)
    tables_dir = tmp_path / "serving"
    result_dir = tmp_path / "saved"
    exit_code, cli_output = command("popular", tables=tables_dir)
    assert exit_code == 1 and "build-serving" in cli_output
    command(
        "build-serving",
        prepared=tmp_path / "prepared.csv",
        recommendations=tmp_path / "recs.csv",
        output=tables_dir,
    )

    def run_query(name, columns, *flags, **options):
        assert (
            command(name, *flags, tables=tables_dir, save=result_dir, **options)[0] == 0
        )
        return rows(spark.read.parquet(str(result_dir)), *columns.split())

    assert run_query(
        "recommend", "pos title rated_by_users band score_text", user=" 007"
    ) == [
        (1, "Red Fox", 3, "green", "8.250"),
        (2, "Blue Sea", 2, "yellow", "6.500"),
    ]
    requests_df = table(
        spark, "request_id long, user_text string", [(1, "x"), (2, "7"), (3, "8")]
    )
    requests_df.write.parquet(f"{tmp_path}/asked")
    assert run_query("recommend", "request_id pos", requests=tmp_path / "asked") == [
        (2, 1),
        (2, 2),
    ]
    assert run_query("popular", "board title", k=1, min_raters=2) == [
        ("highest_rated", "Blue Sea"),
        ("most_rated", "Red Fox"),
    ]
    assert run_query(
        "search", "section pos title user_id rating", query="RED", k=2
    ) == [
        ("fan", 1, None, 1, 9),
        ("fan", 2, None, 1, 8),
        ("match", 1, "Red Fox", None, 8),
        ("match", 2, "red sky", None, 7),
        ("similar", 1, "Blue Sea", None, 8.5),
        ("similar", 2, "red sky", None, 10),
        ("target", 1, "Red Fox", None, 8),
    ]
    assert run_query("search", "section book_id", "--literal", query="(") == [
        ("match", 5),
        ("target", 5),
    ]
    assert run_query("search", "suggestion title", query="Bleu see!") == [(None, None)]
    assert run_query("search", "suggestion title", query="Blua see!") == [
        ("blue sea", "Blue Sea")
    ]
    assert "8.50|" in command("search", tables=tables_dir, query="blua")[1]
    for name, invalid_options in (
        ("recommend", {"user": "-7"}),
        ("search", {"query": "("}),
        ("search", {"query": " "}),
    ):
        exit_code, cli_output = command(name, tables=tables_dir, **invalid_options)
        assert exit_code == 1 and cli_output.startswith("error:")


def test_cli_training_commands(command, raw_files, tmp_path, folders):
    options = {
        "catalog": raw_files[0],
        "ratings": raw_files[1],
        "min_user": 2,
        "min_item": 2,
    }
    paths = {
        "prepared": tmp_path / "prepared",
        "model": tmp_path / "model",
        "output": tmp_path / "recs",
    }
    assert command("prepare", **options, output=paths["prepared"]) == (
        0,
        "6 prepared ratings\n",
    )
    assert "rmse" in command("train", **paths, rank=2, iterations=1)[1]
    assert command("export", "--unseen", "--single-file", **paths)[0] == 0
    [export_file] = paths["output"].glob("*.csv")
    assert "\n1," not in export_file.read_text()
    assert "most_rated" in command("query", "popular_books", data=folders["tiny"])[1]


def test_cli_streams_resume_from_checkpoint(spark, command, tmp_path, folders):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "clean"
    landing_dir.mkdir()
    for line_num in (1, 2):
        header = "User-ID,ISBN,Book-Rating,src_order,received_on"
        (landing_dir / f"{line_num}.csv").write_text(
            f"{header}\n007,0A,8,{line_num},2025-01-01\n"
        )
        assert command("watch", landing=landing_dir, output=output_dir)[0] == 0
    clean_df = VersionedTable(
        spark, f"{output_dir}/table", deliveries.CLEAN_SCHEMA
    ).read()
    assert rows(clean_df, "src_order", "user_id") == [(1, 7), (2, 7)]

    paths = {"data": folders["tiny"], "output": tmp_path / "latest"}
    for _ in range(2):
        assert command("query", "stream_latest_ratings", **paths)[0] == 0
    assert len(list(tmp_path.glob("latest/table/*"))) == 1
    assert command("query", "book_stats", **paths)[0] == 1
    exit_code, cli_output = command("query", "stream_latest_ratings", data=landing_dir)
    assert exit_code == 1 and "rating_events was not found" in cli_output


def test_watch_accepts_three_column_files(spark, command, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("ISBN,User-ID,Book-Rating\n0A,7,8\n0A,7,7,5\n")
    assert command("watch", landing=tmp_path / "in", output=tmp_path / "out")[0] == 0
    clean_df = VersionedTable(
        spark, f"{tmp_path}/out/table", deliveries.CLEAN_SCHEMA
    ).read()
    assert rows(clean_df.filter("received_on IS NOT NULL"), "user_id", "isbn") == [
        (7, "0A")
    ]
    quarantine_df = VersionedTable(
        spark, f"{tmp_path}/out/quarantine", deliveries.QUARANTINE_SCHEMA
    ).read()
    assert rows(quarantine_df, "status", "ragged_line") == [("ragged", "0A,7,7,5")]


def test_random_split_is_unbiased_and_deterministic_with_duplicate_file_names(
    spark, tmp_path
):
    for day in range(365):
        partition_dir = tmp_path / f"book_ratings.parquet/day={day}"
        partition_dir.mkdir(parents=True)
        records = [(day, book, 5.0, None) for book in range(7)]
        awkward_tables.write_parquet_file(
            partition_dir / "part-0.parquet", "book_ratings", records
        )
    first, second = (rows(split_ratings_random(spark, str(tmp_path))) for _ in range(2))
    train_count = sum(row[-1] == "train" for row in first)
    assert first == second and abs(train_count - 0.8 * 365 * 7) <= 2 * (365 * 7) ** 0.5


def test_book_id_mapping_is_independent_of_delivery_batching(
    awkward, tmp_path, monkeypatch
):
    raw_df = awkward["raw_ratings"]
    path = str(tmp_path)

    def filter_by_month(*months):
        return raw_df.filter(month("received_on").isin(*months))

    initial_rows = rows(extend_book_ids(filter_by_month(1, 2), path))
    with stop_before(
        monkeypatch,
        files,
        "write_note",
        lambda _, path, metadata: "/dictionary/" in path,
    ):
        extend_book_ids(filter_by_month(3, 4), path)
    with pytest.raises(ValueError, match="stopped"):
        extend_book_ids(filter_by_month(5), path)
    expected = run_sql(awkward.folder, preparation_sql.EXTEND_BOOK_IDS)
    assert_tables_equal(
        extend_book_ids(filter_by_month(3, 4, 5, 6), path).toArrow(), expected
    )
    rerun_df = extend_book_ids(raw_df, path)
    assert_tables_equal(rerun_df.toArrow(), expected)
    assert initial_rows and set(initial_rows) < set(rows(rerun_df))
    with pytest.raises(ValueError, match="order"):
        extend_book_ids(raw_df.withColumn("received_on", lit(date(2024, 1, 1))), path)


def test_refresh_replaces_entire_list_even_when_new_list_is_empty(spark, tmp_path):
    model = FactorModel(
        table(spark, schemas.USER_FACTORS, [(1, [1.0]), (2, [2.0])]),
        table(spark, schemas.BOOK_FACTORS, [(5, [3.0])]),
    )
    export_df = table(
        spark,
        schemas.EXPORTED_RECS,
        [(book, user, 4.0, None) for user in (1, 2, 3) for book in (8, 9)],
    )
    rated = [(1, 5), (2, 8), (3, 8)]
    events_df = table(
        spark,
        schemas.RATING_EVENTS,
        [(u, datetime(2026, 1, 1), u, b, 7.0, None) for u, b in rated],
    )
    for _ in range(2):
        assert rows(
            refresh_recommendations(model, events_df, str(tmp_path), export_df)
        ) == [
            (2, 1, 5, 6.0, True),
            (3, 1, 8, 4.0, False),
            (3, 2, 9, 4.0, False),
        ]


def test_repair_export_is_idempotent_except_for_duplicate_counts(
    spark, awkward, tmp_path
):
    first_df = repair_export(
        spark, *awkward.as_csv("exported_recs"), f"{tmp_path}/first"
    )
    second_df = repair_export(spark, f"{tmp_path}/first", f"{tmp_path}/second")
    assert rows(second_df) == rows(first_df.withColumn("copies", lit(1)))
