"""Tests for the CSV readers and writers. The malformed titles are synthetic."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfwise.operators.cleaning import coerce_ratings
from shelfwise.sources import csv_files, schemas
from tests.support import rows, settings, table


def test_round_trip_preserves_arbitrary_titles(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "é",
        "NA",
        "\N{OWL}",
    ]
    tokens.append("\0")
    titles = ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(3000)]
    records = [
        (2**63 - 1, n, rng.random(), title) for n, title in enumerate([*titles, None])
    ]
    ratings = table(spark, schemas.BOOK_RATINGS, [*records, (None, None, None, None)])
    assert rows(csv_files.write_ratings(ratings, str(tmp_path))) == rows(ratings)
    assert rows(csv_files.read_ratings(spark, str(tmp_path))) == rows(ratings)
    assert (
        next(tmp_path.glob("*.csv"))
        .read_text()
        .startswith("userId,bookId,rating,title\n")
    )


@pytest.mark.parametrize(
    "content",
    [
        'book_id,user_id,score,title\n5,1,7.5,"A, B"\n',
        'title,note,score,user_id,book_id\r\n"A, B",x,7.5,1,5\r\n',
        '\N{BYTE ORDER MARK}user_id,book_id,score,title\n1,5,7.5,"A, B"',
        ',user_id,book_id,score,title\n0,1,5,7.5,"A, B"\n',
    ],
    ids=[
        "book first",
        "extra column and CRLF",
        "byte order mark",
        "unnamed index column",
    ],
)
def test_columns_are_resolved_by_name(spark, tmp_path, content):
    (tmp_path / "recs.csv").write_bytes(content.encode())
    recs = csv_files.read_recommendations(spark, f"{tmp_path}/recs.csv")
    assert rows(recs) == [(1, 5, 7.5, "A, B")]


def test_inconsistent_column_order_across_files_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("user_id,book_id,score,title\n1,5,7.5,A\n")
    (tmp_path / "b.csv").write_text("book_id,user_id,score,title\n5,1,7.5,A\n")
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_recommendations(spark, str(tmp_path)).collect()


def test_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "file.csv").write_text("ISBN,Stars\n01,5\n")
    with pytest.raises(ValueError, match="User-ID, Book-Rating"):
        csv_files.read_raw_ratings(spark, str(tmp_path))
    with pytest.raises(ValueError, match="Book-Title"):
        csv_files.read_catalog(spark, str(tmp_path))


def test_missing_file_error_names_upstream_job(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="'prepare'"):
        csv_files.read_ratings(spark, f"{tmp_path}/none.csv")
    with pytest.raises(FileNotFoundError, match="'train'"):
        csv_files.read_recommendations(spark, f"{tmp_path}/none.csv")


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    for name, lines in {
        "b": range(301, 1501),
        "a": range(1, 301),
        "c": range(1501, 1511),
    }.items():
        body = "".join(f"{line},0000000007,5\n" for line in lines)
        (tmp_path / f"{name}.csv").write_text(f"User-ID,ISBN,Book-Rating\n{body}")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        raw = csv_files.read_raw_ratings(spark, str(tmp_path))
    assert rows(raw, "src_order", "user_id", "isbn") == [
        (n, str(n), "0000000007") for n in range(1, 1511)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_multiline_file_is_read_in_parallel(spark, tmp_path, line_end):
    rng = random.Random(1)
    records = []
    lines = ["userId,bookId,rating,title"]
    tokens = [
        '"',
        ",",
        "\n",
        "\n\n",
        "a",
        "\n7,7,7,looks like a record\n",
        '\n7,7,7,"quoted"\n',
    ]
    for user_id in range(1200):
        title = "".join(
            rng.choices(tokens, k=600 if user_id % 400 == 7 else rng.randint(1, 4))
        )
        field = '"' + title.replace('"', '""') + '"'
        if user_id % 5 == 0:
            title = field = rng.choice(['A 5" Disk', "Plain"])
        records.append((user_id, 1, 2.0, title))
        lines.append(f"{user_id},1,2,{field}")
    (tmp_path / "ratings.csv").write_bytes(line_end.join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        ratings = csv_files.read_ratings(spark, f"{tmp_path}/ratings.csv")
        assert ratings.select(spark_partition_id()).distinct().count() > 20
    assert rows(ratings) == records


def test_decimal_formatted_ids_parse_without_precision_loss(spark, tmp_path):
    lines = f"userId,bookId,rating,title\n{2**63 - 1}.0,-7.00,8,A\nNA,3.,,B\n"
    (tmp_path / "ratings.csv").write_text(lines)
    actual = rows(csv_files.read_ratings(spark, str(tmp_path)))
    assert actual == [(None, 3, None, "B"), (2**63 - 1, -7, 8.0, "A")]


@pytest.mark.parametrize(
    "line, message",
    [
        ("1,2,3,C, with comma", "too many cells"),
        ("1.5,2,3,C", "userId"),
        ("1,2,good,C", "rating"),
    ],
)
def test_malformed_prepared_record_raises_instead_of_truncating(
    spark, tmp_path, line, message
):
    (tmp_path / "ratings.csv").write_text(f"userId,bookId,rating,title\n{line}\n")
    with pytest.raises(Exception, match=f"USER_RAISED_EXCEPTION.*{message}"):
        csv_files.read_ratings(spark, str(tmp_path)).drop("title").collect()


@pytest.mark.parametrize("multiline", [False, True])
def test_raw_line_with_extra_fields_is_flagged_and_preserved(
    spark, tmp_path, multiline
):
    (tmp_path / "raw.csv").write_text(
        'User-ID,ISBN,Book-Rating\n7,01,7,5\n7,"0,,1"\n7,01,7\n'
    )
    typed = coerce_ratings(csv_files.read_raw_ratings(spark, str(tmp_path), multiline))
    assert rows(typed, "src_order", "status", "rating", "ragged_line") == [
        (1, "ragged", None, "7,01,7,5"),
        (2, "incomplete", None, None),
        (3, "clean", 7.0, None),
    ]


def test_single_file_option_controls_output_file_count(spark, tmp_path):
    recs = table(
        spark, schemas.EXPORTED_RECS, [(n, n, 1.0, "T") for n in range(30)]
    ).repartition(3)
    for single_file, file_count in ((False, 3), (True, 1)):
        assert (
            csv_files.write_recommendations(recs, str(tmp_path), single_file).count()
            == 30
        )
        assert len(list(tmp_path.glob("*.csv"))) == file_count


def test_input_path_is_not_overwritten(spark, tmp_path):
    folder = tmp_path / "my data"
    stored = csv_files.write_ratings(
        table(spark, schemas.BOOK_RATINGS, [(1, 1, 1.0, "T")]), f"{folder}/in"
    )
    with pytest.raises(ValueError, match="would overwrite"):
        csv_files.write_ratings(stored, f"{folder}/in")
    assert stored.count() == 1


@pytest.mark.parametrize("name", ["notes.txt", "party.jpg"])
def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path, name):
    (tmp_path / name).touch()
    with pytest.raises(ValueError, match="which no job wrote"):
        csv_files.write_ratings(table(spark, schemas.BOOK_RATINGS, []), str(tmp_path))
    assert (tmp_path / name).exists()
