"""Check queries against hand-computed results on small tables."""

import math
from datetime import date, datetime

import pytest

from shelfwise.plans import named_queries
from tests import awkward_tables
from tests.support import rows


def make_vector(first_value):
    return [first_value] + [0.0] * 19


MODEL = {
    "user_factors": [(1, make_vector(2.0))],
    "book_factors": [
        (10, make_vector(4.5)),
        (11, make_vector(4.0)),
        (12, make_vector(3.0)),
        (13, make_vector(1.0)),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        awkward_tables.write(tmp_path, tables)
        return rows(named_queries()[name](spark, str(tmp_path)))

    return run_query


def test_misspelt_isbns(run):
    catalog_isbns = ["012345678X", "1111111111", "1-111111111"]
    rated_isbns = [
        "012345678X",
        "0-12-345678-x",
        "0-12-345678-x",
        "11 11111111",
        "012345678",
    ]
    actual = run(
        "misspelt_isbns",
        raw_books=[(isbn, "Ferry") for isbn in catalog_isbns],
        raw_ratings=[
            (n, "7", isbn, "5", date(2031, 1, 1)) for n, isbn in enumerate(rated_isbns)
        ],
    )
    assert actual == [("0-12-345678-x", "012345678X", "Ferry", 2)]


def test_score_band_calibration(run):
    holdout = [(1, 10, 10.0), (1, 11, 5.0), (1, 12, 8.0), (1, 13, 3.0), (2, 10, 1.0)]
    assert run("score_band_calibration", holdout_ratings=holdout, **MODEL) == [
        ("green", 2, 8.5, 7.5, 0.5),
        ("red", 1, 2.0, 3.0, 0.0),
        ("yellow", 1, 6.0, 8.0, 1.0),
    ]


def test_evaluate_unseen_ranking(run):
    holdout = [(1, 12, 9.0), (1, 99, 9.0), (1, 13, 2.0)]
    [actual] = run(
        "evaluate_unseen_ranking",
        book_ratings=[(1, 10, 9.0)],
        holdout_ratings=holdout,
        **MODEL
    )
    rank_2_discount = 1 / math.log2(3)
    assert actual == pytest.approx(
        (1, 0.1, 0.5, 0.25, rank_2_discount / (1 + rank_2_discount))
    )


def test_fold_in_books(run):
    events = [
        (n, datetime(2031, 1, 1), *pair, 8.2)
        for n, pair in enumerate([(1, 20), (1, 10)])
    ]
    [(book_id, rating_count, loss, features)] = run(
        "fold_in_books", rating_events=events, **MODEL
    )
    assert (book_id, rating_count, loss) == (20, 1, pytest.approx(0.2**2 + 0.1 * 4**2))
    assert features == pytest.approx(make_vector(4.0))


def test_correct_failed_searches(run):
    titles = ["Salt Road", "Silt Road", "Silt Sea", "Extraordinarily Été"]
    queries = ["sult raod", "salt see", "xxextraordinarily éte", "sea", "zz", "!"]
    actual = run(
        "correct_failed_searches",
        book_ratings=[(1, book_id, 5.0, title) for book_id, title in enumerate(titles)],
        search_requests=[
            (n, datetime(2031, 1, 1), text) for n, text in enumerate(queries)
        ],
    )
    assert [(row[0], *row[2:4]) for row in actual] == [
        ("!", None, None),
        ("salt see", "salt sea", None),
        ("sult raod", None, None),
        ("xxextraordinarily éte", "extraordinarily été", 3),
        ("zz", None, None),
    ]
