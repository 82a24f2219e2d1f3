"""Tests for column-level functions. The malformed text is synthetic."""

import pytest
from pyspark.ml.evaluation import RankingEvaluator
from pyspark.sql.functions import array_remove, col, transform

from shelfwise.functions import parsing, patterns, ratings, text
from shelfwise.model.evaluation import evaluate_ranking, join_ground_truth
from tests.support import table


@pytest.fixture
def assert_maps(spark):
    def check(function, expected, data_type="string"):
        df = table(spark, f"value {data_type}", [(value,) for value in expected])
        assert [row[0] for row in df.select(function(col("value"))).collect()] == list(
            expected.values()
        )

    return check


def test_parses_account_numbers(assert_maps):
    valid = {
        "7": 7,
        " +007 ": 7,
        "-1": -1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [str(2**63), "7.0", "1e2", "\t7", "7\n", "7²", "٧", "- 7", "", None]
    assert_maps(parsing.parse_account, valid | dict.fromkeys(invalid))


def test_parses_raw_ratings(assert_maps):
    valid = {
        "8": 8,
        "07": 7,
        " 7.5 ": 7.5,
        ".5": 0.5,
        "8.": 8,
        "1E1": 10,
        "-1": -1,
        "1e-60": 0,
    }
    invalid = [
        "7,5",
        "inf",
        "NaN",
        "1e39",
        "8f",
        "8d",
        "0x1p3",
        ".",
        "e1",
        "8\n",
        "",
        None,
    ]
    assert_maps(parsing.parse_rating, valid | dict.fromkeys(invalid))


def test_parses_user_ids(assert_maps):
    valid = {"007": 7, "\t7\N{NO-BREAK SPACE}\r\n": 7, "0" * 40 + "7": 7, "0": 0}
    invalid = [
        "+7",
        "-1",
        "1.0",
        "²",
        "7 7",
        "7\N{ZERO WIDTH SPACE}",
        "9" * 19,
        " ",
        None,
    ]
    assert_maps(parsing.parse_user_id, valid | dict.fromkeys(invalid))


def test_null_markers_require_exact_match(assert_maps):
    expected = {
        "NA": False,
        "": False,
        None: False,
        "#N/A N/A": False,
        "NA ": True,
        "na": True,
    }
    assert_maps(parsing.is_present, expected)


def test_bands_use_the_unrounded_score(assert_maps):
    assert_maps(
        ratings.score_band,
        {8.0: "green", 7.9999: "yellow", 6.0: "yellow", 5.9999: "red"},
        "float",
    )
    assert_maps(
        lambda score: ratings.format_score(score, 3),
        {7.9999: "8.000", None: None},
        "float",
    )


def test_case_folding_is_context_independent(assert_maps):
    assert_maps(
        text.fold_case,
        {"ΟΔΟΣ": "οδοσ", "οδος": "οδοσ", "İı": "ii", "ẞß": "ßß", "É": "é"},
    )


def test_title_keys_preserve_accents(assert_maps):
    assert_maps(
        text.title_key, {" ÉMILE\n\N{NO-BREAK SPACE}Two ": "émile two", "\t": ""}
    )


def test_extracts_required_literals_from_regex(assert_maps):
    def extract_nonempty_literals(pattern):
        return transform(
            patterns.extract_required_literals(pattern),
            lambda literals: array_remove(literals, ""),
        )

    expected = {
        "^the .*sea|ferr?y": [["the ", "sea"], ["fer", "y"]],
        "a (b, c)+?": [["a "]],
        "a (b)": [["a "]],
        "(a|b)c": [["c"]],
        r"a\d": [["a"]],
        r"book [1-3] of x{2}y": [["book ", " of ", "y"]],
        r"Grey \(II\)": [["Grey (II)"]],
    }
    assert_maps(
        extract_nonempty_literals,
        expected | dict.fromkeys(["[ab]", "a{0}", "(?!a)"], [[]]),
    )


def test_ranking_metrics_match_mllib(spark):
    cases = [([1, 2, 3], [1, 3, 7, 8, 9]), ([4, 5], [5]), ([6, 7, 8], [9])]
    recs = [
        (user, book, pos)
        for user, case in enumerate(cases)
        for pos, book in enumerate(case[0], 1)
    ]
    ground_truth = [(user, book) for user, case in enumerate(cases) for book in case[1]]
    hits = join_ground_truth(
        table(spark, "user_id long, book_id long, pos int", [*recs, (98, 1, 1)]),
        table(spark, "user_id long, book_id long", [*ground_truth, (99, 1)]),
    )
    mllib_input = table(spark, "prediction array<double>, label array<double>", cases)
    metrics = ["precisionAtK", "recallAtK", "meanAveragePrecision", "ndcgAtK"]
    expected = [
        RankingEvaluator(metricName=name, k=3).evaluate(mllib_input) for name in metrics
    ]
    assert list(evaluate_ranking(hits, k=3).first()) == pytest.approx([3, *expected])
