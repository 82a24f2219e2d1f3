"""Tests for edition matching on a synthetic catalog."""

from collections import defaultdict

from shelfwise.model.factors import FactorModel
from shelfwise.model.scoring import recommend_new_works
from shelfwise.operators.editions import (
    resolve_main_editions,
    match_editions,
    work_stats,
)
from shelfwise.operators.popularity import item_stats
from shelfwise.sources import schemas
from tests.support import rows, table

WORKS = [
    [
        ("The Salt Orchard", "Maren Holloway"),
        ("  SALT\nORCHARD ", "HOLLOWAY, MAREN"),
        ("The Salt Orchard (Reissue)", "M. Holloway"),
        ("The Salt Orchard: A Novel", "Maren Holoway"),
        ("The Salt Orchard [Large Print]", "Maren J. Hollowey"),
        ("The Salt Orchard: Tales of the Coast", "Maren Holloway"),
    ],
    [("The Salt Orchard", "Tobias Renn")],
    [("The Salt Orchard", "Tobias Benn")],
    [("The Salt Orchard", None)],
    [
        ("Émile & Zoë", "Léa Marchand"),
        ("E\N{COMBINING ACUTE ACCENT}mile and Zoe", "Lea Marchand"),
        ("&Eacute;mile &amp; Zo&euml;", "N/A"),
    ],
    [("Tidewater: Ebb", "Ida Crane"), ("Tidewater - Ebb", "Ida Crane")],
    [("Tidewater: Flood", "Ida Crane")],
    [("Tidewater", "Ida Crane")],
    [("Harbor, Vol. 1", "Ida Crane"), ("Harbor Volume 1", "Ida Crane")],
    [("Harbor, Vol. 2", "Ida Crane")],
    [
        ("Ember (Ash Cycle, Book 1)", "Ida Crane"),
        ("Ember (Book 1) (Reissue)", "Ida Crane"),
    ],
    [("Ember (Ash Cycle, Book 2)", "Ida Crane")],
    [("Море", "Анна Ветрова"), ("МОРЕ", "Ветрова, Анна")],
    [
        ("Salt Road", "Ida Crane"),
        ("Salt Road: A Mystery", "Ida Crane"),
        ("Salt Road: A Novel of the Sea", "Ida Crane"),
    ],
    [("Poems", "John Smith"), ("Poems (Reissue)", "Smith, John")],
    [("Poems", "Jane Smith")],
    [("Poems", "J. Smith")],
    [("Odes", "Marianne " + "Long" * 15), ("Odes", "Mariane " + "Long" * 15 + "e")],
    [("???", "Ida Crane")],
    [("!!!", "Ida Crane")],
]


def test_matches_only_editions_of_the_same_work(spark):
    isbns = [
        [f"{work:02d}-{n}" for n in range(len(editions))]
        for work, editions in enumerate(WORKS)
    ]
    valid = [
        (isbn, *edition) for work in zip(isbns, WORKS) for isbn, edition in zip(*work)
    ]
    invalid = [(None, "Море", None), ("99", "NA", None)]
    isbns_by_work = defaultdict(list)
    books = table(
        spark, "isbn string, title string, author string", valid + valid[:3] + invalid
    )
    for row in match_editions(books).orderBy("isbn").collect():
        isbns_by_work[row.work_id].append(row.isbn)
    assert isbns_by_work == {work[0]: work for work in isbns}


def test_recommendations_exclude_all_editions_of_rated_works(spark):
    titles = [
        "The Ferry",
        "Ferry (Reissue)",
        "Ferry: A Mystery",
        "Tide: Ebb",
        "Tide: Flood",
        None,
    ]
    pairs = [(7, 0), (8, 3), *((9, book) for book in range(6)), (10, 1), (11, 1)]
    ratings = table(
        spark, schemas.BOOK_RATINGS, [(*pair, 5.0, titles[pair[1]]) for pair in pairs]
    )
    model = FactorModel(
        table(spark, schemas.USER_FACTORS, [(7, [1.0]), (8, [1.0])]),
        table(spark, schemas.BOOK_FACTORS, [(book, [1.0]) for book in range(6)]),
    )
    recs = recommend_new_works(
        model, resolve_main_editions(model.books, item_stats(ratings)), ratings
    )
    assert rows(recs, "user_id", "book_id") == [
        (7, 3),
        (7, 4),
        (7, 5),
        (8, 1),
        (8, 4),
        (8, 5),
    ]


def test_work_stats_count_distinct_users_across_editions(spark):
    books = [
        ("1", "Ferry", "Ida Crane"),
        ("2", "Ferry (Reissue)", "I. Crane"),
        ("3", "Tide", None),
    ]
    works = match_editions(
        table(spark, "isbn string, title string, author string", books)
    )
    ratings = [(7, "1", 4.0), (7, "2", 8.0), (8, "2", 9.0), (8, "9", 1.0)]
    stats = work_stats(
        works, table(spark, "user_id long, isbn string, rating float", ratings)
    )
    assert rows(stats) == [("1", "Ferry", "Ida Crane", 2, 2, 7.0)]
