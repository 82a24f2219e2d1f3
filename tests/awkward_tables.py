"""Generate a small dataset of edge cases.

All data is synthetic, including the malformed text. It covers ids beyond 32 bits, hot keys, nulls,
non-finite ratings, duplicates, ties, and titles that stress CSV handling and search.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from shelfwise.sources.schemas import TABLES

USERS = [2**63 - 1, 2**32 + 7, 7, -3, -(2**63), 0, *range(100, 144)]
BOOKS = [2**40, 2**32 + 5, 5, -9, 0, *range(200, 240)]
TITLES = [
    "Red Fox",
    "red  fox ",
    "RED FOX",
    'Say "hi", twice',
    "Back\\slash\\",
    "Two\nLines",
    "Carriage\r\nReturn",
    "  Padded  ",
    "\N{LATIN CAPITAL LETTER E WITH ACUTE}mile",
    "E\N{COMBINING ACUTE ACCENT}mile",
    "Море и ветер",
    "Owl \N{OWL}",
    "Owl \N{FULLWIDTH TILDE}",
    "No\N{NO-BREAK SPACE}Break",
    "Grey (II)",
    "Who? [Large Print]",
    "# Not a comment",
    "Long " + "winded, " * 400,
    "NA",
    " ",
    "",
    None,
]
EDGE_CASE_RATINGS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    -1.0,
    11.0,
    7.5,
    8.5,
]
EDGE_CASE_USER_TEXTS = [
    None,
    "",
    "NA",
    "guest",
    "7.0",
    "1e2",
    "9" * 19,
    "\t7",
    "7\n",
    "٧",
    "+ 7",
    " ",
]
EDGE_CASE_RATING_TEXTS = [
    None,
    "",
    "nan",
    "inf",
    "7,5",
    "1e39",
    "1e-60",
    "-0",
    " 8 ",
    ".5",
    "8.",
    "1e1",
]
EDGE_CASE_RATING_TEXTS += ["8f", "0x8", "+7", "-1", ".", "8\t", "Infinity"]
QUERIES = [
    "red",
    " RED\N{NO-BREAK SPACE}",
    "fox$",
    "^red +fox",
    "ox|two|lines",
    "r.d",
    "o",
    "(",
    "*a",
]
QUERIES += [
    "Grey (II)",
    r"Grey \(II\)",
    "Who?",
    "[large",
    "[xyz]",
    "МОРЕ",
    "émile",
    "zzz",
    "",
    " ",
]
QUERIES += ["redd?", "slash\\", "winded, winded", "owl|", None]

_START = datetime(2026, 3, 6)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "float": pa.float32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def build(seed=1):
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)

    def sample_skewed(values):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def maybe_replace(value, replacements, probability=0.05):
        return rng.choice(replacements) if rng.random() < probability else value

    def make_rating_row():
        book = sample_skewed(BOOKS)
        return (
            maybe_replace(sample_skewed(USERS), [None, 999]),
            maybe_replace(book, [None, 998]),
            maybe_replace(float(rng.randint(3, 10)), EDGE_CASE_RATINGS, 0.1),
            maybe_replace(TITLES[BOOKS.index(book) % len(TITLES)], TITLES, 0.1),
        )

    def make_timestamp():
        return _START + timedelta(
            hours=12 * rng.randrange(24), microseconds=rng.choice([0, 0, 1])
        )

    def add_duplicates(records):
        return rng.sample(
            records + rng.choices(records, k=len(records) // 4), len(records) * 5 // 4
        )

    def make_factors(ids):
        vectors = [
            [rng.random() * (rng.random() < 0.6) for _ in range(20)] for _ in ids
        ]
        vectors[1:6] = [
            [0.0] * 20,
            vectors[0],
            vectors[0],
            [2 * x for x in vectors[0]],
            [0.0] * 20,
        ]
        return list(zip(ids, vectors))

    isbns = [
        "0000000007",
        "0000000007 ",
        "000000007x",
        'a,"b"\nc',
        *(f"{n:010d}" for n in range(20, 50)),
    ]
    raw_ratings = [
        (
            3 * line_number,
            maybe_replace(
                maybe_replace(str(sample_skewed(USERS)), ["007", "+7", " 7 ", "55"]),
                EDGE_CASE_USER_TEXTS,
            ),
            maybe_replace(
                sample_skewed(isbns),
                [None, "", "N/A", "rare", "isbn 0-00-000002-1", "000000007X"],
            ),
            maybe_replace(
                str(rng.choice([0, 0, *range(1, 11)])), EDGE_CASE_RATING_TEXTS, 0.1
            ),
            date(2025, rng.randint(1, 6), 1),
        )
        for line_number in rng.sample(range(2200), 2200)
    ]
    raw_books = [
        (
            isbn,
            rng.choice(TITLES),
            rng.choice(["Ann Vale", "Vale, Ann", None]),
            "0",
            None,
            None,
        )
        for isbn in [*isbns[:-3], *rng.sample(isbns[:-3], 10), None, "NA"]
    ]
    scores = {
        (user, book): float(rng.randint(10, 18)) / 2 for user in USERS for book in BOOKS
    }
    pairs = [(sample_skewed(USERS[:35]), rng.choice(BOOKS)) for _ in range(400)]
    exported_recs = [
        (book, user, scores[user, book], rng.choice(TITLES)) for user, book in pairs
    ]
    exported_recs += [(book, user, 5.9996, "Other Score") for user, book in pairs[:40]]
    exported_recs.append((1, 7, 0.0, None))
    raw_user_ids = [
        " 7\N{NO-BREAK SPACE}",
        "0" * 30 + "7",
        "+7",
        "555",
        *EDGE_CASE_USER_TEXTS,
    ]
    return {
        "raw_ratings": raw_ratings,
        "raw_books": add_duplicates(raw_books),
        "book_ratings": add_duplicates([make_rating_row() for _ in range(1400)]),
        "holdout_ratings": add_duplicates([make_rating_row()[:3] for _ in range(400)]),
        "rating_events": add_duplicates(
            [(n, make_timestamp(), *make_rating_row()) for n in range(600)]
        ),
        "user_factors": make_factors(USERS[:40]),
        "book_factors": make_factors(BOOKS[:38]),
        "exported_recs": add_duplicates(exported_recs),
        "user_requests": add_duplicates(
            [
                (
                    n,
                    make_timestamp(),
                    maybe_replace(str(sample_skewed(USERS)), raw_user_ids, 0.3),
                )
                for n in range(160)
            ]
        ),
        "search_requests": add_duplicates(
            [(n, make_timestamp(), text) for n, text in enumerate(QUERIES * 2)]
        ),
    }


def write(data_dir, tables):
    """Write every table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for name in TABLES:
        write_parquet_file(data_dir / f"{name}.parquet", name, tables.get(name, []))


def write_parquet_file(path, table_name, records):
    """Write records to a single Parquet file using the named table's schema."""
    columns = (column.split() for column in TABLES[table_name].split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in records], schema),
        path,
    )
