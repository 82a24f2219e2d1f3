"""Check that co-like counts stay exact when baskets and skewed books and users are handled separately."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from shelfwise.operators.readers import find_similar_readers
from tests.support import rows, table


@pytest.fixture(scope="module")
def likes():
    """Generate skewed likes: book 0 is a hot key with many titles; users 0 and 1 like most books."""
    rng = random.Random(3)
    pairs = [
        (user, int(80 * rng.random() ** 2))
        for user in range(120)
        for _ in range(rng.randint(1, 6))
    ]
    pairs += [(user, 0) for user in range(0, 120, 2)] + [(0, 0)] * 60
    pairs += [
        (user, book) for user in (0, 1) for book in range(100) if rng.random() < 0.8
    ]
    return [
        (
            user,
            book,
            rng.choice([8.0, 9.0, 10.0]),
            rng.choice([None, "B", *"AAAAAAAA"]) if book else f"T{n % 25}",
        )
        for n, (user, book) in enumerate(pairs)
    ]


def group_likers_by_book(likes):
    likers_by_book = defaultdict(set)
    for user, book, *_ in likes:
        likers_by_book[book].add(user)
    return likers_by_book


@pytest.mark.parametrize("lane_size", [2, 200])
def test_detects_duplicate_accounts(spark, lane_size):
    rng = random.Random(5)
    books_by_user = [set(rng.sample(range(400), 30)) for _ in range(40)]
    books_by_user += (
        [books_by_user[0]] * 5
        + [set(range(19))] * 2
        + [set(range(1000, 26_000)), set(range(2000, 27_000))]
    )
    books_by_user += [
        set(rng.sample(sorted(books_by_user[n % 8]), 24)) | {500 + n} for n in range(40)
    ]
    user_book_pairs = [
        (user, book) for user, books in enumerate(books_by_user) for book in books
    ]
    expected = {
        (a, b, len(books_a & books_b), len(books_a & books_b) / len(books_a | books_b))
        for (a, books_a), (b, books_b) in itertools.combinations(
            enumerate(books_by_user), 2
        )
        if len(books_a) >= 20 and 2 * len(books_a & books_b) >= len(books_a | books_b)
    }
    ratings = table(spark, "user_id long, book_id long", user_book_pairs)
    actual = Counter(rows(find_similar_readers(ratings, lane_size=lane_size)))
    assert set(actual) <= expected and max(actual.values()) == 1
    assert len(actual) >= 0.97 * len(expected)
    assert {pair for pair in expected if pair[3] == 1 or pair[2] > 1000} <= set(actual)
