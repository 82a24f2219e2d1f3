"""Tests for the overhead of excluded pairs in top-k dot product search."""

import pytest

from shelfwise.operators import vector_search
from shelfwise.sources import schemas
from tests.brute_force import top_k_by_dot_product
from tests.support import rows, table

USERS = [(user, [1.0, user / 8]) for user in range(30)]
BOOKS = [(book, [book % 13 / 4, book % 17 / 4]) for book in range(400)]
SEEN = [(user, book) for user, _ in USERS for book, _ in BOOKS if (user + book) % 10]


def assert_matches_brute_force(spark, seen_df, **size_options):
    users_df = table(spark, schemas.USER_FACTORS, USERS)
    books_df = table(spark, schemas.BOOK_FACTORS, BOOKS)
    result_df = vector_search.top_k_by_dot(
        users_df, books_df, 3, seen_df, **size_options
    )
    assert rows(result_df) == top_k_by_dot_product(USERS, BOOKS, 3, SEEN)


def test_exclusions_are_computed_once_for_all_shards(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    seen_df = table(spark, "user_id long, book_id long", SEEN)
    assert_matches_brute_force(
        spark, seen_df.mapInArrow(count_rows, seen_df.schema), shard_size=300
    )
    assert rows_read.value == len(SEEN)


@pytest.mark.parametrize("shard_size", [400, 300], ids=["one shard", "many shards"])
def test_users_with_many_exclusions_are_spread_across_query_blocks(
    spark, shard_size, monkeypatch
):
    block_sizes = []
    original_map_blocks = vector_search.map_blocks

    def map_blocks_spy(query_blocks_df, *args, **kwargs):
        block_sizes.extend(
            size for _, size in query_blocks_df.groupBy("block").count().collect()
        )
        return original_map_blocks(query_blocks_df, *args, **kwargs)

    monkeypatch.setattr(vector_search, "map_blocks", map_blocks_spy)
    seen_df = table(spark, "user_id long, book_id long", SEEN)
    assert_matches_brute_force(spark, seen_df, shard_size=shard_size, lane_size=30)
    assert max(block_sizes) < len(SEEN) / 5
