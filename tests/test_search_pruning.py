"""Tests that vector search prunes most pairs on noisy vectors resembling fitted factors."""

import numpy as np
import pyarrow as pa

from shelfwise.kernels import top_scores
from shelfwise.kernels.arrays import to_list_array
from shelfwise.operators import vector_search
from shelfwise.sources import schemas
from tests.brute_force import top_k_by_dot_product
from tests.support import rows, table


def generate_noisy_vectors(count):
    """Generate vectors with variance in all 20 dimensions and slightly different norms."""
    rng = np.random.default_rng(count)
    directions = rng.random((count, 20)) + 0.3
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    return (directions * rng.lognormal(0, 0.15, (count, 1))).astype(np.float32)


def test_tile_search_prunes_most_pairs():
    users = generate_noisy_vectors(200).astype(float)
    books = generate_noisy_vectors(40_000)
    pair_counts = []

    class CountingArray(np.ndarray):
        def __matmul__(self, queries):
            pair_counts.append(len(self) * queries.shape[1])
            return np.asarray(self) @ queries

    candidates = pa.table(
        {"id": np.arange(len(books)), "features": to_list_array(books)}
    )
    index = top_scores._CandidateIndex(
        candidates, *top_scores.compute_principal_axes(users), 10, None
    )
    index.rough = index.rough.view(CountingArray)
    no_exclusions = np.empty(0, int)
    _, top_indices, _ = index.best(
        users, np.full(len(users), top_scores.NO_FLOOR), no_exclusions, no_exclusions
    )
    assert np.array_equal(
        index.ids[top_indices], np.argsort(-users @ books.T)[:, :10].ravel()
    )
    assert 0 < sum(pair_counts) < 0.05 * len(users) * len(books)


def test_search_prunes_most_shards_per_user(spark, monkeypatch):
    probe_counts = []
    original_map_blocks = vector_search.map_blocks

    def map_blocks_spy(query_blocks_df, *args, **kwargs):
        probe_counts.append(query_blocks_df.count())
        return original_map_blocks(query_blocks_df, *args, **kwargs)

    monkeypatch.setattr(vector_search, "map_blocks", map_blocks_spy)
    users, books = (
        list(enumerate(generate_noisy_vectors(count).tolist())) for count in (40, 4000)
    )
    result_df = vector_search.top_k_by_dot(
        table(spark, schemas.USER_FACTORS, users),
        table(spark, schemas.BOOK_FACTORS, books),
        k=3,
        shard_size=800,
    )
    assert rows(result_df) == top_k_by_dot_product(users, books, 3, [])
    assert sum(probe_counts) < 1.5 * len(users)
