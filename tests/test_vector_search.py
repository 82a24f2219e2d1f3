"""Tests that the pruned, tiled vector search exactly matches brute-force scoring."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from shelfwise.kernels import top_scores
from shelfwise.model.factors import FactorModel
from shelfwise.model.scoring import recommend_approximately
from shelfwise.operators.vector_search import top_k_by_dot
from shelfwise.sources import schemas
from tests.brute_force import top_k_by_dot_product
from tests.support import rows, table


def generate_random_vectors(rng, count, signed=False, dim=6):
    """Generate sparse vectors with 64-bit IDs. About a third are identical and a tenth are zero."""
    values = rng.random((count, dim)).astype(np.float32) * (
        rng.random((count, dim)) < 0.6
    )
    if signed:
        values *= rng.choice([-1, 1], values.shape)
    values[rng.random(count) < 1 / 3] = values[0] * 2
    values[rng.random(count) < 0.1] = 0
    return list(zip((rng.permutation(count) * 2**33 - 2**35).tolist(), values.tolist()))


def generate_random_exclusions(rng, queries, candidates):
    """Sample excluded pairs: nearly all candidates for the first query, and all for the second."""
    exclusion_rates = [0.97, 1, *rng.random(len(queries)) ** 4]
    return [
        (query_id, candidate_id)
        for (query_id, _), rate in zip(queries, exclusion_rates)
        for candidate_id, _ in candidates
        if rng.random() < rate
    ]


@given(
    seed=st.integers(0, 10**6),
    k=st.integers(1, 12),
    count=st.integers(1, 120),
    signed=st.booleans(),
    decimals=st.sampled_from([None, 1]),
)
@hypothesis_settings(max_examples=150, deadline=None, database=None, derandomize=True)
def test_single_tile_search_matches_brute_force(seed, k, count, signed, decimals):
    rng = np.random.default_rng(seed)
    queries = generate_random_vectors(rng, 20, signed)
    candidates = generate_random_vectors(rng, count, signed)
    excluded = generate_random_exclusions(rng, queries, candidates)
    query_rows = [
        {"id": id_, "features": vector, "floor": top_scores.NO_FLOOR}
        for id_, vector in queries
    ]
    query_rows += [
        {"id": query_id, "barred": candidate_id} for query_id, candidate_id in excluded
    ]
    query_fields = {
        "id": pa.int64(),
        "features": pa.list_(pa.float32()),
        "floor": pa.float64(),
        "barred": pa.int64(),
    }
    shard = pa.Table.from_pylist(
        [{"id": id_, "features": vector} for id_, vector in candidates]
    )
    with pytest.MonkeyPatch.context() as patch:
        for name, value in {
            "_BOX_SIZE": 7,
            "_QUERIES_AT_ONCE": 8,
            "_MAX_SHORTLIST": 50,
        }.items():
            patch.setattr(top_scores, name, value)
        result = top_scores.search_tile(
            pa.Table.from_pylist(query_rows, pa.schema(query_fields)),
            shard,
            k,
            decimals,
        )
    expected = top_k_by_dot_product(queries, candidates, k, excluded, decimals)
    assert sorted(tuple(row.values()) for row in result.to_pylist()) == expected


@pytest.mark.parametrize(
    ("shard_size", "signed", "exclude"),
    [(1000, True, True), (100, False, True), (100, True, False)],
)
def test_partitioned_search_matches_brute_force(spark, shard_size, signed, exclude):
    rng = np.random.default_rng(shard_size + signed)
    users = generate_random_vectors(rng, 120, signed)
    books = generate_random_vectors(rng, 450, signed)
    excluded = generate_random_exclusions(rng, users, books) if exclude else []
    noop_pairs = [
        (None, 1),
        (1, None),
        (users[0][0], 1),
        (1, books[0][0]),
        *excluded[:9],
    ]
    result_df = top_k_by_dot(
        table(spark, schemas.USER_FACTORS, users),
        table(spark, schemas.BOOK_FACTORS, books),
        k=10,
        excluded=(
            table(spark, "user_id long, book_id long", excluded + noop_pairs)
            if exclude
            else None
        ),
        shard_size=shard_size,
        lane_size=70,
    )
    assert rows(result_df) == top_k_by_dot_product(users, books, 10, excluded)


def test_approximate_search_expands_candidates_until_recall_is_high(spark):
    rng = np.random.default_rng(0)
    users, books = (
        rng.random((count, 8)).astype(np.float32) ** 3 for count in (3000, 600)
    )
    model = FactorModel(
        table(spark, schemas.USER_FACTORS, enumerate(users.tolist())),
        table(spark, schemas.BOOK_FACTORS, enumerate(books.tolist())),
    )
    result_pdf = recommend_approximately(model, pilots=10).toPandas()
    tenth_best_scores = np.sort(users.astype(float) @ books.T, axis=1)[:, -10]
    assert len(result_pdf) == 30_000
    assert (
        0.95
        < np.mean(result_pdf.score >= tenth_best_scores[result_pdf.user_id] - 1e-12)
        < 1
    )
