"""The steps that run inside tasks need little memory beyond their input."""

import tracemalloc

import numpy as np
import pyarrow as pa

from shelfwise.kernels.arrays import to_list_array
from shelfwise.kernels.top_scores import NO_FLOOR, search_tile
from shelfwise.operators.vector_search import SHARD_SIZE


def measure_peak_bytes(step, *arguments):
    tracemalloc.start()
    try:
        step(*arguments)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_a_full_shard_is_searched_without_copies_in_double_precision():
    vectors = np.random.default_rng(0).random((SHARD_SIZE, 20), np.float32)
    stock = pa.table({"id": np.arange(SHARD_SIZE), "features": to_list_array(vectors)})
    lane = stock[:10].append_column("floor", pa.array([NO_FLOOR] * 10))
    lane = lane.append_column("barred", pa.nulls(10, pa.int64()))
    assert measure_peak_bytes(search_tile, lane, stock, 10, None) < 4 * vectors.nbytes


def test_many_queries_need_no_more_memory_than_preparing_the_shard():
    rng = np.random.default_rng(0)
    vectors = (rng.random((SHARD_SIZE, 3)) @ rng.random((3, 20))).astype(np.float32)
    stock = pa.table({"id": np.arange(SHARD_SIZE), "features": to_list_array(vectors)})
    lane = stock[:30_000].append_column("floor", pa.array([NO_FLOOR] * 30_000))
    lane = lane.append_column("barred", pa.nulls(len(lane), pa.int64()))
    assert measure_peak_bytes(search_tile, lane, stock, 10, None) < 5 * vectors.nbytes
