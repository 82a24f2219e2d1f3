"""Tests for verifying multiple tiles of excerpts in a single call."""

import pyarrow as pa

from shelfwise.llm.kernels.compact_windows import find_tile_passages


def test_batched_tiles_are_processed_independently():
    text = " ".join(f"word{i}" for i in range(60))
    excerpts = [
        {"signature": signature, "tile": tile, "seeks": doc_id > 9, "doc_id": doc_id}
        for signature, tile, doc_ids in [
            (7, 0, (10, 3)),
            (7, 1, (2, 11)),
            (8, 1, (12,)),
            (9, 0, (1,)),
        ]
        for doc_id in doc_ids
    ]
    tiles = pa.Table.from_pylist(
        [{**row, "start": 0, "text": text} for row in excerpts]
    )
    actual = find_tile_passages(tiles, 50, 5, 0.8).select(
        ["doc_id", "source_id", "stop"]
    )
    assert actual.to_pydict() == {
        "doc_id": [10, 11],
        "source_id": [3, 2],
        "stop": [len(text)] * 2,
    }
