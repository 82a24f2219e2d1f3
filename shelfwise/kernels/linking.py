"""Kernels for partition-local connected components and MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.kernels.arrays import to_list_array


def collapse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite a partition's edges to link each node to the smallest node in its local component."""
    endpoints = [np.stack([batch["node"], batch["other"]]) for batch in batches]
    if not endpoints:
        return
    nodes, node_indexes = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
    left, right = node_indexes.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "other": nodes[root]}).filter(
        nodes != nodes[root]
    )


def min_hashes(
    batches: Iterator[pa.RecordBatch], count: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Compute a length-``count`` MinHash signature per ``user_id`` from its 64-bit ``hashes``."""
    multipliers = np.random.default_rng(seed).integers(-(2**63), 2**63 - 1, count) | 1
    for batch in batches:
        hashes = pc.list_flatten(batch["hashes"]).to_numpy()
        sizes = pc.list_value_length(batch["hashes"]).to_numpy()
        starts = sizes.cumsum() - sizes
        minima = [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures = (np.stack(minima, axis=1) >> 32).astype(np.int32)
        yield pa.record_batch(
            {
                "user_id": batch["user_id"],
                "size": sizes,
                "signature": to_list_array(signatures),
            }
        )
