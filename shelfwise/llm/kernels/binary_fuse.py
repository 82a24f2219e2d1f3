"""Three-wise binary fuse filters with 16-bit fingerprints (Graf and Lemire, 2022).

A key maps to one cell in each of three consecutive segments, and passes the filter if those cells
XOR to its fingerprint. There are no false negatives, and the false positive rate is 1 in 65,536.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfwise.llm.kernels.words import mix64


class FuseFilter(NamedTuple):
    """An immutable approximate membership filter for 64-bit keys, using about 19 bits per key."""

    seed: int
    segment_length: int
    cells: np.ndarray

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be members."""
        indices, fingerprints = self.locate(keys)
        return np.bitwise_xor.reduce(self.cells[indices], axis=1) == fingerprints

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's three cell indices and its fingerprint."""
        length = self.segment_length
        hashes = mix64(mix64(keys.astype(np.uint64)) + np.uint64(self.seed))
        segment = (hashes >> 32) * (len(self.cells) // length - 2) >> 32
        steps = np.arange(3, dtype=np.uint64)
        offsets = (mix64(hashes)[:, None] >> 20 * steps) & (length - 1)
        indices = (segment[:, None] + steps) * length + offsets
        return indices.astype(np.int64), hashes.astype(np.uint16)


def build_filter(keys: np.ndarray) -> FuseFilter:
    """Build a filter from ``keys``, retrying with successive seeds until peeling succeeds."""
    keys = np.unique(keys)
    size = max(len(keys), 2)
    # The paper's segment length and space factor for three hash functions.
    length = 1 << min(18, int(math.log(size, 3.33) + 2.25))
    space_factor = max(1.125, 0.875 + 0.25 * math.log(1e6, size))
    num_segments = max(3, math.ceil(size * space_factor / length))
    for seed in itertools.count():
        fuse = FuseFilter(
            seed, length, np.zeros((num_segments + seed // 4) * length, np.uint16)
        )
        indices, fingerprints = fuse.locate(keys)
        layers = _peel_keys(indices, len(fuse.cells))
        if sum(len(key_idx) for key_idx, _ in layers) == len(keys):
            for key_idx, assigned_cells in reversed(layers):
                current_xor = np.bitwise_xor.reduce(
                    fuse.cells[indices[key_idx]], axis=1
                )
                fuse.cells[assigned_cells] = fingerprints[key_idx] ^ current_xor
            return fuse


def build_bucket(bucket: pa.Table) -> pa.Table:
    """Build a filter from a bucket's ``key`` column and return it as a single-row table."""
    fuse = build_filter(bucket["key"].to_numpy())
    fields = {name: [value] for name, value in fuse._asdict().items()}
    return pa.table(
        {"bucket": bucket["bucket"][:1], **fields, "cells": [fuse.cells.tobytes()]}
    )


def screen_bucket(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    """Return ``doc_id`` and ``key`` for the rows that pass their bucket's filter.

    No rows pass if the bucket has no filter.
    """
    passed = np.zeros(len(incoming), bool)
    for row in filters.to_pylist():
        cells = np.frombuffer(row["cells"], np.uint16)
        fuse = FuseFilter(row["seed"], row["segment_length"], cells)
        passed |= fuse.contains(incoming["key"].to_numpy())
    return incoming.select(["doc_id", "key"]).filter(passed)


def _peel_keys(
    indices: np.ndarray, num_cells: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys in singleton cells, returning key and cell indices for each layer."""
    key_counts = np.bincount(indices.ravel(), minlength=num_cells)
    key_idx_sum = np.zeros(num_cells, np.int64)
    np.add.at(key_idx_sum, indices.ravel(), np.arange(len(indices)).repeat(3))
    layers = []
    singleton_cells = np.flatnonzero(key_counts == 1)
    while len(singleton_cells):
        key_idx, first_idx = np.unique(key_idx_sum[singleton_cells], return_index=True)
        layers.append((key_idx, singleton_cells[first_idx]))
        affected_cells = indices[key_idx].ravel()
        np.subtract.at(key_counts, affected_cells, 1)
        np.subtract.at(key_idx_sum, affected_cells, key_idx.repeat(3))
        singleton_cells = affected_cells[key_counts[affected_cells] == 1]
    return layers
