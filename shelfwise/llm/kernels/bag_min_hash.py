"""BagMinHash signatures of shingle multisets (Ertl, 2018), and exact similarity verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.kernels.arrays import concat_ranges, to_list_array
from shelfwise.llm.kernels.words import (
    GOLDEN,
    chunks,
    mix64,
    number_repeats,
    hash_shingles,
    split_batches,
    split_words,
)

# Arrival times are integer ticks, so a point has exactly the same time in every bag containing it.
_TICKS = float(1 << 40)
_POINTS_PER_BATCH = 1 << 19


def build_shingle_bags(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and per-text offsets. Short texts are padded to one shingle."""
    words = split_words(texts)
    counts = np.diff(words.bounds)
    padded = np.maximum(counts, shingle_words)
    hashes = np.insert(words.hashes(), words.bounds[1:].repeat(padded - counts), 0)
    sizes = padded - shingle_words + 1
    shingles = hash_shingles(hashes, shingle_words)[
        concat_ranges(padded.cumsum() - padded, sizes)
    ]
    return shingles, np.append(0, sizes.cumsum())


def bag_min_hash(
    elements: np.ndarray, weights: np.ndarray, bag_ids: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute one BagMinHash signature per bag.

    Two signatures match in a slot with probability equal to the weighted Jaccard similarity.

    Each level 1, 2, ... of an element's weight has a Poisson process of rate 1, whose points are
    assigned to random slots, and each slot keeps its earliest point. Levels are simulated together
    in ranges (0, 1], (1, 2], (2, 4], ...: random bits assign a range's point to one level, and the
    point is accepted if the weight is at least that level. A process stops once its time exceeds
    every slot's, so the cost per element is about log(weight), regardless of the signature size.
    """
    num_ranges = np.frexp(weights - 1)[1] + 1
    depth = concat_ranges(np.zeros_like(num_ranges), num_ranges)
    lower_bound = (1 << depth) >> 1
    width = np.maximum(lower_bound, 1)
    residual_weight = weights.repeat(num_ranges) - lower_bound
    state = mix64(elements.repeat(num_ranges) + depth.astype(np.uint64))
    bag_idx = bag_ids.repeat(num_ranges)
    elapsed = np.zeros(len(state), np.int64)
    max_time = np.iinfo(np.int64).max
    signatures = np.full((bag_ids[-1] + 1, num_slots), max_time)
    num_draws = 1
    while len(state):
        counters = (
            state + GOLDEN * np.arange(1, num_draws + 1, dtype=np.uint64)[:, None]
        )
        bits = mix64(counters)
        uniform = ((bits >> 11).view(np.int64) + 1) * 2.0**-53
        times = elapsed + (np.log(uniform) * (-_TICKS / width)).astype(np.int64).cumsum(
            axis=0
        )
        bits = mix64(bits)
        slots = bag_idx * num_slots + ((bits >> 32) * num_slots >> 32).view(np.int64)
        accepted = (bits.view(np.int64) & (width - 1)) < residual_weight
        np.minimum.at(
            signatures.ravel(),
            slots.ravel(),
            np.where(accepted, times, max_time).ravel(),
        )
        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_idx])
        state = counters[-1][active]
        elapsed = times[-1][active]
        bag_idx = bag_idx[active]
        width = width[active]
        residual_weight = residual_weight[active]
        num_draws = min(2 * num_draws, 1 + _POINTS_PER_BATCH // (len(active) + 1))
    return signatures


def sketch(
    batches: Iterator[pa.RecordBatch], shingle_words: int, bands: int, band_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's bag ``size``, 128-bit bag digest and one LSH bucket per band."""
    for batch in split_batches(batches):
        shingles, bounds = build_shingle_bags(batch["text"], shingle_words)
        for bag in np.split(shingles, bounds[1:-1]):
            bag.sort()
        is_run_start = np.append(True, shingles[1:] != shingles[:-1])
        is_run_start[bounds[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        bag_ids = np.arange(len(batch)).repeat(np.diff(run_starts.searchsorted(bounds)))
        weights = np.diff(run_starts, append=len(shingles))
        signatures = bag_min_hash(
            shingles[run_starts], weights, bag_ids, bands * band_size
        )
        buckets = GOLDEN * np.arange(bands, dtype=np.uint64)
        for slots in np.split(signatures.view(np.uint64), band_size, axis=1):
            buckets = mix64(buckets + slots)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": np.diff(bounds),
                "digest_1": np.add.reduceat(shingles, bounds[:-1]).view(np.int64),
                "digest_2": np.add.reduceat(mix64(shingles), bounds[:-1]).view(
                    np.int64
                ),
                "buckets": to_list_array(buckets.view(np.int64)),
            }
        )


def verify_pairs(
    batches: Iterator[pa.RecordBatch], shingle_words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield ``node`` and ``other`` for the pairs that meet the similarity threshold.

    Pairs are scored by the exact weighted Jaccard similarity of ``text`` and ``other_text``.
    """
    for batch in split_batches(batches):
        sides = (
            _to_shingle_sets(batch[name], shingle_words)
            for name in ("text", "other_text")
        )
        is_similar = []
        for left, right in zip(*sides):
            overlap = len(np.intersect1d(left, right, assume_unique=True))
            is_similar.append(overlap / (len(left) + len(right) - overlap) >= threshold)
        yield batch.select(["node", "other"]).filter(is_similar)


def count_holders(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts (``holders``) per ``shingle``, with one example ``doc_id``."""
    for batch in split_batches(batches):
        bags = _to_shingle_sets(batch["text"], shingle_words)
        ids = batch["doc_id"].to_numpy().repeat([len(bag) for bag in bags])
        shingles, first_idx, doc_counts = np.unique(
            np.concatenate(bags).view(np.int64), return_index=True, return_counts=True
        )
        yield pa.record_batch(
            {"shingle": shingles, "doc_id": ids[first_idx], "holders": doc_counts}
        )


def find_tile_edges(tile: pa.Table, shingle_words: int, threshold: float) -> pa.Table:
    """Return a minimal set of edges connecting a tile's similar documents that share a bucket.

    A tile contains one or two blocks; with two, only cross-block pairs are compared. Pairs already
    connected, by ``component`` or by edges found here, are skipped. So are pairs that would miss
    the threshold even if they shared every shingle that is not unique to one document in the tile.
    """
    bags = _to_shingle_sets(tile["text"].combine_chunks(), shingle_words)
    sizes = np.array([len(bag) for bag in bags])
    starts = sizes.cumsum() - sizes
    vocabulary, codes = np.unique(np.concatenate(bags), return_inverse=True)
    non_unique_counts = np.add.reduceat(
        np.bincount(codes)[codes] > 1, starts, dtype=np.int64
    )
    ids = tile["doc_id"].to_numpy()
    blocks = tile["block"].to_numpy()
    component = tile["component"].to_numpy().copy()
    is_single_block = (blocks == blocks[0]).all()
    shingle_mask = np.zeros(len(vocabulary), bool)
    edges = []
    for row, neighbours in enumerate(
        _iter_bucket_candidates(tile["buckets"].combine_chunks())
    ):
        in_scope = is_single_block | (blocks[neighbours] != blocks[row])
        max_overlap = np.minimum(non_unique_counts[row], non_unique_counts[neighbours])
        can_match = (
            max_overlap / (sizes[row] + sizes[neighbours] - max_overlap) >= threshold
        )
        neighbours = neighbours[
            in_scope & can_match & (component[neighbours] != component[row])
        ]
        if not len(neighbours):
            continue
        row_codes = codes[starts[row] : starts[row] + sizes[row]]
        lengths = sizes[neighbours]
        shingle_mask[row_codes] = True
        hits = shingle_mask[codes[concat_ranges(starts[neighbours], lengths)]]
        shingle_mask[row_codes] = False
        overlap = np.add.reduceat(hits, lengths.cumsum() - lengths, dtype=np.int64)
        for neighbour in neighbours[
            overlap / (sizes[row] + lengths - overlap) >= threshold
        ]:
            if component[neighbour] != component[row]:
                edges.append((ids[row], ids[neighbour]))
                component[component == component[neighbour]] = component[row]
    nodes, neighbours = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"node": nodes, "other": neighbours})


def _to_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    sets = []
    for rows in chunks(texts):
        shingles, bounds = build_shingle_bags(texts[rows], shingle_words)
        sets.extend(map(number_repeats, np.split(shingles, bounds[1:-1])))
    return sets


def _iter_bucket_candidates(buckets: pa.ListArray) -> Iterator[np.ndarray]:
    """For each row, yield the indices of the later rows that share a bucket with it."""
    values = pc.list_flatten(buckets).to_numpy()
    lengths = pc.list_value_length(buckets).to_numpy()
    order = np.argsort(values, kind="stable")
    rows = np.arange(len(buckets)).repeat(lengths)[order]
    next_idx = np.argsort(order) + 1
    counts = values[order].searchsorted(values, "right") - next_idx
    for stop, length in zip(lengths.cumsum(), lengths):
        row_slice = slice(stop - length, stop)
        is_candidate = np.zeros(len(buckets), bool)
        is_candidate[rows[concat_ranges(next_idx[row_slice], counts[row_slice])]] = True
        yield np.flatnonzero(is_candidate)
