"""MinHash over all subsequences of a text (Peng, Wang and Deng, 2023), and match verification.

An *n-gram* here is a subsequence of exactly ``min_words`` words, the minimum passage length.
Tokens are word shingles. Positions in results are UTF-8 byte offsets from the start of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfwise.kernels.arrays import concat_ranges
from shelfwise.llm.kernels.words import (
    chunks,
    coalesce_batches,
    split_words_with_offsets,
    mix64,
    number_repeats,
    hash_shingles,
    split_batches,
)

_LOW_BITS_MASK = 0xFFFFFFFF
# Break ties between equal hashes by hashed position, which keeps trees shallow for periodic text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)
_WINDOWS_PER_BATCH = 1 << 14
_EXCERPTS_PER_BATCH = 1 << 11

# Whether a run is the only, the first or a later occurrence of its signature in its batch.
ALONE, LEADS, FOLLOWS = range(3)

RunFinder = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_SPAN_FIELDS = ("start", "stop", "source_start", "source_stop")
_PASSAGE_LIST_TYPE = pa.list_(
    pa.struct(
        [*((name, pa.int32()) for name in _SPAN_FIELDS), ("similarity", pa.float64())]
    )
)
_EXCERPTS_SCHEMA = pa.schema(
    {
        "signature": pa.int64(),
        "seeks": pa.bool_(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "text": pa.string(),
    }
)
_LOCATED_PASSAGE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "source_id": pa.int64(),
        "source_start": pa.int32(),
        "source_stop": pa.int32(),
        "similarity": pa.float64(),
    }
)


def find_compact_windows(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Return rows ``left``, ``centre`` and ``right`` for the windows of at least ``width`` tokens.

    These are the upper nodes of the Cartesian tree of each range ``[left, right)``, in text order.
    Every subsequence of a window that includes its centre has the centre's hash as its minimum.
    """
    positions = np.arange(len(hashes) + 1, dtype=np.uint64)
    priorities = positions * _HASH_MULTIPLIER & _LOW_BITS_MASK
    priorities[:-1] |= hashes << 32
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide_enough := right - left >= width).any():
        left = left[is_wide_enough]
        right = right[is_wide_enough]
        min_priority = np.minimum.reduceat(priorities, _interleave(left, right))[::2]
        centre = (min_priority * _HASH_MULTIPLIER_INVERSE & _LOW_BITS_MASK).view(
            np.int64
        )
        levels.append(np.stack([left, centre, right]))
        left = _interleave(left, centre + 1)
        right = _interleave(centre, right)
    windows = np.hstack(levels)
    return windows[:, np.argsort(windows[1])]


def signature_runs(
    batches: Iterable[pa.RecordBatch],
    min_words: int,
    shingle_words: int,
    bands: int,
    band_size: int,
) -> Iterator[pa.RecordBatch]:
    """For each band, yield the runs of consecutive n-grams that share all its MinHash values.

    The start positions of a window's n-grams form an interval. Intersecting those intervals across
    the band's hash functions gives intervals with one ``signature`` each.
    """
    width = min_words - shingle_words + 1
    for batch in split_batches(batches):
        words, starts, stops = split_words_with_offsets(batch["text"])
        tokens = hash_shingles(words.hashes(), shingle_words)
        ranges = words.bounds[:-1], words.bounds[1:] - shingle_words + 1
        for band in range(bands):
            seeds = np.arange(band * band_size, (band + 1) * band_size, dtype=np.uint64)
            trees = [
                find_compact_windows(mix64(tokens + seed), *ranges, width)
                for seed in seeds
            ]
            starts_by_tree = [
                np.maximum(left, centre - width + 1) for left, centre, _ in trees
            ]
            first = np.sort(np.concatenate(starts_by_tree))
            first = first[np.diff(first, prepend=-1) > 0]
            last = len(tokens)
            signature = np.full(len(first), band, np.uint64)
            for interval_starts, tree in zip(starts_by_tree, trees):
                _, centre, right = tree[
                    :, interval_starts.searchsorted(first, "right") - 1
                ]
                last = np.minimum(last, np.minimum(centre, right - width))
                signature = mix64(signature + tokens[centre])
            yield pa.record_batch(
                {
                    "signature": signature.view(np.int64),
                    "doc_id": batch["doc_id"].take(
                        words.bounds.searchsorted(first, "right") - 1
                    ),
                    "start": starts[first].astype(np.int32),
                    "length": (stops[last + min_words - 1] - starts[first]).astype(
                        np.int32
                    ),
                    "band": np.full(len(first), band, np.int32),
                }
            )


def stretch_hashes(
    batches: Iterable[pa.RecordBatch], min_words: int, numbered: bool = False
) -> Iterator[pa.RecordBatch]:
    """Yield the hash and span of every n-gram in excerpts that begin at byte offset ``start``.

    If ``numbered``, add a ``place`` column: the excerpt's ``start`` plus the n-gram's index in it.
    """
    for batch in split_batches(batches):
        words, starts, stops = split_words_with_offsets(batch["text"])
        counts = np.maximum(np.diff(words.bounds) - min_words + 1, 0)
        first = concat_ranges(words.bounds[:-1], counts)
        rows = batch.select(["doc_id", "start"]).take(
            np.arange(len(batch)).repeat(counts)
        )
        ngrams = pa.record_batch(
            {
                "signature": hash_shingles(words.hashes(), min_words)[first].view(
                    np.int64
                ),
                "doc_id": rows["doc_id"],
                "start": (rows["start"].to_numpy() + starts[first]).astype(np.int32),
                "length": (stops[first + min_words - 1] - starts[first]).astype(
                    np.int32
                ),
            }
        )
        if numbered:
            positions = (
                rows["start"].to_numpy() + first - words.bounds[:-1].repeat(counts)
            )
            ngrams = ngrams.append_column("place", pa.array(positions, pa.int32()))
        yield ngrams


def with_roles(
    batches: Iterable[pa.RecordBatch], find_runs: RunFinder
) -> Iterator[pa.RecordBatch]:
    """Find the runs in each coalesced batch and add a ``role`` column.

    A run whose signature is unique in the batch is ``ALONE``. Otherwise, the first occurrence is
    marked ``LEADS`` and the rest ``FOLLOWS``.
    """
    for batch in coalesce_batches(batches):
        runs = pa.concat_batches(list(find_runs([batch])))
        signature, *tiebreakers = (
            runs[name].to_numpy() for name in ("signature", "start", "doc_id")
        )
        order = np.argsort(signature)
        equals_next = np.diff(signature[order]) == 0
        has_duplicate = np.zeros(len(runs), bool)
        has_duplicate[order[1:][equals_next]] = has_duplicate[
            order[:-1][equals_next]
        ] = True
        rows = np.flatnonzero(has_duplicate)
        rows = rows[np.lexsort([column[rows] for column in (*tiebreakers, signature)])]
        roles = np.where(has_duplicate, LEADS, ALONE).astype(np.int8)
        roles[rows[1:][np.diff(signature[rows]) == 0]] = FOLLOWS
        yield runs.append_column("role", pa.array(roles))


def verify_excerpts(
    excerpts: pa.Array,
    sources: pa.Array,
    min_words: int,
    shingle_words: int,
    threshold: float,
) -> pa.Array:
    """For each excerpt, return the passages that are near-duplicates of part of its source."""
    width, matches = min_words - shingle_words + 1, []
    for rows in chunks(excerpts):
        sides = (
            _iter_shingles_with_offsets(side[rows], shingle_words)
            for side in (excerpts, sources)
        )
        for (query_tokens, starts, stops), (
            source_tokens,
            source_starts,
            source_stops,
        ) in zip(*sides):
            passages = find_similar_passages(
                query_tokens, source_tokens, width, threshold
            )
            matches.append(
                [
                    (
                        starts[first],
                        stops[last],
                        source_starts[low],
                        source_stops[high],
                        similarity,
                    )
                    for first, last, low, high, similarity in passages
                ]
            )
    return pa.array(matches, _PASSAGE_LIST_TYPE)


def min_token_overlap(width: int, threshold: float) -> int:
    """Return the overlap two n-grams of ``width`` tokens need to meet the Jaccard threshold."""
    return 1 + sum(
        overlap / (2 * width - overlap) < threshold for overlap in range(1, width + 1)
    )


def runs_in_context(
    batches: Iterable[pa.RecordBatch], margin: int
) -> Iterator[pa.RecordBatch]:
    """Extract the ``text`` of each of a document's ``runs``, plus ``margin`` words on each side."""
    for batch in split_batches(batches):
        words, starts, stops = split_words_with_offsets(batch["text"])
        excerpts = []
        for row, low, high in zip(batch.to_pylist(), words.bounds, words.bounds[1:]):
            data = row["text"].encode()
            for run in row["runs"]:
                first = low + starts[low:high].searchsorted(run["start"]) - margin
                last = low + stops[low:high].searchsorted(run["stop"]) + margin
                start = starts[max(first, low)]
                stop = stops[min(last, high - 1)]
                text = data[start:stop].decode()
                excerpts.append(
                    {**run, "doc_id": row["doc_id"], "start": start, "text": text}
                )
                if len(excerpts) == _EXCERPTS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(excerpts, _EXCERPTS_SCHEMA)
                    excerpts = []
        yield pa.RecordBatch.from_pylist(excerpts, _EXCERPTS_SCHEMA)


def find_tile_passages(
    tiles: pa.Table, min_words: int, shingle_words: int, threshold: float
) -> pa.Table:
    """Find passages in query excerpts that nearly duplicate source excerpts of earlier documents.

    Rows where ``seeks`` is true are queries and the rest are sources. Only excerpts with the same
    ``signature`` and ``tile`` are compared.
    """
    width, matches = min_words - shingle_words + 1, []
    sort_keys = ("signature", "tile", "seeks", "doc_id", "start")
    tiles = tiles.sort_by([(name, "ascending") for name in sort_keys])
    signatures, tile_ids, is_query, ids, offsets = (
        tiles[name].to_numpy() for name in sort_keys
    )
    tokens, starts, stops = zip(
        *_iter_shingles_with_offsets(tiles["text"].combine_chunks(), shingle_words)
    )

    def locate_span(row: int, first: int, last: int) -> tuple[int, int, int]:
        return (
            ids[row],
            offsets[row] + starts[row][first],
            offsets[row] + stops[row][last],
        )

    boundaries = np.flatnonzero(np.diff(signatures) | np.diff(tile_ids)) + 1
    for begin, end in pairwise([0, *boundaries, len(tiles)]):
        num_sources = np.count_nonzero(~is_query[begin:end])
        duplicates = _iter_duplicate_passages(
            tokens[begin:end], ids[begin:end], num_sources, width, threshold
        )
        for row, source, first, last, low, high, similarity in duplicates:
            matches.append(
                (
                    *locate_span(begin + row, first, last),
                    *locate_span(begin + source, low, high),
                    similarity,
                )
            )
    return pa.table(
        pa.RecordBatch.from_struct_array(pa.array(matches, _LOCATED_PASSAGE_TYPE))
    )


def _iter_duplicate_passages(
    tokens: tuple[np.ndarray, ...],
    ids: np.ndarray,
    num_sources: int,
    width: int,
    threshold: float,
) -> Iterator[tuple]:
    """Yield the query row, source row and passage of each match in a tile.

    The first ``num_sources`` rows are the sources. They are tried earliest first, and skipped only
    if they cannot cover any token that is not already matched.
    """
    min_overlap = min_token_overlap(width, threshold)
    vocabulary, codes = np.unique(np.concatenate(tokens), return_inverse=True)
    codes = [
        codes[low:high]
        for low, high in pairwise(accumulate(map(len, tokens), initial=0))
    ]
    membership = np.zeros((len(vocabulary), num_sources), bool)
    for source in range(num_sources):
        membership[codes[source], source] = True
    for row in range(num_sources, len(tokens)):
        in_source = membership[codes[row], : ids[:num_sources].searchsorted(ids[row])]
        candidates = np.flatnonzero(in_source.sum(axis=0) >= min_overlap)
        if not len(candidates):
            continue
        coverable = _find_coverable_tokens(in_source.T[candidates], width, min_overlap)
        while (adds_coverage := coverable.any(axis=1)).any():
            candidates = candidates[adds_coverage]
            coverable = coverable[adds_coverage]
            source, coverable[0] = candidates[0], False
            passages = find_similar_passages(
                tokens[row], tokens[source], width, threshold
            )
            for first, last, *rest in passages:
                yield row, source, first, last, *rest
                coverable[:, first : last + 1] = False


def find_similar_passages(
    query_tokens: np.ndarray, source_tokens: np.ndarray, width: int, threshold: float
) -> Iterator[tuple[int, int, int, int, float]]:
    """Yield each passage's first and last token index on both sides, and its Jaccard similarity.

    Tokens are matched one to one. A query n-gram passes if it meets the threshold against the
    source n-gram that starts at its first token's match. A passage is a union of passing n-grams,
    trimmed to matched tokens, that still has at least ``width`` tokens.
    """
    if np.array_equal(query_tokens, source_tokens):
        yield 0, len(query_tokens) - 1, 0, len(query_tokens) - 1, 1.0
        return
    _, query_idx, source_idx = np.intersect1d(
        number_repeats(query_tokens), number_repeats(source_tokens), True, True
    )
    alignment = np.full(len(query_tokens), -1, np.int32)
    alignment[query_idx] = source_idx
    ngrams = sliding_window_view(alignment, width)
    candidate_starts = np.flatnonzero(ngrams[:, 0] >= 0)
    coverage_delta = np.zeros(len(query_tokens) + 1, np.int64)
    is_endpoint = np.zeros(len(query_tokens), bool)
    for first_idx in np.split(
        candidate_starts,
        range(_WINDOWS_PER_BATCH, len(candidate_starts), _WINDOWS_PER_BATCH),
    ):
        offsets = ngrams[first_idx] - alignment[first_idx, None]
        in_window = (offsets >= 0) & (offsets < width)
        overlap = in_window.sum(axis=1)
        is_similar = overlap / (2 * width - overlap) >= threshold
        first_idx = first_idx[is_similar]
        last_idx = first_idx + width - 1 - in_window[is_similar, ::-1].argmax(axis=1)
        is_endpoint[first_idx] = is_endpoint[last_idx] = True
        coverage_delta[first_idx] += 1
        np.subtract.at(coverage_delta, last_idx + 1, 1)
    boundaries = np.flatnonzero(np.diff(coverage_delta.cumsum() > 0, prepend=False))
    for first, stop in boundaries.reshape(-1, 2):
        if stop - first >= width:
            source_positions = alignment[first:stop]
            endpoints = source_positions[is_endpoint[first:stop]]
            low, high = endpoints.min(), endpoints.max()
            overlap = np.count_nonzero(
                (source_positions >= low) & (source_positions <= high)
            )
            yield first, stop - 1, low, high, overlap / (
                stop - first + high + 1 - low - overlap
            )


def _find_coverable_tokens(
    in_source: np.ndarray, width: int, min_overlap: int
) -> np.ndarray:
    """Return an upper-bound mask of the query tokens that each source's passages could cover.

    ``in_source`` marks which query tokens occur in each source.
    """
    positions = np.arange(in_source.shape[1], dtype=np.int32)
    counts = in_source.cumsum(axis=1, dtype=np.int32)
    starts = slice(len(positions) - width + 1)
    can_match = in_source[:, starts] & (
        counts[:, width - 1 :] - counts[:, starts] + 1 >= min_overlap
    )
    last_hit = np.maximum.accumulate(np.where(in_source, positions, -1), axis=1)
    match_ends = np.full(in_source.shape, -1, np.int32)
    match_ends[:, starts] = np.where(can_match, last_hit[:, width - 1 :], -1)
    covered = np.maximum.accumulate(match_ends, axis=1) >= positions
    return covered & (covered.sum(axis=1, keepdims=True) >= width)


def _iter_shingles_with_offsets(
    texts: pa.Array, shingle_words: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each text's shingle hashes with their start and stop byte offsets.

    Every text must have at least ``shingle_words`` words.
    """
    words, starts, stops = split_words_with_offsets(texts)
    shingles = hash_shingles(words.hashes(), shingle_words)
    for first, stop in zip(words.bounds, words.bounds[1:]):
        text_slice = slice(first, stop - shingle_words + 1)
        yield shingles[text_slice], starts[text_slice], stops[
            first + shingle_words - 1 : stop
        ]


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.stack([even, odd], axis=1).ravel()
