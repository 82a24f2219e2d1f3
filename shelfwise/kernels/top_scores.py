"""Top-k inner product search between one partition of queries and one shard of candidates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.kernels.arrays import position_in_run, to_matrix

NO_FLOOR = -1e300

_BOX_SIZE = 384
_SHELL_GROWTH = 3
_BOXES_AT_ONCE = 32
_QUERIES_AT_ONCE = 8192
_ROWS_AT_ONCE = 8192
_MAX_SHORTLIST = 1_000_000
_RESULT = pa.schema(
    {
        "id": pa.int64(),
        "pos": pa.int32(),
        "candidate": pa.int64(),
        "score": pa.float64(),
    }
)

ScoreEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


def compute_principal_axes(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a rotation onto the principal axes of the query directions, and each axis's weight.

    Rotating both queries and candidates preserves every score but concentrates it in a few
    coordinates, so bounding boxes split along those axes give tight bounds.
    """
    directions = queries / _safe_norms(queries)[:, None]
    eigenvalues, rotation = np.linalg.eigh(directions.T @ directions)
    return rotation, np.sqrt(np.abs(eigenvalues))


def partition_by_widest_axis(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Group the row indexes of nearby points by repeatedly splitting the highest-variance axis."""
    boxes, pending = [], [np.arange(len(points))]
    while pending:
        members = pending.pop()
        if len(members) <= size:
            boxes.append(members)
            continue
        split_axis = points[members[:: 1 + len(members) // 256]].var(axis=0).argmax()
        values = points[members, split_axis]
        min_size = max(1, len(members) // 8)
        split_idx = np.clip(
            np.count_nonzero(values <= values.mean()), min_size, len(members) - min_size
        )
        pending += np.split(members[values.argsort(kind="stable")], [split_idx])
    return boxes


def partition_by_norm(norms: np.ndarray, size: int) -> list[np.ndarray]:
    """Bucket row indexes by descending norm, with bucket sizes growing from about ``size``.

    Norms must be at most 1. Nearly equal norms stay together, so vectors that differ only in
    direction share a bucket.
    """
    negated_norms = -norms.round(3)
    sorted_keys = np.sort(negated_norms)
    boundaries = []
    while size < len(norms):
        boundaries.append(sorted_keys[size])
        size *= _SHELL_GROWTH
    buckets = np.searchsorted(boundaries, negated_norms, "right")
    return [np.flatnonzero(buckets == bucket) for bucket in np.unique(buckets)]


def compute_upper_bounds(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return an upper bound, per bounding box and query, on the score of any vector in the box."""
    return (
        np.hstack([high, low])
        @ np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).T
    )


def search_tile(
    lane: pa.Table, stock: pa.Table, k: int, decimals: int | None
) -> pa.Table:
    """Return the top ``k`` candidates per query. Those scoring below its ``floor`` may be omitted.

    Args:
        lane: Queries (``id``, ``features``, ``floor``) and excluded pairs (``id``, ``barred``).
        stock: Candidates (``id``, ``features``).
    """
    queries = lane.filter(pc.is_null(lane["barred"]))
    if not (len(queries) and len(stock)):
        return _RESULT.empty_table()
    vectors = queries["features"]
    min_scores = queries["floor"].to_numpy()
    sample_idx = np.arange(0, len(queries), 1 + len(queries) // _QUERIES_AT_ONCE)
    index = _CandidateIndex(
        stock, *compute_principal_axes(to_matrix(vectors.take(sample_idx))), k, decimals
    )
    is_exclusion = lane["barred"].is_valid()
    excluded_query = (
        pc.index_in(lane["id"], queries["id"])
        .filter(is_exclusion)
        .fill_null(-1)
        .to_numpy()
    )
    excluded_candidate = (
        pc.index_in(lane["barred"], pa.array(index.ids)).filter(is_exclusion).to_numpy()
    )
    results = []
    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        batch = slice(start, start + _QUERIES_AT_ONCE)
        exclusions = np.flatnonzero(
            (excluded_query >= batch.start) & (excluded_query < batch.stop)
        )
        exclusions = exclusions[excluded_candidate[exclusions].argsort()]
        query_idx, candidate_idx, scores = index.best(
            to_matrix(vectors[batch]),
            min_scores[batch],
            excluded_query[exclusions] - start,
            excluded_candidate[exclusions],
        )
        ids = queries["id"].take(start + query_idx)
        positions = position_in_run(query_idx) + 1
        results.append(
            pa.table([ids, positions, index.ids[candidate_idx], scores], schema=_RESULT)
        )
    return pa.concat_tables(results)


class _CandidateIndex:
    """An index of candidates in bounding boxes, most of which a query can prune without scoring.

    A box is pruned using its coordinate bounds or its maximum norm. Coordinate bounds are loose
    for noisy, high-dimensional vectors, so each box is built from a bucket of similar norms.

    The search uses approximate scores: single precision, rotated and scaled to at most 1. It
    keeps every candidate within rounding error of the top k, then reranks by exact score.
    Vectors stay in their stored precision and are converted to float64 only in small batches.
    """

    def __init__(
        self,
        stock: pa.Table,
        rotation: np.ndarray,
        axis_weights: np.ndarray,
        k: int,
        decimals: int | None,
    ) -> None:
        self.rotation = rotation
        self.k = k
        self.decimals = decimals
        ids = stock["id"].to_numpy()
        id_order = ids.argsort(kind="stable")
        vectors = (
            pc.list_flatten(stock["features"])
            .to_numpy()
            .reshape(len(ids), -1)[id_order]
        )
        prior_duplicates = _count_prior_duplicates(vectors)
        batches = [
            slice(row, row + _ROWS_AT_ONCE) for row in range(0, len(ids), _ROWS_AT_ONCE)
        ]
        norms = np.hstack(
            [np.linalg.norm(vectors[batch].astype(float), axis=1) for batch in batches]
        )
        self.scale = norms.max() or 1.0
        norms /= self.scale
        approx_vectors = np.empty(vectors.shape, np.float32)
        for batch in batches:
            approx_vectors[batch] = vectors[batch] @ (rotation / self.scale)
        boxes = [
            bucket[box]
            for bucket in partition_by_norm(norms, _BOX_SIZE)
            for box in partition_by_widest_axis(
                _scale_points(approx_vectors, bucket, axis_weights), _BOX_SIZE
            )
        ]
        order = np.concatenate(boxes)
        for matrix in (vectors, approx_vectors):
            matrix[:] = matrix[order]
        self.ids = ids[id_order[order]]
        self.vectors = vectors
        self.rough = approx_vectors
        self.edges = np.cumsum([0, *map(len, boxes)])
        starts = self.edges[:-1]
        sizes = np.diff(self.edges).astype(np.float32)
        self.low = np.minimum.reduceat(self.rough, starts)
        self.high = np.maximum.reduceat(self.rough, starts)
        self.longest = np.maximum.reduceat(norms[order], starts).astype(np.float32)
        self.centres = np.add.reduceat(self.rough, starts) / sizes[:, None]
        # Ties are broken by smaller id. Count the candidates that outrank an entire box on a tie:
        # among all candidates, which tie for a zero query, and among duplicates of a vector.
        self.smaller_ids = np.minimum.reduceat(order, starts)
        self.earlier_copies = np.minimum.reduceat(prior_duplicates[order], starts)

    def best(
        self,
        queries: np.ndarray,
        min_scores: np.ndarray,
        excluded_query: np.ndarray,
        barred: np.ndarray,
    ) -> ScoreEntries:
        """Return query indexes, candidate indexes and scores for each query's top k, best first.

        ``barred`` holds the excluded candidate indexes and must be sorted.
        """
        k = self.k
        norms = _safe_norms(queries)
        is_zero = ~queries.any(axis=1)
        approx_queries = (queries @ self.rotation / norms[:, None]).astype(np.float32)
        score_scale = norms * self.scale
        margin = (
            2.0**-21 * (queries.shape[1] + 4)
            + tie_tolerance(self.decimals) / score_scale
        )
        top_scores = np.repeat(
            np.maximum(min_scores, -2 * score_scale)[:, None] / score_scale[:, None],
            k,
            axis=1,
        )
        top_scores = top_scores.astype(np.float32)
        thresholds = top_scores[:, 0] - margin
        search_depth = k + np.bincount(excluded_query, minlength=len(queries))
        shortlist = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        num_added = 0

        for box, active_idx in self._visits(approx_queries, thresholds):
            tie_rank = np.where(
                is_zero[active_idx], self.smaller_ids[box], self.earlier_copies[box]
            )
            active_idx = active_idx[tie_rank < search_depth[active_idx]]
            if not len(active_idx):
                continue
            start, stop = self.edges[box : box + 2]
            scores = self.rough[start:stop] @ approx_queries[active_idx].T
            exclusions = slice(*barred.searchsorted([start, stop]))
            column = active_idx.searchsorted(excluded_query[exclusions]) % len(
                active_idx
            )
            is_active = active_idx[column] == excluded_query[exclusions]
            scores[barred[exclusions][is_active] - start, column[is_active]] = -np.inf

            meets_threshold = scores.max(axis=0) >= thresholds[active_idx]
            active_idx = active_idx[meets_threshold]
            scores = scores.T[meets_threshold]
            top_scores[active_idx] = np.partition(
                np.hstack([top_scores[active_idx], scores]), -k
            )[:, -k:]
            thresholds[active_idx] = top_scores[active_idx, 0] - margin[active_idx]
            row, column = np.nonzero(scores >= thresholds[active_idx, None])
            shortlist.append((active_idx[row], start + column, scores[row, column]))
            if (num_added := num_added + len(row)) > _MAX_SHORTLIST:
                query_idx, candidate_idx, exact_scores = self._decide(
                    queries, shortlist, thresholds
                )
                shortlist = [
                    (query_idx, candidate_idx, np.full_like(exact_scores, np.inf))
                ]
                num_added = 0
        return self._decide(queries, shortlist, thresholds)

    def _visits(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each box with the indexes of the queries whose thresholds it could meet.

        The caller raises ``thresholds`` in place during iteration. Bounds are computed for a
        batch of boxes at a time, so their memory use does not grow with the shard.
        """
        # Search each query's most promising box first to get a high threshold for pruning the rest.
        batches = np.array_split(queries, 1 + len(self.centres) // _BOXES_AT_ONCE)
        initial_box = np.hstack(
            [(batch @ self.centres.T).argmax(axis=1) for batch in batches]
        )
        for box in np.unique(initial_box):
            yield box, np.flatnonzero(
                (initial_box == box) & (self.longest[box] >= thresholds)
            )
        order = np.argsort(-self.longest)
        for boxes in np.split(order, range(_BOXES_AT_ONCE, len(order), _BOXES_AT_ONCE)):
            eligible_idx = np.flatnonzero(self.longest[boxes[0]] >= thresholds)
            if not len(eligible_idx):
                return
            bounds = compute_upper_bounds(
                queries[eligible_idx], self.low[boxes], self.high[boxes]
            )
            np.minimum(bounds, self.longest[boxes, None], out=bounds)
            should_search = (bounds >= thresholds[eligible_idx]) & (
                boxes[:, None] != initial_box[eligible_idx]
            )
            for row in np.flatnonzero(should_search.any(axis=1)):
                columns = np.flatnonzero(should_search[row])
                active_idx = eligible_idx[columns]
                yield boxes[row], active_idx[
                    bounds[row, columns] >= thresholds[active_idx]
                ]

    def _decide(
        self, queries: np.ndarray, shortlist: list[ScoreEntries], thresholds: np.ndarray
    ) -> ScoreEntries:
        """Rerank by exact score, summing in a fixed order so identical vectors tie exactly."""
        query_idx, candidate_idx, approx_scores = map(np.concatenate, zip(*shortlist))
        meets_threshold = approx_scores >= thresholds[query_idx]
        query_idx, candidate_idx = (
            query_idx[meets_threshold],
            candidate_idx[meets_threshold],
        )
        scores = sum(
            q[query_idx] * c[candidate_idx] for q, c in zip(queries.T, self.vectors.T)
        )
        if self.decimals is not None:
            scores = scores.round(self.decimals)
        order = np.lexsort((self.ids[candidate_idx], -scores, query_idx))
        top_k = order[position_in_run(query_idx[order]) < self.k]
        return query_idx[top_k], candidate_idx[top_k], scores[top_k]


def tie_tolerance(decimals: int | None) -> float:
    """Return the maximum difference between two exact scores that can tie after rounding."""
    return 0.0 if decimals is None else 10.0**-decimals


def _safe_norms(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's L2 norm, using 1 for zero vectors to avoid division by zero."""
    norms = np.linalg.norm(vectors, axis=1)
    return np.where(norms > 0, norms, 1.0)


def _scale_points(
    points: np.ndarray, rows: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the selected rows with each axis scaled by its weight, making only one copy."""
    selected = points[rows]
    selected *= weights.astype(selected.dtype)
    return selected


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Return a lower bound on the number of duplicates preceding each vector."""
    weights = np.sqrt(np.arange(2, vectors.shape[1] + 2))
    order = sum(axis * weight for axis, weight in zip(vectors.T, weights)).argsort(
        kind="stable"
    )
    sorted_vectors = vectors[order]
    is_run_start = (sorted_vectors[1:] != sorted_vectors[:-1]).any(axis=1)
    return position_in_run(np.append(0, is_run_start.cumsum()))[order.argsort()]
