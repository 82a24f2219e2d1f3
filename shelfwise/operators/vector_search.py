"""Exact top-k search by dot product between two tables of vectors.

The search is split into tiles, each pairing a query partition (lane) with a candidate shard, both
of bounded size. Candidates that exceed one shard are partitioned spatially, and high-norm vectors
get a dedicated shard if they tend to score highest. Each query searches its most promising shard
first, then only the shards whose bounding-box and norm upper bounds both reach its k-th best score.
The same pruning is applied to smaller boxes within a tile. Only top-k results are emitted as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sqrt,
    struct,
)

from shelfwise.functions.vectors import dot
from shelfwise.kernels.arrays import to_list_array, to_matrix
from shelfwise.kernels.top_scores import (
    NO_FLOOR,
    compute_principal_axes,
    search_tile,
    partition_by_widest_axis,
    tie_tolerance,
    compute_upper_bounds,
)
from shelfwise.operators.blocks import block_count, repartition_by_block, map_blocks
from shelfwise.operators.joins import (
    explode_salts,
    hash_salt,
    skew_safe_join,
    union_by_name,
)
from shelfwise.operators.ranking import top_per_group
from shelfwise.sources.scratch import materialize, materialize_with_metrics

SHARD_SIZE = 250_000
LANE_SIZE = 100_000

_MAX_REGIONS = 1024
_SAMPLE_PER_REGION = 100
_QUERY_SAMPLE = 2000
_PILOTS = 200
_LONG_REGION = 0
# Number of excluded pairs that count as one query when sizing lanes.
_BARS_PER_QUERY = 20


def top_k_by_dot(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    excluded: DataFrame | None = None,
    decimals: int | None = None,
    shard_size: int = SHARD_SIZE,
    lane_size: int = LANE_SIZE,
) -> DataFrame:
    """Return the top ``k`` candidates per query by ``score``, with a 1-based rank in ``pos``.

    Ties are broken by ascending candidate id.

    Args:
        queries: Query vectors in ``features``, with a unique bigint id as the first column.
        candidates: Same schema as ``queries``, but with a differently named id column.
        excluded: Query and candidate id pairs to exclude. Duplicates and unknown ids are allowed.
        decimals: Round scores to this many decimal places before ranking.
    """
    if k < 1:
        raise ValueError(f"A list needs at least one place, not {k}")
    query_id = queries.columns[0]
    candidate_id = candidates.columns[0]
    queries = queries.select(query_id, "features", lit(NO_FLOOR)).toDF(
        "id", "features", "floor"
    )
    corpus = candidates.select(candidate_id, "features").toDF("id", "features")
    if excluded is not None:
        excluded = excluded.select(query_id, candidate_id).toDF("id", "barred").dropna()
    search = _TiledSearch(k, decimals, excluded, shard_size, lane_size)

    query_flags = queries.select(lit(True).alias("asks")).union(
        corpus.select(lit(False))
    )
    query_count, corpus_count = query_flags.agg(
        count_if("asks"), count_if(~col("asks"))
    ).first()
    if query_count and corpus_count > shard_size:
        results = search.in_many_shards(queries, query_count, corpus, corpus_count)
    else:
        results = search.in_one_shard(
            queries, query_count, corpus if query_count else corpus.limit(0)
        )
    results = results.select("id", "pos", "candidate", "score")
    return results.toDF(query_id, "pos", candidate_id, "score")


@dataclass(frozen=True)
class _TiledSearch:
    """Partitions the queries and the candidate ``corpus`` into tiles and scores each tile."""

    k: int
    decimals: int | None
    excluded: DataFrame | None
    shard_size: int
    lane_size: int

    def in_one_shard(
        self, queries: DataFrame, query_count: int, corpus: DataFrame
    ) -> DataFrame:
        load = query_count
        if self.excluded is not None:
            exclusions = self.excluded.join(
                corpus.select("id").toDF("barred"), "barred", "left_semi"
            )
            exclusions = materialize(
                skew_safe_join(exclusions, queries, "id", "left_semi").distinct()
            )
            queries = _with_score_thresholds(queries, exclusions)
            load = load + exclusions.count() // _BARS_PER_QUERY
        num_lanes = block_count(queries.sparkSession, load, self.lane_size)
        return self._score(
            queries.withColumn("block", hash_salt(num_lanes, "id")),
            corpus.withColumn("block", explode_salts(num_lanes)),
            num_lanes,
        )

    def in_many_shards(
        self, queries: DataFrame, query_count: int, corpus: DataFrame, corpus_count: int
    ) -> DataFrame:
        """Search each query's initial shard, then any other shards that cannot be pruned.

        Shards are keyed by ``(region, piece)``. Large regions are hash-partitioned into several.
        """
        num_regions = min(_MAX_REGIONS, math.ceil(2 * corpus_count / self.shard_size))
        query_sample = _sample_vectors(queries, query_count, _QUERY_SAMPLE)
        rotation, axis_weights = compute_principal_axes(query_sample)
        corpus_sample = _sample_vectors(
            corpus, corpus_count, num_regions * _SAMPLE_PER_REGION
        )
        norm_threshold = _high_norm_threshold(
            query_sample, corpus_sample, self.shard_size / 2 / corpus_count
        )
        corpus = materialize(
            _assign_regions(
                corpus,
                corpus_sample,
                rotation * axis_weights,
                num_regions,
                norm_threshold,
            )
        )
        index = _RegionIndex.measure(corpus, rotation, self.shard_size)
        num_shards = _lookup_by_region(dict(zip(index.regions.tolist(), index.pieces)))
        corpus = corpus.withColumn("piece", hash_salt(num_shards, "id"))
        exclusions = None
        if self.excluded is not None:
            candidate_shards = corpus.select(
                col("id").alias("barred"), "region", "piece"
            )
            exclusions = materialize(
                skew_safe_join(self.excluded, candidate_shards, "barred")
            )

        initial_probes = materialize(
            index.send_home(queries).withColumn("piece", hash_salt(num_shards, "id"))
        )
        initial_results = materialize(
            self._visit(initial_probes, corpus, exclusions, index)
        )
        thresholds = initial_results.filter(col("pos") == self.k).select(
            "id", col("score").alias("floor")
        )
        probed_queries = initial_probes.select(
            "id", "features", struct("region", "piece").alias("home")
        )
        probed_queries = probed_queries.join(thresholds, "id", "left").fillna(
            {"floor": NO_FLOOR}
        )
        pending, metrics = materialize_with_metrics(
            _pending_queries(
                index.send_where_needed(probed_queries, self.decimals), num_shards
            ),
            rows=F.count("*"),
        )
        if not metrics["rows"]:
            return initial_results
        probes = (
            pending.select(
                "id", "features", "floor", "home", explode("regions").alias("region")
            )
            .withColumn("piece", explode_salts(num_shards))
            .filter(struct("region", "piece") != col("home"))
        )
        results = initial_results.union(
            self._visit(probes, corpus, exclusions, index)
        ).drop("pos")
        return top_per_group(results, ["id"], [desc("score"), "candidate"], self.k)

    def _visit(
        self,
        probes: DataFrame,
        corpus: DataFrame,
        exclusions: DataFrame | None,
        index: _RegionIndex,
    ) -> DataFrame:
        """Score queries against their assigned shards. Hot shards get more lanes to limit skew."""
        load = F.count("*")
        if exclusions is not None:
            exclusions = exclusions.join(
                probes, ["id", "region", "piece"], "left_semi"
            ).distinct()
            probes = _with_score_thresholds(probes, materialize(exclusions))
            load = F.count("floor") + F.count("barred") / _BARS_PER_QUERY
        load_by_region = dict(probes.groupBy("region").agg(load).collect())
        lane_counts, block_offsets, num_blocks = {}, {}, 0
        for region, num_shards in zip(index.regions.tolist(), index.pieces):
            lane_counts[region] = math.ceil(
                load_by_region.get(region, 0) / num_shards / self.lane_size
            )
            block_offsets[region] = num_blocks
            num_blocks += num_shards * lane_counts[region]
        num_lanes = _lookup_by_region(lane_counts)
        block = (
            _lookup_by_region(block_offsets) + col("piece") * num_lanes + col("lane")
        )

        probes = probes.filter(num_lanes > 0).withColumn(
            "lane", hash_salt(num_lanes, "region", "id")
        )
        corpus = corpus.filter(num_lanes > 0).withColumn(
            "lane", explode_salts(num_lanes)
        )
        return self._score(
            probes.withColumn("block", block),
            corpus.withColumn("block", block),
            max(1, num_blocks),
        )

    def _score(
        self, queries: DataFrame, corpus: DataFrame, num_blocks: int
    ) -> DataFrame:
        if self.excluded is None:
            queries = queries.withColumn("barred", lit(None).cast("bigint"))
        return map_blocks(
            repartition_by_block(
                queries.select("block", "id", "features", "floor", "barred"), num_blocks
            ),
            repartition_by_block(corpus.select("block", "id", "features"), num_blocks),
            search_tile,
            "id bigint, pos int, candidate bigint, score double",
            k=self.k,
            decimals=self.decimals,
        )


@dataclass(frozen=True)
class _RegionIndex:
    """Shard count, centroid, bounding box and maximum norm of each region, in the rotated basis.

    Holds at most ``_MAX_REGIONS`` regions.
    """

    rotation: np.ndarray
    regions: np.ndarray
    pieces: list[int]
    centres: np.ndarray
    low: np.ndarray
    high: np.ndarray
    longest: np.ndarray

    @classmethod
    def measure(
        cls, corpus: DataFrame, rotation: np.ndarray, shard_size: int
    ) -> _RegionIndex:
        rotated = _with_computed_column(
            corpus, "place array<double>", lambda _, v: to_list_array(v @ rotation)
        )
        coords = [col("place")[axis] for axis in range(len(rotation))]
        coord_aggs = [
            array(*map(aggregate, coords)) for aggregate in (avg, F.min, F.max)
        ]
        max_norm = sqrt(F.max(dot("place", "place", len(rotation))))
        rows = (
            rotated.groupBy("region").agg(F.count("*"), *coord_aggs, max_norm).collect()
        )
        regions, sizes, *region_stats = zip(*sorted(rows))
        shard_counts = [math.ceil(size / shard_size) for size in sizes]
        return cls(
            rotation,
            np.array(regions, np.int32),
            shard_counts,
            *map(np.array, region_stats),
        )

    def send_home(self, queries: DataFrame) -> DataFrame:
        """Add the ``region`` that each query searches first.

        This is the high-norm region if there is one, otherwise the one with the top centroid score.
        """
        if _LONG_REGION in self.regions:
            return queries.withColumn("region", lit(_LONG_REGION))
        regions = self.regions
        centroids = self.rotation @ self.centres.T
        return _with_computed_column(
            queries, "region int", lambda _, v: regions[(v @ centroids).argmax(1)]
        )

    def send_where_needed(self, queries: DataFrame, decimals: int | None) -> DataFrame:
        """Add the ``regions`` whose score upper bound reaches the query's threshold (``floor``)."""
        rotation, regions = self.rotation, self.regions
        epsilon = 1e-12 * np.abs([self.low, self.high]).max()
        low = self.low - epsilon
        high = self.high + epsilon
        max_norms = self.longest + epsilon

        def select_regions(batch: pa.RecordBatch, vectors: np.ndarray) -> pa.Array:
            thresholds = batch["floor"].to_numpy() - tie_tolerance(decimals)
            norm_bounds = np.outer(max_norms, np.linalg.norm(vectors, axis=1))
            bounds = np.minimum(
                compute_upper_bounds(vectors @ rotation, low, high), norm_bounds
            )
            query_idx, region_idx = np.nonzero((bounds >= thresholds).T)
            offsets = np.searchsorted(query_idx, np.arange(len(batch) + 1))
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), regions[region_idx]
            )

        return _with_computed_column(queries, "regions array<int>", select_regions)


def _with_score_thresholds(queries: DataFrame, exclusions: DataFrame) -> DataFrame:
    # Arrow writes an empty array far faster than a null one.
    return union_by_name(queries, exclusions.withColumn("features", array()))


def _sample_vectors(vectors: DataFrame, count: int, size: int) -> np.ndarray:
    """Sample about ``size`` of ``count`` vectors. The sample affects partitioning, not results."""
    sample = vectors.select("features").sample(min(1.0, size / count), seed=0)
    return to_matrix(sample.toArrow()["features"])


def _pending_queries(queries: DataFrame, num_shards: Column) -> DataFrame:
    """Return the queries whose ``regions`` include a shard other than the initial (``home``) one."""
    has_other_regions = F.size(array_remove("regions", col("region"))) > 0
    with_initial_region = queries.withColumn("region", col("home.region"))
    return with_initial_region.filter(has_other_regions | (num_shards > 1)).drop(
        "region"
    )


def _high_norm_threshold(
    queries: np.ndarray, sample: np.ndarray, fraction: float
) -> float:
    """Return the norm exceeded by the top ``fraction`` of the sample.

    Returns infinity unless most sampled queries have their best match among those vectors.
    """
    norms = np.linalg.norm(sample, axis=1)
    # The margin avoids separating norms that differ only by rounding error.
    threshold = np.quantile(norms, 1 - fraction) * 1.001
    best_matches = [
        (sample @ query).argmax() for query in queries[:: 1 + len(queries) // _PILOTS]
    ]
    return threshold if np.mean(norms[best_matches] > threshold) > 0.5 else math.inf


def _assign_regions(
    corpus: DataFrame,
    sample: np.ndarray,
    axes: np.ndarray,
    count: int,
    norm_threshold: float,
) -> DataFrame:
    """Assign each vector to the ``region`` with the nearest centroid along the weighted ``axes``.

    Vectors with a norm above ``norm_threshold`` go to the high-norm region instead.
    """
    projected = sample @ axes
    boxes = partition_by_widest_axis(projected, math.ceil(1.5 * len(projected) / count))
    largest_boxes = sorted(boxes, key=len, reverse=True)[: _MAX_REGIONS - 1]
    centroids = np.array([projected[box].mean(axis=0) for box in largest_boxes])

    def compute_region_ids(_: pa.RecordBatch, vectors: np.ndarray) -> np.ndarray:
        similarity = vectors @ axes @ centroids.T - (centroids**2).sum(axis=1) / 2
        is_high_norm = np.linalg.norm(vectors, axis=1) > norm_threshold
        return np.where(
            is_high_norm, _LONG_REGION, 1 + similarity.argmax(axis=1)
        ).astype(np.int32)

    return _with_computed_column(corpus, "region int", compute_region_ids)


def _with_computed_column(
    rows: DataFrame, field_ddl: str, compute: Callable
) -> DataFrame:
    """Add the column ``field_ddl`` ("name type"), computed from each Arrow batch and its vectors."""

    def append_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = compute(batch, to_matrix(batch["features"]))
            yield batch.append_column(field_ddl.split()[0], pa.array(values))

    return rows.mapInArrow(append_column, f"{rows.schema.toDDL()}, {field_ddl}")


def _lookup_by_region(values: dict[int, int]) -> Column:
    elements = ", ".join(
        str(values.get(region, 0)) for region in range(max(values) + 1)
    )
    return expr(f"array({elements})[region]")
