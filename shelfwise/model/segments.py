"""User segmentation by k-means clustering of user factors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    element_at,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from shelfwise.functions.vectors import squared_distance
from shelfwise.model.factors import get_vector_dimension
from shelfwise.operators.splits import SEED
from shelfwise.session import run_in_parallel
from shelfwise.sources.files import empty_table
from shelfwise.sources.scratch import materialize

NUM_SEGMENTS = 8

_ASSIGNMENTS_SCHEMA = "user_id bigint, segment int, distance double"
_PROFILES_SCHEMA = "segment int, size bigint, mean array<double>"
_MAX_ITERATIONS = 50


def segment_users(
    users: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    attempts: int = 3,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Cluster users into segments and return the assignments and segment profiles.

    Runs k-means ``attempts`` times and keeps the lowest-cost fit. Segments are numbered from 1 in
    order of their minimum ``user_id``. Fewer than ``num_segments`` are returned only if there are
    fewer distinct vectors.

    Returns:
        Each user's ``segment`` and ``distance`` to its centroid, and each segment's ``size`` and
        centroid (``mean``).
    """
    spark = users.sparkSession
    rank = get_vector_dimension(users)
    if not rank:
        return empty_table(spark, _ASSIGNMENTS_SCHEMA), empty_table(
            spark, _PROFILES_SCHEMA
        )
    points = users.select(array_to_vector("features").alias("features"))

    def fit_kmeans(attempt: int) -> tuple[float, list[list[float]]]:
        kmeans = KMeans(
            k=num_segments, maxIter=_MAX_ITERATIONS, tol=1e-3, seed=seed + attempt
        )
        model = kmeans.fit(points)
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    _, centroids = min(run_in_parallel(spark, fit_kmeans, range(attempts)))
    while True:
        assignments = _assign_clusters(users, centroids)
        clusters = _summarize_clusters(assignments, rank)
        splittable = [cluster for cluster in clusters if cluster.mixed]
        if len(clusters) == num_segments or not splittable:
            break
        # k-means left a cluster empty, so reseed it with the point farthest from its centroid.
        outlier = max(cluster.farthest for cluster in splittable)
        centroids = [cluster.mean for cluster in clusters] + [outlier.features]

    segment = array_position(
        lit([cluster.cluster for cluster in clusters]), col("cluster")
    )
    mean = element_at(
        array(*(_vector_literal(cluster.mean) for cluster in clusters)), col("segment")
    )
    members = assignments.withColumn("segment", segment.cast("int")).withColumn(
        "mean", mean
    )
    distance = sqrt(squared_distance("features", "mean", rank)).alias("distance")
    profiles = [
        (i, cluster.size, cluster.mean) for i, cluster in enumerate(clusters, 1)
    ]
    members = members.select("user_id", "segment", distance)
    return members, spark.createDataFrame(profiles, _PROFILES_SCHEMA)


def _assign_clusters(users: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the nearest centroid's index as ``cluster`` and the squared distance to it as ``gap``."""

    def score_centroid(centroid: Column, cluster: Column) -> Column:
        squared_diffs = zip_with("features", centroid, lambda x, y: (x - y) * (x - y))
        squared_dist = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(squared_dist.alias("gap"), cluster.alias("cluster"))

    nearest = array_min(
        transform(array(*map(_vector_literal, centroids)), score_centroid)
    )
    return materialize(users.select("user_id", "features", inline(array(nearest))))


def _summarize_clusters(assignments: DataFrame, rank: int) -> list[Row]:
    """Collect one summary row per nonempty cluster, ordered by minimum ``user_id``."""
    summary = assignments.groupBy("cluster").agg(
        F.min("user_id").alias("first_user"),
        count("*").alias("size"),
        array(*(avg(col("features")[i]) for i in range(rank))).alias("mean"),
        (F.min("features") != F.max("features")).alias("mixed"),
        F.max(struct("gap", "features")).alias("farthest"),
    )
    return sorted(summary.collect(), key=lambda cluster: cluster.first_user)


def _vector_literal(values: list[float]) -> Column:
    return expr(f"array({', '.join(f'{value!r}D' for value in values)})")
