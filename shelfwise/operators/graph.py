"""Connected components."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from shelfwise.kernels.linking import collapse_edges
from shelfwise.operators.joins import hash_salt, skew_safe_join
from shelfwise.sources.scratch import (
    IterationScratch,
    materialize,
    materialize_with_metrics,
)

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each node's ``component``, given undirected bigint (``node``, ``other``) edges.

    A component is identified by its minimum node, which is omitted from the output. Each iteration
    contracts the edges within every partition and then applies one large-star and one small-star
    step (Kiveris et al., 2014), so the iteration count grows logarithmically with path length.
    """
    scratch = IterationScratch(edges.sparkSession)
    while True:
        with scratch.next():
            edges, metrics = materialize_with_metrics(
                edges.select("node", "other"), edges=count("*")
            )
            num_tasks = max(1, math.ceil(metrics["edges"] / edges_per_task))
            partitioned = edges.repartitionById(
                num_tasks, hash_salt(num_tasks, "node", "other")
            )
            collapsed = partitioned.mapInArrow(collapse_edges, edges.schema)
            edges = materialize(collapsed if num_tasks == 1 else collapsed.distinct())
        if num_tasks == 1 or _is_star_forest(edges):
            return edges.withColumnRenamed("other", "component")
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("end", "id"))
    nodes = endpoints.groupBy("id").agg(
        count("*").alias("edges"), F.min("end").alias("first_end")
    )
    return nodes.filter((col("first_end") == 0) & (col("edges") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the minimum node in its neighbourhood."""
    min_nodes = edges.groupBy(col("node").alias("centre")).agg(
        F.min("other").alias("least")
    )
    joined = skew_safe_join(
        edges.withColumnRenamed("other", "centre"), min_nodes, "centre", "left"
    )
    return joined.select("node", coalesce("least", "centre").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum node among them."""
    min_nodes = edges.groupBy("node").agg(F.min("other").alias("least"))
    relinked = skew_safe_join(edges, min_nodes, "node").filter(
        col("other") != col("least")
    )
    return (
        min_nodes.union(relinked.select("other", "least"))
        .toDF("node", "other")
        .distinct()
    )
