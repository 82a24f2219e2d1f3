"""Check that operators return the same results when hot keys trigger skew handling."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import desc
from shelfwise.model.scoring import predict_ratings
from shelfwise.model.segments import segment_users
from shelfwise.operators.graph import connected_components
from shelfwise.operators.ranking import number_rows, with_rank
from shelfwise.sources import schemas
from tests.brute_force import components
from tests.support import rows, settings, table

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 9,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def test_range_partitioning_preserves_ranks_in_large_groups(spark):
    rng = random.Random(0)
    records = [
        (rng.choice([0, rng.randrange(40)]), n, rng.randrange(5)) for n in range(2000)
    ]
    scores = table(spark, "user long, book long, score long", records)
    order_by = [desc("score"), "book"]
    with settings(spark, MANY_PARTITIONS_CONF):
        ranked = rows(with_rank(scores, ["user"], order_by, max_window_rows=100))
        numbered = rows(number_rows(scores, [desc("book")], "number"), "number", "book")
    assert ranked == rows(with_rank(scores, ["user"], order_by))
    assert numbered == [(n, 2000 - n) for n in range(1, 2001)]


def test_connected_components_of_chains_and_stars_across_partitions(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-(2**40), 2**40), 700)
    edges = [*zip(nodes[:199], nodes[1:200]), *((n, n + 1) for n in range(150))]
    edges += [(nodes[200], neighbor) for neighbor in nodes[200:400]]
    edges += [tuple(rng.sample(nodes[400:], 2)) for _ in range(140)]
    actual = connected_components(
        table(spark, "node long, other long", edges), edges_per_task=150
    )
    assert rows(actual) == sorted(
        entry for entry in components(edges).items() if entry[0] != entry[1]
    )


@pytest.mark.parametrize("distinct", [3, 9])
def test_segments_are_nonempty_with_mostly_duplicate_vectors(spark, distinct):
    users = [(n, [float(n) if n < distinct else 0.0, 1.0]) for n in range(2000)]
    assignments, profiles = segment_users(
        table(spark, schemas.USER_FACTORS, users), attempts=1
    )
    sizes = rows(assignments.groupBy("segment").count())
    assert sizes == rows(profiles, "segment", "size") and len(sizes) == min(8, distinct)
