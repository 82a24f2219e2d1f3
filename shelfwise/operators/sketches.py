"""Approximate distinct counts and percentiles using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

PERCENTILES = (25, 50, 75, 90, 95, 99)

# 2^14 registers give a standard error of 0.8%, using at most 8 KB per sketch.
_HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def build_rater_sketches(clean_ratings: DataFrame) -> DataFrame:
    """Count ``ratings`` and build a HyperLogLog sketch of ``raters`` per ISBN and delivery date."""
    return clean_ratings.groupBy("isbn", "received_on").agg(
        count("*").alias("ratings"),
        hll_sketch_agg("user_id", _HLL_PRECISION).alias("raters"),
    )


def estimate_raters(sketches: DataFrame) -> DataFrame:
    """Merge sketches across deliveries to estimate the number of distinct raters per ISBN."""
    return sketches.groupBy("isbn").agg(
        F.sum("ratings").alias("ratings"),
        hll_sketch_estimate(hll_union_agg("raters")).alias("approx_users"),
    )


def activity_quantiles(
    counts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of ``ratings`` for each ``level`` of the activity counts."""
    fractions = [percentile / 100 for percentile in percentiles]
    level_stats = counts.groupBy("level").agg(
        lit(list(percentiles)).alias("pct"),
        count("*").alias("entities"),
        percentile_approx("ratings", fractions, _PERCENTILE_ACCURACY).alias("ratings"),
    )
    exploded = level_stats.select(
        "level", "entities", inline(arrays_zip("pct", "ratings"))
    )
    return exploded.select("level", "pct", "entities", "ratings")
