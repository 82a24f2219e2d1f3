"""Bias baseline that models a rating as the global mean plus a user bias and a book bias."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, nvl

from shelfwise.kernels.arrays import runs
from shelfwise.model.settings import AlsSettings
from shelfwise.operators.blocks import block_count, block_id
from shelfwise.operators.joins import salt_hot_keys
from shelfwise.operators.link_blocks import LinkBlocks
from shelfwise.sources.scratch import (
    IterationScratch,
    materialize,
    materialize_with_metrics,
)

LANE_SIZE = 250_000
_BLOCK_SIZE = 2_000_000
_OPPOSITE_ID_COLUMN = {"user_id": "book_id", "book_id": "user_id"}
_TOTALS_SCHEMA = "id bigint, ratings bigint, sum double"


def fit_bias_baseline(
    ratings: DataFrame,
    reg: float = AlsSettings.reg,
    tolerance: float = 1e-9,
    salt_bucket_size: int = LANE_SIZE,
) -> DataFrame:
    """Return each user's and book's ``ratings`` count and ``adjusted_mean`` (global mean plus bias).

    The biases minimise, over all valid rows, the squared error plus ``reg`` times both squared
    biases. The user biases have a closed form given the book biases, which leaves a linear system
    with one unknown per book. While it is solved, the rating pairs stay cached in two block
    layouts, by user and by book, and only packed values are shuffled to them.
    """
    if not reg > 0:
        raise ValueError(f"reg must be positive, not {reg}")
    pairs, stats = materialize_with_metrics(
        ratings.groupBy(*_OPPOSITE_ID_COLUMN).agg(
            count("*").alias("rows"), F.sum("rating").alias("total")
        ),
        pairs=count("*"),
        mean=F.sum("total") / F.sum("rows"),
    )
    num_blocks = block_count(ratings.sparkSession, stats["pairs"], _BLOCK_SIZE)
    mean = stats["mean"] or 0.0
    diagonal = (1 + reg) * col("ratings")
    user_bias = col("sum") / diagonal

    def build_link_blocks(key: str) -> LinkBlocks:
        links = pairs.select(
            col(key).cast("bigint").alias("id"),
            col(_OPPOSITE_ID_COLUMN[key]).cast("bigint").alias("other"),
            "rows",
            (col("total") - col("rows") * mean).alias("surplus"),
        )
        links = salt_hot_keys(links, "id", "other", salt_bucket_size, "rows")
        links = links.withColumn("block", block_id("id", num_blocks))
        return LinkBlocks(links.drop("lanes", "lane"), num_blocks)

    link_blocks = {key: build_link_blocks(key) for key in _OPPOSITE_ID_COLUMN}

    def propagate(
        df: DataFrame, key: str, value: Column, remainder: bool = False
    ) -> DataFrame:
        """Send each id's ``value`` to its pairs and aggregate by opposite id with :func:`_sum_by_id`."""
        messages = df.select(col(key).alias("other"), array(value).alias("features"))
        partial_sums = link_blocks[_OPPOSITE_ID_COLUMN[key]].map(
            messages, _sum_by_id, _TOTALS_SCHEMA, remainder=remainder
        )
        sums = [F.sum(name).alias(name) for name in ("ratings", "sum")]
        return partial_sums.groupBy(col("id").alias(_OPPOSITE_ID_COLUMN[key])).agg(
            *sums
        )

    def apply_matrix(state: DataFrame) -> DataFrame:
        users = propagate(state, "book_id", col("direction"))
        books = propagate(users, "user_id", user_bias).join(
            state.drop("ratings"), "book_id"
        )
        return books.withColumn("effect", diagonal * col("direction") - col("sum"))

    users = pairs.groupBy(col("user_id").cast("bigint").alias("user_id")).agg(
        F.sum("rows").alias("ratings"),
        F.sum(col("total") - col("rows") * mean).alias("sum"),
    )
    with link_blocks["user_id"], link_blocks["book_id"]:
        books = propagate(users, "user_id", user_bias, remainder=True)
        books = _solve_conjugate_gradient(books, apply_matrix, diagonal, tolerance)
        users = materialize(propagate(books, "book_id", col("offset"), remainder=True))
    users = users.select(lit("user"), "user_id", "ratings", mean + user_bias)
    books = books.select(lit("book"), "book_id", "ratings", mean + col("offset"))
    return users.union(books).toDF("side", "id", "ratings", "adjusted_mean")


def _sum_by_id(links: pa.Table, values: np.ndarray, remainder: bool) -> pa.Table:
    """Sum the values over each id's ratings. If ``remainder``, sum ``surplus`` minus the values."""
    ids, indices, counts = (links[name].to_numpy() for name in ("id", "place", "rows"))
    contributions, (starts, _) = counts * values.take(indices), runs(ids)
    if remainder:
        contributions = links["surplus"].to_numpy() - contributions
    ratings, sums = (
        np.add.reduceat(column, starts) for column in (counts, contributions)
    )
    return pa.table({"id": ids[starts], "ratings": ratings, "sum": sums})


def _solve_conjugate_gradient(
    books: DataFrame,
    apply_matrix: Callable[[DataFrame], DataFrame],
    diagonal: Column,
    tolerance: float,
) -> DataFrame:
    """Solve ``A @ offset = sum`` by preconditioned conjugate gradient, with one job per iteration.

    ``apply_matrix`` adds the product ``A @ direction`` as the ``effect`` column. The solver stops
    when no residual, divided by the ``diagonal`` preconditioner, exceeds the tolerance.
    """
    offset, residual, direction, matvec = map(
        col, ("offset", "residual", "direction", "effect")
    )
    max_residual = nvl(F.max(F.abs(residual) / diagonal), lit(0.0))

    def build_state(
        df: DataFrame, new_offset: Column, new_residual: Column, momentum: Column
    ) -> DataFrame:
        updated = df.select(
            "book_id",
            "ratings",
            new_offset,
            new_residual,
            new_residual / diagonal + momentum,
        )
        return updated.toDF("book_id", "ratings", "offset", "residual", "direction")

    zero = lit(0.0)
    state, metrics = materialize_with_metrics(
        build_state(books, zero, col("sum"), zero), worst=max_residual
    )
    threshold = tolerance * max(1.0, metrics["worst"])
    scratch = IterationScratch(books.sparkSession)
    while True:
        with scratch.next():
            state, metrics = materialize_with_metrics(
                apply_matrix(state),
                worst=max_residual,
                size=F.sum(residual * residual / diagonal),
                curvature=F.sum(direction * matvec),
                overlap=F.sum(residual * matvec / diagonal),
                effect_size=F.sum(matvec * matvec / diagonal),
            )
        if not metrics["worst"] > threshold:
            return state
        alpha = metrics["size"] / metrics["curvature"]
        beta = (
            1
            - alpha
            * (2 * metrics["overlap"] - alpha * metrics["effect_size"])
            / metrics["size"]
        )
        state = build_state(
            state,
            offset + alpha * direction,
            residual - alpha * matvec,
            beta * direction,
        )
