"""Predictions and recommendations from a factor model. Scores are unclipped dot products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from shelfwise.functions.vectors import dot
from shelfwise.model.factors import FactorModel, get_vector_dimension
from shelfwise.operators.joins import skew_safe_join, filter_by_keys
from shelfwise.operators.ranking import DEFAULT_TOP_N
from shelfwise.operators.vector_search import top_k_by_dot
from shelfwise.sources.scratch import materialize, materialize_with_metrics

_SIMILARITY_DECIMALS = 9


def with_predictions(
    model: FactorModel, pairs: DataFrame, how: str = "left"
) -> DataFrame:
    """Add a ``prediction`` column, which is null if the user or book is not in the model."""
    users = model.users.select("user_id", col("features").alias("user_vector"))
    books = model.books.select("book_id", col("features").alias("book_vector"))
    prediction = dot("user_vector", "book_vector", model.rank).alias("prediction")
    joined = skew_safe_join(
        skew_safe_join(pairs, users, "user_id", how), books, "book_id", how
    )
    return joined.select(*pairs.columns, prediction)


def predict_ratings(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Add a ``prediction`` column, dropping rows whose user or book is not in the model."""
    return with_predictions(model, pairs, "inner")


def recommend_top_k(
    model: FactorModel,
    users: DataFrame | None = None,
    k: int = DEFAULT_TOP_N,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``k`` books as ``user_id``, ``pos``, ``book_id`` and ``score``.

    Args:
        users: Score only these users. Those not in the model get no recommendations.
        seen: Pairs of ``user_id`` and ``book_id`` to exclude.
    """
    user_factors = (
        model.users if users is None else filter_by_keys(model.users, users, "user_id")
    )
    return top_k_by_dot(user_factors, model.books, k, seen)


def recommend_new_works(
    model: FactorModel, editions: DataFrame, seen: DataFrame, k: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each user's top ``k`` books, one per work, excluding works seen in any edition.

    Args:
        editions: Maps each ``book_id`` to the ``main_id`` under which its work is recommended.
    """
    main_editions = model.books.join(
        editions.filter("book_id = main_id"), "book_id", "left_semi"
    )
    seen_works = seen.join(editions, "book_id").select(
        "user_id", col("main_id").alias("book_id")
    )
    return top_k_by_dot(model.users, main_editions, k, seen_works)


def recommend_approximately(
    model: FactorModel,
    k: int = DEFAULT_TOP_N,
    miss_rate: float = 0.02,
    pilots: int = 1000,
) -> DataFrame:
    """Return each user's approximate top ``k`` books from a candidate set, with exact scores.

    Few books appear in any user's top ``k``, so candidates come from an exact search for a random
    sample of about ``pilots`` users. The fraction of sampled recommendations whose book appears
    only once estimates the miss rate for other users (Good, 1953). The sample grows until that
    estimate is at most ``miss_rate``.
    """
    user_count = model.users.count()
    sampling_hash = F.abs(xxhash64(lit("pilot"), "user_id") / 2.0**63)
    while pilots < user_count:
        sample = model.users.filter(sampling_hash < pilots / user_count)
        candidates, metrics = materialize_with_metrics(
            top_k_by_dot(sample, model.books, k).groupBy("book_id").count(),
            total=F.sum("count"),
            lone=count_if(col("count") == 1),
        )
        if metrics["total"] and metrics["lone"] <= miss_rate * metrics["total"]:
            books = materialize(model.books.join(candidates, "book_id", "left_semi"))
            return top_k_by_dot(model.users, books, k)
        pilots *= 4
    return recommend_top_k(model, k=k)


def recommend_users_for_books(
    model: FactorModel, seen: DataFrame, k: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the ``k`` highest-scoring users for each book, excluding ``seen`` pairs."""
    return top_k_by_dot(model.books, model.users, k, seen)


def find_nearest_books(books: DataFrame, k: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``k`` nearest other books for each ``target_id`` by cosine ``similarity``.

    Similarities are rounded to nine decimal places, so vectors with the same direction tie. Zero
    vectors cannot be normalized and are excluded.
    """
    rank = get_vector_dimension(books)
    with_norm = books.withColumn("norm", sqrt(dot("features", "features", rank)))
    unit = array(*(col("features")[i] / col("norm") for i in range(rank)))
    normalized = with_norm.filter("norm > 0").withColumn(
        "features", unit.cast("array<double>")
    )
    targets = normalized.withColumnRenamed("book_id", "target_id")
    self_pairs = books.select("book_id", col("book_id").alias("target_id"))
    nearest = top_k_by_dot(targets, normalized, k, self_pairs, _SIMILARITY_DECIMALS)
    return nearest.withColumnRenamed("score", "similarity")


def nest_recommendations(top_k: DataFrame) -> DataFrame:
    """Collect top-k rows into one ``recommendations`` array per user, ordered by ``pos``."""
    entries = sort_array(
        collect_list(struct("pos", struct("book_id", "score").alias("entry")))
    )
    return top_k.groupBy("user_id").agg(entries["entry"].alias("recommendations"))


def flatten_recommendations(nested: DataFrame) -> DataFrame:
    """Explode ``recommendations`` into rows. The inverse of :func:`nest_recommendations`."""
    entries = nested.select(
        "user_id", posexplode("recommendations").alias("before", "entry")
    )
    return entries.select("user_id", (col("before") + 1).alias("pos"), "entry.*")
