"""Evaluation of a model and its baselines on valid held-out ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    nvl,
    size,
    sort_array,
    when,
)

from shelfwise.functions import metrics
from shelfwise.functions.ratings import LIKED_THRESHOLD, RELEVANCE_THRESHOLD, score_band
from shelfwise.model.factors import SIDES, FactorModel
from shelfwise.model.scoring import predict_ratings, recommend_top_k, with_predictions
from shelfwise.operators.joins import skew_safe_join, union_by_name
from shelfwise.operators.popularity import most_rated, count_raters_per_book
from shelfwise.operators.ranking import DEFAULT_TOP_N
from shelfwise.operators.reports import report_lines
from shelfwise.operators.serving import USER_BOOK_KEY
from shelfwise.sources.scratch import materialize

GRID_K_VALUES = (5, 10, 20)
GRID_THRESHOLDS = (int(RELEVANCE_THRESHOLD), int(LIKED_THRESHOLD))


def error_metrics(prediction: Column | None = None) -> list[Column]:
    """Build ``rmse`` and ``mae`` aggregates for ``prediction``, by default the column of that name."""
    error = (col("prediction") if prediction is None else prediction) - col("rating")
    return [metrics.rmse(error).alias("rmse"), metrics.mae(error).alias("mae")]


def evaluate_regression(model: FactorModel, test: DataFrame) -> DataFrame:
    """Return one row with ``test_rows``, ``scored_rows`` (those with a prediction), RMSE and MAE."""
    return with_predictions(model, test).agg(
        count("*").alias("test_rows"),
        count("prediction").alias("scored_rows"),
        *error_metrics(),
    )


def relevant_pairs(
    test: DataFrame, threshold: float = RELEVANCE_THRESHOLD
) -> DataFrame:
    """Return the test user-book pairs rated at least ``threshold``, without deduplicating."""
    return test.filter(col("rating") >= threshold).select(*USER_BOOK_KEY)


def join_ground_truth(recommendations: DataFrame, relevant: DataFrame) -> DataFrame:
    """Return ``hit_positions`` for users with both recommendations and ``relevant_books``."""
    # Collect only the hits, so rows stay small however many books a user has rated.
    tagged = union_by_name(
        recommendations.select(*USER_BOOK_KEY, "pos"),
        relevant.select(*USER_BOOK_KEY, lit(1).alias("wanted")),
    )
    pairs = tagged.groupBy(*USER_BOOK_KEY).agg(
        F.max("pos").alias("pos"), F.max("wanted").alias("wanted")
    )
    hit_position = when(col("wanted").isNotNull(), col("pos"))
    users = pairs.groupBy("user_id").agg(
        count("pos").alias("listed"),
        count("wanted").alias("relevant_books"),
        sort_array(collect_list(hit_position)).alias("hit_positions"),
    )
    return users.filter((col("listed") > 0) & (col("relevant_books") > 0)).drop(
        "listed"
    )


def model_hits(
    model: FactorModel,
    test: DataFrame,
    k: int = DEFAULT_TOP_N,
    threshold: float = RELEVANCE_THRESHOLD,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`join_ground_truth` to the model's recommendations for users with a relevant book.

    Pairs in ``seen`` are excluded from both the recommendations and the ground truth.
    """
    relevant = relevant_pairs(test, threshold)
    recommendations = recommend_top_k(model, relevant, k, seen)
    if seen is not None:
        relevant = skew_safe_join(
            relevant, seen.select(*USER_BOOK_KEY).distinct(), USER_BOOK_KEY, "left_anti"
        )
    return join_ground_truth(recommendations, relevant)


def popularity_baseline_hits(
    train: DataFrame,
    test: DataFrame,
    k: int = DEFAULT_TOP_N,
    threshold: float = RELEVANCE_THRESHOLD,
) -> DataFrame:
    """Return hits as in :func:`join_ground_truth`, recommending the ``k`` books with the most raters."""
    top_books = most_rated(count_raters_per_book(train), k).select("book_id", "pos")
    ranked_pairs = (
        relevant_pairs(test, threshold)
        .distinct()
        .join(broadcast(top_books), "book_id", "left")
    )
    return ranked_pairs.groupBy("user_id").agg(
        count("*").alias("relevant_books"),
        sort_array(collect_list("pos")).alias("hit_positions"),
    )


def ranking_per_user(hits: DataFrame, k: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each evaluated user's relevant book count, hit count and four ranking metrics."""
    names = [f"precision_at_{k}", f"recall_at_{k}", "avg_precision", f"ndcg_at_{k}"]
    metric_columns = [
        metric.alias(name) for name, metric in zip(names, _ranking_metrics(lit(k)))
    ]
    return hits.select(
        "user_id",
        "relevant_books",
        size("hit_positions").alias("hits"),
        *metric_columns,
    )


def evaluate_ranking(hits: DataFrame, k: int = DEFAULT_TOP_N) -> DataFrame:
    """Return one row of unweighted metric means over ``evaluated_users``; no row if there are none."""
    return hits.agg(*_mean_ranking_metrics(lit(k), str(k))).filter(
        col("evaluated_users") > 0
    )


def ranking_grid(
    model: FactorModel,
    test: DataFrame,
    k_values: Sequence[int] = GRID_K_VALUES,
    thresholds: Sequence[float] = GRID_THRESHOLDS,
) -> DataFrame:
    """Compute ranking metrics for each combination of ``k`` and ``min_rating``, scoring only once."""
    recommendations = materialize(
        recommend_top_k(model, relevant_pairs(test, min(thresholds)), max(k_values))
    )

    def hits_at_threshold(threshold: float) -> DataFrame:
        user_hits = join_ground_truth(recommendations, relevant_pairs(test, threshold))
        return user_hits.withColumn("min_rating", lit(threshold))

    hits = union_by_name(*map(hits_at_threshold, thresholds))
    grouped = hits.withColumn("k", explode(lit(list(k_values)))).groupBy(
        "k", "min_rating"
    )
    return grouped.agg(*_mean_ranking_metrics(col("k"), "k"))


def holdout_metrics(
    model: FactorModel,
    train: DataFrame,
    test: DataFrame,
    hits: DataFrame,
    k: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return one row with the split sizes and all six metrics. Metrics with no input rows are null."""
    summaries = union_by_name(
        train.agg(count("*").alias("train_rows")),
        evaluate_regression(model, test),
        hits.agg(*_mean_ranking_metrics(lit(k), str(k))),
    )
    count_columns = ["train_rows", "test_rows", "scored_rows", "evaluated_users"]
    columns = count_columns + [
        name for name in summaries.columns if name not in count_columns
    ]
    return summaries.agg(*(F.max(name).alias(name) for name in columns))


def errors_by_activity(
    model: FactorModel, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Compute errors by ``activity``: a user's training row count floored to a power of two, or 0."""
    highest_bit = expr("shiftleft(1L, length(bin(count(*))) - 1)")
    activity = train.groupBy("user_id").agg(highest_bit.alias("activity"))
    scored = skew_safe_join(predict_ratings(model, test), activity, "user_id", "left")
    return scored.groupBy(nvl("activity", lit(0)).alias("activity")).agg(
        count("*").alias("scored_rows"),
        count_distinct("user_id").alias("users"),
        *error_metrics(),
    )


def band_calibration(
    model: FactorModel, test: DataFrame, liked_threshold: float = LIKED_THRESHOLD
) -> DataFrame:
    """Compute the mean prediction, mean actual rating and fraction of likes per score ``band``."""
    bands = predict_ratings(model, test).groupBy(
        score_band(col("prediction")).alias("band")
    )
    return bands.agg(
        count("*").alias("scored_rows"),
        avg("prediction").alias("avg_prediction"),
        avg("rating").alias("avg_rating"),
        avg((col("rating") >= liked_threshold).cast("int")).alias("liked_share"),
    )


def cold_start_report(model: FactorModel, test: DataFrame) -> DataFrame:
    """Summarise test rows by whether their user and book are in the model. Always returns four rows."""
    for side, factors in zip(SIDES, (model.users, model.books)):
        known_ids = factors.select(f"{side}_id", lit(True).alias(f"{side}_known"))
        test = test.join(known_ids, f"{side}_id", "left").fillna(
            {f"{side}_known": False}
        )
    combinations = test.sparkSession.range(4, numPartitions=1).select(
        (col("id") >= 2).alias("user_known"), (col("id") % 2 == 1).alias("book_known")
    )
    return (
        test.unionByName(combinations, allowMissingColumns=True)
        .groupBy(*combinations.columns)
        .agg(
            count("rating").alias("test_rows"),
            count_distinct("user_id").alias("users"),
            count_distinct("book_id").alias("books"),
            avg("rating").alias("avg_rating"),
        )
    )


def baseline_errors(model: FactorModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute errors per ``predictor`` (the model or a mean baseline) on the rows the model scores."""
    scored = predict_ratings(model, test)
    for side in SIDES:
        means = train.groupBy(f"{side}_id").agg(avg("rating").alias(f"{side}_mean"))
        scored = skew_safe_join(scored, means, f"{side}_id", "left")
    scored = scored.withColumn("global_mean", train.agg(avg("rating")).scalar())
    predictors = {
        "model": col("prediction"),
        "global_mean": col("global_mean"),
        "user_mean": coalesce("user_mean", "global_mean"),
        "book_mean": coalesce("book_mean", "global_mean"),
    }
    return report_lines(
        scored,
        (
            [
                lit(name).alias("predictor"),
                count("*").alias("scored_rows"),
                *error_metrics(prediction),
            ]
            for name, prediction in predictors.items()
        ),
    )


def _ranking_metrics(k: Column) -> list[Column]:
    hits = F.filter("hit_positions", lambda pos: pos <= k)
    num_relevant = col("relevant_books")
    return [
        metrics.precision_at_k(hits, k),
        metrics.recall_at_k(hits, num_relevant),
        metrics.average_precision(hits, num_relevant),
        metrics.ndcg_at_k(hits, num_relevant, k),
    ]


def _mean_ranking_metrics(k: Column, suffix: str) -> list[Column]:
    names = [
        f"precision_at_{suffix}",
        f"recall_at_{suffix}",
        "mean_avg_precision",
        f"ndcg_at_{suffix}",
    ]
    means = [
        avg(metric).alias(name) for name, metric in zip(names, _ranking_metrics(k))
    ]
    return [count("*").alias("evaluated_users"), *means]
