"""Queries that evaluate the saved model on the held-out ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.model import evaluation
from shelfwise.model.factors import FactorModel
from shelfwise.operators.cleaning import to_model_input
from shelfwise.sources.tables import Tables


def evaluate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's RMSE and MAE."""
    model, _, test = _load_inputs(spark, data_dir)
    return evaluation.evaluate_regression(model, test)


def evaluate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, mean average precision and NDCG of the top-ten recommendations."""
    model, _, test = _load_inputs(spark, data_dir)
    return evaluation.evaluate_ranking(evaluation.model_hits(model, test))


def evaluate_unseen_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics, excluding books that each user rated in the training set."""
    model, train, test = _load_inputs(spark, data_dir)
    return evaluation.evaluate_ranking(evaluation.model_hits(model, test, seen=train))


def ranking_metrics_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hits and ranking metrics per user, to find users with poor recommendations."""
    model, _, test = _load_inputs(spark, data_dir)
    return evaluation.ranking_per_user(evaluation.model_hits(model, test))


def ranking_metrics_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics at k = 5, 10 and 20, with minimum relevant ratings of 4 and 8."""
    model, _, test = _load_inputs(spark, data_dir)
    return evaluation.ranking_grid(model, test)


def errors_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction errors by user activity level, to validate the activity threshold."""
    return evaluation.errors_by_activity(*_load_inputs(spark, data_dir))


def score_band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings in the green, yellow and red score bands."""
    model, _, test = _load_inputs(spark, data_dir)
    return evaluation.band_calibration(model, test)


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report held-out ratings that evaluation drops because the user or book has no factors."""
    model, _, test = _load_inputs(spark, data_dir)
    return evaluation.cold_start_report(model, test)


def mean_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's errors with the global, per-user and per-book mean baselines."""
    return evaluation.baseline_errors(*_load_inputs(spark, data_dir))


def popularity_baseline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for a baseline that recommends the most rated books to every user."""
    _, train, test = _load_inputs(spark, data_dir)
    return evaluation.evaluate_ranking(evaluation.popularity_baseline_hits(train, test))


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[FactorModel, DataFrame, DataFrame]:
    """Load the saved model, the valid training ratings and the valid held-out ratings."""
    tables = Tables(spark, data_dir)
    train, test = (
        to_model_input(tables[name]) for name in ("book_ratings", "holdout_ratings")
    )
    return tables.model(), train, test
