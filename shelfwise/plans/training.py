"""Queries that split ratings and fit models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, substring_index

from shelfwise.jobs import promote, train, update_model
from shelfwise.jobs.backtest import backtest
from shelfwise.jobs.end_to_end import run_all
from shelfwise.jobs.merge_events import merge_rating_events
from shelfwise.model import bias
from shelfwise.model.segments import segment_users
from shelfwise.operators.cleaning import to_model_input
from shelfwise.operators.serving import rank_recommendations
from shelfwise.operators.splits import split_ratings
from shelfwise.sources.files import write_table
from shelfwise.sources.model_store import load_model, save_model
from shelfwise.sources.scratch import materialize, scratch_path
from shelfwise.sources.tables import Tables


def split_ratings_random(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Randomly split valid ratings by row into roughly 80% train and 20% test."""
    path = output or scratch_path(spark, "split")
    relative_file_path = substring_index(
        "_metadata.file_path", "/book_ratings.parquet", -1
    )
    row_key = [relative_file_path, "_metadata.row_index"]
    split = split_ratings(
        _load_valid_ratings(spark, data_dir), "random", row_key=row_key
    )
    return write_table(split, path, partition_by="side")


def split_ratings_by_pair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split ratings 80/20, reproducibly across clusters, with no user-book pair in both sets."""
    path = output or scratch_path(spark, "split")
    split = split_ratings(_load_valid_ratings(spark, data_dir), "pair")
    return write_table(split, path, partition_by="side")


def train_and_evaluate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a factor model on 80% of the ratings and return its six holdout metrics."""
    path = output or scratch_path(spark, "model")
    [ratings] = Tables(spark, data_dir).as_csv("book_ratings")
    return train.train_and_evaluate(spark, ratings, path).metrics


def train_and_recommend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a model and return the top 10 books with titles for each user in the training set."""
    path = output or scratch_path(spark, "training")
    [ratings] = Tables(spark, data_dir).as_csv("book_ratings")
    result = train.train_and_recommend(
        spark, ratings, f"{path}/model", f"{path}/recommendations"
    )
    return result.recommendations.select("user_id", "pos", "book_id", "score", "title")


def raw_files_to_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run preparation, training and serving on the raw files and return ranked recommendations."""
    path = output or scratch_path(spark, "run")
    catalog, ratings = Tables(spark, data_dir).as_csv("raw_books", "raw_ratings")
    serving_tables = run_all(spark, catalog, ratings, path, multiline=True)
    ranked = rank_recommendations(serving_tables.recommendations)
    return ranked.select(
        "user_id", "pos", "book_id", "title", "score", "rated_by_users"
    )


def fit_factor_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit user and book factors on all ratings, without a holdout set."""
    path = output or scratch_path(spark, "model")
    ratings = Tables(spark, data_dir)["book_ratings"]
    return train.fit_on_everything(ratings, path)


def tune_factor_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return validation error by rank and regularization, plus the best model's test error."""
    path = output or scratch_path(spark, "model")
    ratings = Tables(spark, data_dir)["book_ratings"]
    return train.tune_and_save(ratings, path)


def cross_validated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for each rating."""
    return train.cross_validate_and_report(Tables(spark, data_dir)["book_ratings"])


def implicit_feedback_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on all interactions, including zero ratings; return 10 unseen ISBNs per active user."""
    path = output or scratch_path(spark, "model")
    raw_ratings = Tables(spark, data_dir)["raw_ratings"]
    return train.train_on_interactions(raw_ratings, path)


def fit_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline of user and book biases to separate user leniency from book quality."""
    return bias.fit_bias_baseline(_load_valid_ratings(spark, data_dir))


def persist_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate, save and reload the existing model, and return one row per weight."""
    path = output or scratch_path(spark, "model")
    save_model(Tables(spark, data_dir).model(), path)
    vectors = load_model(spark, path).vectors()
    weights = vectors.select(
        "side", "id", posexplode("features").alias("before", "weight")
    )
    return weights.select("side", "id", (col("before") + 1).alias("dim"), "weight")


def fold_in_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute factors for users who appear in the rating events but not in the saved model."""
    path = output or scratch_path(spark, "model")
    tables = Tables(spark, data_dir)
    return update_model.fold_in_new_entities(
        tables.model(), "user", tables["rating_events"], path
    )


def fold_in_books(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute factors for newly rated books so they can be recommended before retraining."""
    path = output or scratch_path(spark, "model")
    tables = Tables(spark, data_dir)
    return update_model.fold_in_new_entities(
        tables.model(), "book", tables["rating_events"], path
    )


def refit_from_stored_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Warm-start training from the saved book factors and return the loss history."""
    path = output or scratch_path(spark, "refit")
    tables = Tables(spark, data_dir)
    return update_model.refit(tables["book_factors"], tables["book_ratings"], path)


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain with all events, compare to the saved model and promote the new one if better."""
    path = output or scratch_path(spark, "promotion")
    tables = Tables(spark, data_dir)
    merged_ratings = merge_rating_events(
        tables["rating_events"], f"{path}/ratings", tables["book_ratings"]
    )
    test = to_model_input(tables["holdout_ratings"])
    return promote.retrain_and_promote(
        tables.model(), materialize(merged_ratings), test, path
    )


def backtest_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest each delivery using a model trained on the ratings received before it."""
    path = output or scratch_path(spark, "predictions")
    return backtest(Tables(spark, data_dir)["raw_ratings"], path)


def learn_blended_ranking(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a blend of model score, popularity and co-likes; return 10 unrated books per user."""
    path = output or scratch_path(spark, "blend")
    tables = Tables(spark, data_dir)
    ratings = tables["book_ratings"]
    holdout = tables["holdout_ratings"]
    return train.train_blended_ranking(ratings, tables.model(), holdout, path)


def reader_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster users into eight segments by their factors in the saved model."""
    path = output or scratch_path(spark, "segments")
    assignments, profiles = segment_users(Tables(spark, data_dir)["user_factors"])
    write_table(profiles, path)
    return assignments


def _load_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_model_input(Tables(spark, data_dir)["book_ratings"])
