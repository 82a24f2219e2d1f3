"""Jobs that incrementally update a saved model without retraining from scratch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, greatest, lit, sqrt, xxhash64

from shelfwise.model.als import fold_in
from shelfwise.model.factors import FactorModel
from shelfwise.model.least_squares import SideSolver, rating_pairs, stored_precision
from shelfwise.model.settings import AlsSettings
from shelfwise.operators.cleaning import deduplicate_events, to_model_input
from shelfwise.operators.joins import union_by_name
from shelfwise.operators.reports import total
from shelfwise.sources import files
from shelfwise.sources.model_store import save_model
from shelfwise.sources.scratch import (
    IterationScratch,
    materialize,
    materialize_with_metrics,
)
from shelfwise.sources.stored_table import VersionedTable

_PROGRESS_SCHEMA = "round_no int, train_rows bigint, loss double, rmse double"
_BOOK_FACTORS_SCHEMA = (
    "book_id bigint, features array<double>, squared_error double, penalty double"
)


def fold_in_new_entities(
    model: FactorModel,
    side: str,
    events: DataFrame,
    model_path: str,
    reg: float = AlsSettings.reg,
) -> DataFrame:
    """Fold in new users or books from ``events``, save the model and return the new factors."""
    ratings = deduplicate_events(events, "user_id", "book_id", "rating")
    new_factors = materialize(fold_in(model, side, ratings, reg))
    save_model(model.extended(side, new_factors), model_path, {"reg": reg})
    return new_factors


def refit(
    book_factors: DataFrame,
    ratings: DataFrame,
    output_path: str,
    iterations: int = AlsSettings.iterations,
    reg: float = AlsSettings.reg,
) -> DataFrame:
    """Warm-start ALS from saved book factors and return the loss after each iteration.

    Only ratings of those books are used. Each iteration solves for user factors, then book
    factors, and is checkpointed under ``output_path`` so an interrupted run resumes after the
    last completed iteration. The final model is saved there as ``model``.

    Raises:
        ValueError: If existing checkpoints used different ratings, factors or regularization.
    """
    spark = ratings.sparkSession
    files.require_safe_overwrite(f"{output_path}/model", book_factors)
    train = to_model_input(ratings).join(book_factors, "book_id", "left_semi")
    pairs, run_metadata = materialize_with_metrics(
        rating_pairs(train),
        train_rows=total("weight").cast("bigint"),
        ratings=bit_xor(
            xxhash64("user_id", "book_id", "weight", col("total").cast("float"))
        ),
    )
    if not run_metadata["train_rows"]:
        return files.empty_table(spark, _PROGRESS_SCHEMA)
    initial_checksum = book_factors.agg(
        bit_xor(xxhash64("book_id", "features"))
    ).first()[0]
    run_metadata = {**run_metadata, "reg": reg, "start": initial_checksum}

    iteration_results = []
    scratch = IterationScratch(spark)
    with SideSolver(pairs, "user") as user_solver, SideSolver(
        pairs, "book"
    ) as book_solver:
        for iteration in range(1, iterations + 1):
            checkpoint = VersionedTable(
                spark, f"{output_path}/iteration-{iteration:04d}", _BOOK_FACTORS_SCHEMA
            )
            saved_metadata = checkpoint.note(0)
            if saved_metadata not in (None, run_metadata):
                raise ValueError(
                    f"{output_path} holds a run with other input; use a new folder"
                )
            # Materializing each side's factors releases the shuffle data used to compute them.
            with scratch.next():
                if saved_metadata is None or iteration == iterations:
                    user_factors = materialize(
                        user_solver.solve(book_factors, reg).select(
                            "user_id", "features"
                        )
                    )
                if saved_metadata is None:
                    checkpoint.initialize(
                        materialize(book_solver.solve(user_factors, reg)),
                        note=run_metadata,
                    )
            book_factors = checkpoint.read()
            iteration_results.append(
                book_factors.withColumn("round_no", lit(iteration))
            )
    model = FactorModel(stored_precision(user_factors), stored_precision(book_factors))
    save_model(model, f"{output_path}/model", {"iterations": iterations, "reg": reg})

    row_count = lit(run_metadata["train_rows"]).cast("bigint")
    squared_error = greatest(F.sum("squared_error"), lit(0.0))
    return (
        union_by_name(*iteration_results)
        .groupBy("round_no")
        .agg(
            row_count.alias("train_rows"),
            ((squared_error + F.sum("penalty")) / row_count).alias("loss"),
            sqrt(squared_error / row_count).alias("rmse"),
        )
    )
