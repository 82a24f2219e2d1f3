"""Quality scoring with pooled random-indexing word vectors and a small calibrated neural network.

The word vectors are unsupervised and learned from the full corpus. Only the network is fitted on
a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from shelfwise.kernels.arrays import to_list_array, to_matrix
from shelfwise.llm.documents import (
    MAX_TRAINING_ROWS,
    sample_labelled_texts,
    select_row_texts,
    sanitize_text,
)
from shelfwise.llm.kernels.network import (
    MLPClassifier,
    calibrate_temperature,
    train_network,
)
from shelfwise.llm.kernels.random_indexing import (
    pool_text_features,
    sum_contexts,
    build_word_vectors,
)

QUALITY_THRESHOLD = 0.7

_NUM_FOLDS = 5


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. If the labels had only one class, every text scores ``base_rate``."""

    base_rate: float
    vectors: np.ndarray | None = None
    network: MLPClassifier | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for every row. Null text is scored as empty."""
        vectors, network = self.vectors, self.network
        if network is None:
            return docs.select("doc_id", lit(self.base_rate).alias("score"))

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(network.probabilities(pool_text_features(texts, vectors)))

        return docs.select("doc_id", predict_quality(sanitize_text()).alias("score"))


def fit_word_vectors(
    docs: DataFrame, slots: int = 1 << 16, dimensions: int = 32, window: int = 2
) -> np.ndarray:
    """Learn a vector for each of the ``slots`` token hash buckets from contexts across all rows."""
    sum_cols = [f"sum_{dimension}" for dimension in range(dimensions)]
    sum_fn = partial(sum_contexts, slots=slots, dimensions=dimensions, window=window)
    partial_sums = select_row_texts(docs).select("text")
    partial_sums = partial_sums.mapInArrow(
        sum_fn, ",".join(f"{name} bigint" for name in ["slot", *sum_cols])
    )
    slot_ids, *sums = partial_sums.groupBy("slot").sum(*sum_cols).toArrow().columns
    context_sums = np.zeros((slots, dimensions))
    context_sums[slot_ids.to_numpy()] = np.column_stack(sums)
    return build_word_vectors(context_sums)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    vectors: np.ndarray | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
    hidden: int = 32,
    steps: int = 2_000,
) -> QualityModel:
    """Fit a model on at most ``max_rows`` documents that have a ``label`` of 0 or 1 in ``labels``.

    One fifth of the sample is held out for temperature calibration. With no labels, every text
    scores 1. ``vectors`` defaults to the result of :func:`fit_word_vectors` on the same documents.
    """
    sample, sample_size, num_positive = sample_labelled_texts(
        docs, labels, max_rows, _NUM_FOLDS
    )
    base_rate = num_positive / sample_size if sample_size else 1.0
    if num_positive in (0, sample_size):
        return QualityModel(base_rate)
    vectors = fit_word_vectors(docs) if vectors is None else vectors

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(pool_text_features(texts, vectors))

    featurized = sample.select(
        "key", "fold", "label", extract_features("text").alias("pooled")
    )
    table = featurized.toArrow().sort_by("key")
    features = to_matrix(table["pooled"])
    targets = table["label"].to_numpy()
    is_holdout = table["fold"].to_numpy() == 0
    if len(np.unique(targets[~is_holdout])) < 2:
        is_holdout[:] = False
    network = train_network(features[~is_holdout], targets[~is_holdout], hidden, steps)
    return QualityModel(
        base_rate,
        vectors,
        calibrate_temperature(network, features[is_holdout], targets[is_holdout]),
    )
