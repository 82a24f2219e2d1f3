"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The features are densities of lexicon terms, insults near a second-person pronoun, uppercase
letters, punctuation and obfuscated spellings. The lexicon is seeded with a few English insults;
the remaining terms, in any language, are learned from the labelled texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    struct,
    when,
)

from shelfwise.llm.documents import (
    MAX_TRAINING_ROWS,
    sample_labelled_texts,
    sanitize_text,
)
from shelfwise.llm.kernels.toxicity_features import (
    EVIDENCE_TIERS,
    count_terms,
    extract_text_features,
)
from shelfwise.operators.joins import union_by_name
from shelfwise.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.3

# Common English insults included in every lexicon.
SEED_INSULTS = (
    "asshole bastard bitch cretin dickhead dumbass idiot idiots imbecile jackass "
    "moron morons scum scumbag stupid"
).split()

_NUM_FOLDS = 5
_MIN_TOXIC_TEXTS = 2
_MIN_TOXIC_FRACTION = 0.75
_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class Lexicon:
    """Terms and their ``evidence`` scores: one column per excluded fold, then one for all folds."""

    terms: pa.Array
    evidence: np.ndarray

    def features(self, text: Column, excluded_fold: int = _NUM_FOLDS) -> Column:
        """Build the feature vector for a text column."""
        terms = self.terms
        evidence = self.evidence[:, excluded_fold].copy()

        @arrow_udf("array<double>")
        def extract_features(texts: pa.Array) -> pa.Array:
            return extract_text_features(texts, terms, evidence)

        return array_to_vector(extract_features(text)).alias("features")


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. If the labels had only one class, every text scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 per row. Null text is scored as empty."""
        return self._scored(docs, col("doc_id").alias("row")).withColumnRenamed(
            "row", "doc_id"
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Keep the rows that score below ``threshold``, preserving all columns."""
        scored = self._scored(docs, struct("*").alias("row"))
        return scored.filter(col("score") < threshold).select("row.*")

    def _scored(self, docs: DataFrame, passthrough: Column) -> DataFrame:
        if self.trees is None:
            return docs.select(passthrough, lit(self.base_rate).alias("score"))
        predictions = self.trees.transform(
            docs.select(passthrough, self.lexicon.features(sanitize_text()))
        )
        return self.calibration.transform(predictions).select("row", "score")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = 20_000,
    trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a classifier on at most ``max_rows`` documents with a ``label`` of 0 or 1 in ``labels``.

    The lexicon keeps the ``max_terms`` highest-scoring terms. Training features are computed out of
    fold to avoid target leakage and match inference on unseen text. A quarter of each class is held
    out from tree training for calibration, unless a class has too few texts to split.
    """
    sample, num_rows, num_toxic = sample_labelled_texts(
        docs, labels, max_rows, _NUM_FOLDS
    )
    base_rate = num_toxic / max(num_rows, 1)
    if num_toxic in (0, num_rows):
        return ToxicityModel(base_rate)
    lexicon = _fit_lexicon(sample, base_rate, max_terms)
    folds = [
        sample.filter(col("fold") == fold).select(
            "key", "label", lexicon.features(col("text"), fold)
        )
        for fold in range(_NUM_FOLDS)
    ]
    examples = materialize(union_by_name(*folds)).coalesce(
        math.ceil(num_rows / _ROWS_PER_TASK)
    )
    examples = examples.sortWithinPartitions("label", "key")
    examples = materialize(
        examples.withColumn("spared", monotonically_increasing_id() % 4 == 3)
    )
    can_split = min(num_toxic, num_rows - num_toxic) >= 4
    train, holdout = (
        (examples.filter("not spared"), examples.filter("spared"))
        if can_split
        else (examples, examples)
    )
    gbt_model = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        maxBins=128,
        stepSize=0.3,
        featureSubsetStrategy="0.5",
        seed=1,
    ).fit(train)
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return ToxicityModel(
        base_rate, lexicon, gbt_model, isotonic.fit(gbt_model.transform(holdout))
    )


def _fit_lexicon(sample: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    def sum_counts(column: str, label: int, excluded_fold: int) -> Column:
        is_included = (col("fold") != excluded_fold) & (col("label") == label)
        return F.sum(when(is_included, col(column)).otherwise(0))

    def out_of_fold_evidence(fold: int) -> Column:
        log_ratio = _log_likelihood_ratio(
            sum_counts("uses", 1, fold), sum_counts("uses", 0, fold), base_rate
        )
        return when(
            sum_counts("texts", 1, fold) >= _MIN_TOXIC_TEXTS, log_ratio
        ).otherwise(0.0)

    evidence = map(out_of_fold_evidence, range(_NUM_FOLDS + 1))
    top_terms = (
        sample.sortWithinPartitions("fold", "label")
        .mapInArrow(
            count_terms, "term string, fold int, label int, texts bigint, uses bigint"
        )
        .groupBy("term")
        .agg(array(*evidence).alias("evidence"))
        .filter(array_max("evidence") >= EVIDENCE_TIERS[0])
        .orderBy(array_max("evidence").desc(), "term")
        .limit(max_terms)
    )
    seed_terms = dict.fromkeys(SEED_INSULTS, [EVIDENCE_TIERS[-1]] * (_NUM_FOLDS + 1))
    entries = dict(top_terms.collect()) | seed_terms
    return Lexicon(pa.array(list(entries)), np.array(list(entries.values())))


def _log_likelihood_ratio(
    toxic_count: Column, clean_count: Column, base_rate: float
) -> Column:
    """Return a term's log-likelihood ratio against the base rate, or 0 unless its use is mostly toxic."""
    toxic_fraction = toxic_count / greatest(toxic_count + clean_count, lit(1))
    clean_component = coalesce(
        clean_count * log((1 - toxic_fraction) / (1 - base_rate)), lit(0.0)
    )
    is_mostly_toxic = toxic_fraction >= max(_MIN_TOXIC_FRACTION, base_rate)
    return when(
        is_mostly_toxic, toxic_count * log(toxic_fraction / base_rate) + clean_component
    ).otherwise(0.0)
