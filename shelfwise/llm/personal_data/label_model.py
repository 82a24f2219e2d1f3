"""Train a span classifier from labeler votes: a Dawid-Skene label model, then logistic regression.

Both are fitted on candidate counts grouped by entity type, votes and shape features. Spark
aggregates these over the whole corpus; the number of possible groups is independent of its size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, exists, exp, lit, zip_with

from shelfwise.llm.expressions import literal

# Prior reliability of each labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 50
# Assume every labeler is better than chance and none is perfect.
_RELIABILITY_RANGE = (0.55, 0.99)
_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler ``reliabilities`` and per-entity-type ``weights`` (intercept first, then features)."""

    reliabilities: Mapping[str, float]
    features: Sequence[str]
    weights: Mapping[str, Sequence[float]]

    def probability(self) -> Column:
        """Return the probability that a candidate is personal data."""
        weights = literal(self.weights, "map<string,array<double>>")[col("kind")]
        terms = zip_with(weights, array(lit(1), *self.features), lambda w, x: w * x)
        return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def fit_span_classifier(
    candidates: DataFrame,
    entity_types: Sequence[str],
    labeler_cols: Sequence[str],
    shape_cols: Sequence[str],
) -> SpanClassifier:
    """Fit the classifier on all candidates with at least one labeler vote.

    Each entity type's weights are regularized toward the label model's, so a type with no
    candidates is scored by the weighted votes alone.
    """
    feature_cols = [*labeler_cols, *shape_cols]
    voted = candidates.filter(exists(array(*labeler_cols), lambda vote: vote != 0))
    group_counts = sorted(voted.groupBy("kind", *feature_cols).count().collect())
    matrix = np.array([(1, *row[1:]) for row in group_counts], float).reshape(
        -1, len(feature_cols) + 2
    )
    features = matrix[:, :-1]
    votes = matrix[:, 1 : len(labeler_cols) + 1]
    counts = matrix[:, -1]
    reliabilities = estimate_reliabilities(votes, counts)
    prior_weights = np.concatenate(
        [[0], _log_odds(reliabilities), np.zeros(len(shape_cols))]
    )
    soft_labels = _sigmoid(features @ prior_weights)
    weights = {}
    for entity_type in entity_types:
        mask = np.array([row["kind"] == entity_type for row in group_counts], bool)
        # Train on each candidate's most likely label, weighted by the label model's confidence.
        sample_weights = counts[mask] * np.abs(2 * soft_labels[mask] - 1)
        weights[entity_type] = _fit_logistic_regression(
            features[mask], soft_labels[mask] > 0.5, sample_weights, prior_weights
        ).tolist()
    return SpanClassifier(
        dict(zip(labeler_cols, reliabilities.tolist())), feature_cols, weights
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximization.

    ``counts`` gives the frequency of each row of ``votes``. The class prior is uniform, so the
    estimates depend only on agreement between labelers, not on how often one votes positive.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(1_000):
        posterior = _sigmoid(votes @ _log_odds(reliabilities))
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        previous = reliabilities
        estimates = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / total_votes
        reliabilities = np.clip(estimates, *_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < 1e-7:
            break
    return reliabilities


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit weighted logistic regression by damped Newton steps, L2-regularized toward ``prior_weights``."""
    weights = prior_weights.copy()
    for _ in range(200):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + _RIDGE_PENALTY * (
            weights - prior_weights
        )
        hessian = features.T * (sample_weights * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(prior_weights)), gradient
        )
        weights -= step / max(1.0, np.abs(step).sum())
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _log_odds(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
