"""A two-layer MLP for binary classification, with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


class MLPClassifier(NamedTuple):
    """A binary classifier with standardised inputs, one ReLU hidden layer and one output logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return _forward((features - self.centre) / self.scale, self.weights)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(features) / self.temperature)


def train_network(
    features: np.ndarray, labels: np.ndarray, hidden: int, steps: int
) -> MLPClassifier:
    """Minimise cross-entropy with Adam on random mini-batches. Training is deterministic."""
    rng = np.random.default_rng(0)
    mean = features.mean(axis=0, dtype=float)
    std = features.std(axis=0, dtype=float) + 1e-6
    features, num_features = (features - mean) / std, features.shape[1]
    weights = (
        rng.normal(0, num_features**-0.5, (num_features, hidden)),
        np.zeros(hidden),
        rng.normal(0, hidden**-0.5, hidden),
        np.zeros(1),
    )
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(features), size=_BATCH_SIZE)
        lr = _LEARNING_RATE * (1 - step / (steps + 1))
        gradients = _compute_gradients(
            features[batch_indices], labels[batch_indices], weights
        )
        for param, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return MLPClassifier(mean, std, weights)


def calibrate_temperature(
    model: MLPClassifier, features: np.ndarray, labels: np.ndarray
) -> MLPClassifier:
    """Select the temperature that minimises cross-entropy on held-out data.

    Platt's label smoothing keeps separable data from driving the temperature to zero.
    """
    if len(np.unique(labels)) < 2:
        return model
    num_positives = labels.sum()
    logits = model.logits(features)
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )

    def loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return model._replace(temperature=float(min(np.geomspace(0.1, 10, 201), key=loss)))


def _forward(
    features: np.ndarray, weights: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    activations = np.maximum(features @ hidden_weights + hidden_bias, 0)
    return activations, activations @ output_weights + output_bias


def _compute_gradients(
    features: np.ndarray, labels: np.ndarray, weights: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    hidden_weights, _, output_weights, _ = weights
    activations, logits = _forward(features, weights)
    logit_grads = (_sigmoid(logits) - labels) / len(features)
    hidden_grads = np.outer(logit_grads, output_weights) * (activations > 0)
    return (
        features.T @ hidden_grads + _WEIGHT_DECAY * hidden_weights,
        hidden_grads.sum(axis=0),
        activations.T @ logit_grads + _WEIGHT_DECAY * output_weights,
        logit_grads.sum(keepdims=True),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
