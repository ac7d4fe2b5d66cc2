"""A two-layer neural binary classifier, calibrated by temperature scaling (Guo et al., 2017)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 64
STEPS = 3000
BATCH_ROWS = 128
LEARNING_RATE = 0.004
WEIGHT_DECAY = 0.002
CALIBRATION_EVERY = 5
TEMPERATURES = np.geomspace(0.2, 20, 201)


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of the positive class for each row."""
        return _forward(self.weights, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, group_sizes: Sequence[int], seed: int = 0
) -> Network:
    """Train on rows in random order, holding out every fifth row for temperature calibration.

    With empty input, the returned network always predicts 0.5.

    Args:
        group_sizes: the dimension of each feature group. Groups are scaled to equal total
            variance so that high-dimensional vectors do not dominate scalar features.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    weights = (
        rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    )
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), weights)
    is_holdout = np.arange(1, len(labels) + 1) % CALIBRATION_EVERY == 0
    train_features = features[~is_holdout]
    scale = (train_features.std(axis=0) + 1e-3) * np.sqrt(
        np.repeat(group_sizes, group_sizes)
    )
    network = Network(train_features.mean(axis=0), scale, weights)
    _train(
        weights,
        (train_features - network.centre) / network.scale,
        labels[~is_holdout],
        rng,
    )
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 for empty input.

    Targets are smoothed following Platt (1999) to avoid overconfidence when a small sample
    happens to be classified perfectly.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def log_loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(TEMPERATURES, key=log_loss))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _forward(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = weights
    hidden = np.maximum(inputs @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def _gradients(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    w1, _, w2, _ = weights
    hidden, logits = _forward(weights, inputs)
    grad_logits = (_sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, w2) * (hidden > 0)
    return (
        inputs.T @ grad_hidden + WEIGHT_DECAY * w1,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits + WEIGHT_DECAY * w2,
        grad_logits.sum(keepdims=True),
    )


def _train(
    weights: tuple[np.ndarray, ...],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Update ``weights`` in place using Adam (Kingma and Ba, 2015) with learning rate decay."""
    moments = [np.zeros((2, *weight.shape)) for weight in weights]
    for step in range(1, STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_ROWS)
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = _gradients(weights, inputs[batch_indices], labels[batch_indices])
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
