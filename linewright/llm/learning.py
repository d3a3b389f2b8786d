"""Shared training utilities for the small NumPy models: sampling, AdamW and calibration."""

from collections.abc import Callable, Sequence
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame

from linewright.distributed.sampling import draw, sampling_threshold
from linewright.sources.scratch import pin

Weights = dict[str, np.ndarray]
Batch = TypeVar("Batch")


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows in a random order determined only by the data and seed.

    Rows are prefiltered so that the single task sorting them receives on the order of `max_rows`.
    """
    rows = pin(df.distinct())
    sample_key = draw(seed, "examples", *rows.columns)
    candidates = rows.where(
        sample_key <= sampling_threshold((2 * max_rows + 100) / max(rows.count(), 1))
    )
    return candidates.orderBy(sample_key, *rows.columns).limit(max_rows)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    """Compute the mean binary cross-entropy from logits."""
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def random_matrix(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Initialise weights to preserve input variance (LeCun normal), with fan-in along axis -2."""
    return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)


def shuffled_batches(
    rng: np.random.Generator, num_examples: int, batch_size: int, steps: int
) -> list[np.ndarray]:
    """Return `steps` batches of example indices, reshuffling the examples for each epoch."""
    epochs = [
        rng.permutation(num_examples)
        for _ in range(batch_size * steps // num_examples + 1)
    ]
    return np.split(np.concatenate(epochs)[: batch_size * steps], steps)


def minimize(
    weights: Weights,
    grad_fn: Callable[[Weights, Batch], Weights],
    batches: Sequence[Batch],
    rate: float,
    decay: float = 0.01,
) -> Weights:
    """Run one AdamW step per batch, decaying the learning rate linearly to zero."""
    weights = {name: value.copy() for name, value in weights.items()}
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step, batch in enumerate(batches, 1):
        step_size = rate * (1 - (step - 1) / len(batches))
        for name, gradient in grad_fn(weights, batch).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-7
            update = first_moments[name] / (1 - 0.9**step) / denominator
            weights[name] -= step_size * (update + decay * weights[name])
    return weights


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out logits, or 1 for empty input.

    Labels are smoothed following Platt (1999) to avoid overconfidence on a perfectly separated fold.
    """
    if not len(labels):
        return 1.0
    num_positive = np.sum(labels == 1)
    num_negative = np.sum(labels == 0)
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    candidates = np.geomspace(0.1, 100, 301)
    return float(
        min(candidates, key=lambda temperature: log_loss(logits / temperature, targets))
    )


def head_weights(rng: np.random.Generator, input_dim: int, hidden_dim: int) -> Weights:
    """Initialise a two-layer classification head that maps each feature vector to one logit."""
    return {
        "hidden": random_matrix(rng, input_dim, hidden_dim),
        "hidden_bias": np.zeros(hidden_dim, np.float32),
        "output": random_matrix(rng, hidden_dim, 1)[:, 0],
        "output_bias": np.zeros(1, np.float32),
    }


def head_logits(weights: Weights, features: np.ndarray) -> np.ndarray:
    return _hidden_layer(weights, features) @ weights["output"] + weights["output_bias"]


def head_gradients(
    weights: Weights, features: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the gradients of `log_loss` with respect to the head weights and input features."""
    hidden = _hidden_layer(weights, features)
    d_logits = (
        sigmoid(hidden @ weights["output"] + weights["output_bias"]) - labels
    ) / len(labels)
    d_hidden = d_logits[:, None] * weights["output"] * (hidden > 0)
    gradients = {
        "hidden": features.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": hidden.T @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    return gradients, d_hidden @ weights["hidden"].T


def _hidden_layer(weights: Weights, features: np.ndarray) -> np.ndarray:
    return np.maximum(features @ weights["hidden"] + weights["hidden_bias"], 0)
