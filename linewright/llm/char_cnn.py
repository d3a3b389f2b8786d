"""A character-level CNN that classifies a text span using its left and right context.

Characters are embedded and convolved. The activations are pooled separately over the left
context, the span and the right context, and a two-layer head maps them to one logit.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from linewright.llm import learning
from linewright.llm.learning import Weights, random_matrix

LEFT, MIDDLE, RIGHT = 32, 48, 12
KERNEL_WIDTH = 5
ALPHABET_SIZE = 128

_PAD, _OPEN, _CLOSE = "\0", "\2", "\3"
_INPUT_LENGTH = LEFT + MIDDLE + RIGHT + 2
_CONV_LENGTH = _INPUT_LENGTH - KERNEL_WIDTH + 1
# Each window is assigned to the pooling region that contains its center.
_POOL_BOUNDARIES = (
    0,
    LEFT - KERNEL_WIDTH // 2,
    LEFT + MIDDLE + 2 - KERNEL_WIDTH // 2,
    _CONV_LENGTH,
)
_POOL_REGIONS = [
    slice(start, end)
    for start, end in zip(_POOL_BOUNDARIES, _POOL_BOUNDARIES[1:], strict=False)
]


def encode(text: str, start: int, end: int) -> np.ndarray:
    """Encode `text[start:end]` as one row per `MIDDLE` characters, each with both contexts."""
    left = text[max(0, start - LEFT) : start].rjust(LEFT, _PAD)
    right = text[end : end + RIGHT].ljust(RIGHT, _PAD)
    chunk_starts = [*range(start, end - MIDDLE, MIDDLE), max(start, end - MIDDLE)]
    rows = (
        left
        + f"{_OPEN}{text[pos : min(pos + MIDDLE, end)]}{_CLOSE}".ljust(MIDDLE + 2, _PAD)
        + right
        for pos in chunk_starts
    )
    return np.frombuffer("".join(rows).encode("ascii", "replace"), np.uint8).reshape(
        -1, _INPUT_LENGTH
    )


def init_weights(
    rng: np.random.Generator, embedding_dim: int, num_filters: int
) -> Weights:
    """Initialize weights, clustering embeddings by character class: digit, uppercase, lowercase."""
    characters = map(chr, range(ALPHABET_SIZE))
    char_classes = [(c.isdigit(), c.isupper(), c.islower()) for c in characters]
    embeddings = rng.normal(0, 0.5, (ALPHABET_SIZE, embedding_dim)).astype(np.float32)
    embeddings[:, :3] = 2 * np.array(char_classes)
    embeddings[ord("A") : ord("Z") + 1, 3:] = embeddings[ord("a") : ord("z") + 1, 3:]
    return {
        "embedding": embeddings,
        "filters": random_matrix(rng, embedding_dim * KERNEL_WIDTH, num_filters),
        "filter_bias": np.zeros(num_filters, np.float32),
        **learning.head_weights(
            rng, (len(_POOL_REGIONS) + 1) * num_filters, num_filters
        ),
    }


def compute_logits(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Compute one logit per encoded row."""
    return learning.head_logits(
        weights, _pool_activations(_convolve(weights, inputs)[1])
    )


def compute_gradients(
    weights: Weights, inputs: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean log loss."""
    windows, activations = _convolve(weights, inputs)
    head_grads, d_pooled = learning.head_gradients(
        weights, _pool_activations(activations), labels
    )
    *d_maxima, d_mean = np.split(d_pooled, len(_POOL_REGIONS) + 1, axis=1)
    d_activations = np.zeros_like(activations)
    for region, d_max in zip(_POOL_REGIONS, d_maxima, strict=True):
        max_indices = activations[:, region].argmax(axis=1, keepdims=True)
        np.put_along_axis(d_activations[:, region], max_indices, d_max[:, None], axis=1)
    d_middle = d_activations[:, _POOL_REGIONS[1]]
    d_middle += d_mean[:, None] / d_middle.shape[1]
    d_activations = (d_activations * (activations > 0)).reshape(len(windows), -1)

    d_windows = (d_activations @ weights["filters"].T).reshape(
        len(inputs), _CONV_LENGTH, KERNEL_WIDTH, -1
    )
    d_embedded = np.zeros((*inputs.shape, d_windows.shape[-1]), d_windows.dtype)
    for offset in range(KERNEL_WIDTH):
        d_embedded[:, offset : offset + _CONV_LENGTH] += d_windows[:, :, offset]
    components = d_embedded.reshape(inputs.size, -1).T
    return head_grads | {
        "embedding": np.column_stack(
            [np.bincount(inputs.ravel(), c, ALPHABET_SIZE) for c in components]
        ),
        "filters": windows.T @ d_activations,
        "filter_bias": d_activations.sum(axis=0),
    }


def _convolve(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    windows = weights["embedding"].take(
        sliding_window_view(inputs, KERNEL_WIDTH, axis=1), axis=0
    )
    windows = windows.reshape(-1, len(weights["filters"]))
    activations = np.maximum(windows @ weights["filters"] + weights["filter_bias"], 0)
    return windows, activations.reshape(
        len(inputs), _CONV_LENGTH, len(weights["filter_bias"])
    )


def _pool_activations(activations: np.ndarray) -> np.ndarray:
    max_pooled = [activations[:, region].max(axis=1) for region in _POOL_REGIONS]
    return np.hstack([*max_pooled, activations[:, _POOL_REGIONS[1]].mean(axis=1)])
