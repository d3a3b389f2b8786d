"""A bidirectional LSTM that outputs one logit per timestep.

Each timestep's features pass through a dense layer, then a forward and a backward LSTM. A two-layer
head takes the dense output concatenated with both hidden states. The two directions are stacked
along the first axis of the weights, and sequences are packed to avoid padding.
"""

from collections.abc import Sequence

import numpy as np

from linewright.llm import learning
from linewright.llm.learning import Weights, random_matrix, sigmoid


def init_weights(
    rng: np.random.Generator, input_dim: int, dense_dim: int, hidden_dim: int
) -> Weights:
    """Initialize weights with a forget bias of 1. Gate order: input, forget, output, candidate."""
    gate_bias = np.zeros((2, 1, 4 * hidden_dim), np.float32)
    gate_bias[..., hidden_dim : 2 * hidden_dim] = 1
    return {
        "dense": random_matrix(rng, input_dim, dense_dim),
        "dense_bias": np.zeros(dense_dim, np.float32),
        "gates": random_matrix(rng, 2, dense_dim, 4 * hidden_dim),
        "gate_bias": gate_bias,
        "recurrent": random_matrix(rng, 2, hidden_dim, 4 * hidden_dim),
        **learning.head_weights(rng, dense_dim + 2 * hidden_dim, dense_dim),
    }


def compute_logits(
    weights: Weights, steps: np.ndarray, lengths: Sequence[int]
) -> np.ndarray:
    """Compute one logit per row of `steps`, a concatenation of sequences of the given lengths."""
    return learning.head_logits(weights, _ForwardPass(weights, steps, lengths).context)


def compute_gradients(
    weights: Weights, steps: np.ndarray, lengths: Sequence[int], labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean log loss using backpropagation through time."""
    cache = _ForwardPass(weights, steps, lengths)
    head_grads, d_context = learning.head_gradients(weights, cache.context, labels)
    hidden_dim = cache.states.shape[-1]
    d_dense, *d_directions = np.split(d_context, [-2 * hidden_dim, -hidden_dim], axis=1)
    d_states = np.stack(
        [grad[order] for grad, order in zip(d_directions, cache.orders, strict=True)]
    )
    d_cells = np.zeros_like(cache.cells)
    d_gates = np.zeros_like(cache.gates)
    prev_states = np.zeros_like(cache.states)
    for curr, prev in reversed(cache.times):
        in_gate, forget_gate, out_gate, candidate = np.split(
            cache.gates[:, curr], 4, axis=-1
        )
        tanh_cell = np.tanh(cache.cells[:, curr])
        d_cell = d_cells[:, curr] + d_states[:, curr] * out_gate * (1 - tanh_cell**2)
        d_gates[:, curr] = np.concatenate(
            [
                d_cell * candidate * in_gate * (1 - in_gate),
                d_cell
                * (cache.cells[:, prev] if prev else 0)
                * forget_gate
                * (1 - forget_gate),
                d_states[:, curr] * tanh_cell * out_gate * (1 - out_gate),
                d_cell * in_gate * (1 - candidate**2),
            ],
            axis=-1,
        )
        if prev:
            d_cells[:, prev] = d_cell * forget_gate
            d_states[:, prev] += d_gates[:, curr] @ weights["recurrent"].mT
            prev_states[:, curr] = cache.states[:, prev]

    for order, d_input in zip(cache.orders, d_gates @ weights["gates"].mT, strict=True):
        d_dense[order] += d_input
    d_dense *= cache.dense > 0
    return head_grads | {
        "dense": steps.T @ d_dense,
        "dense_bias": d_dense.sum(axis=0),
        "gates": cache.dense[cache.orders].mT @ d_gates,
        "gate_bias": d_gates.sum(axis=1, keepdims=True),
        "recurrent": prev_states.mT @ d_gates,
    }


class _ForwardPass:
    """The activations of one forward pass. `gates`, `cells` and `states` are in packed order."""

    def __init__(
        self, weights: Weights, steps: np.ndarray, lengths: Sequence[int]
    ) -> None:
        self.orders, self.times = _pack_sequences(np.asarray(lengths))
        self.dense = np.maximum(steps @ weights["dense"] + weights["dense_bias"], 0)
        self.gates = self.dense[self.orders] @ weights["gates"] + weights["gate_bias"]
        hidden_dim = weights["recurrent"].shape[1]
        self.cells, self.states = np.zeros(
            (2, 2, len(steps), hidden_dim), self.gates.dtype
        )
        for curr, prev in self.times:
            gates = self.gates[:, curr]
            if prev:
                gates += self.states[:, prev] @ weights["recurrent"]
            gates[..., :-hidden_dim] = sigmoid(gates[..., :-hidden_dim])
            gates[..., -hidden_dim:] = np.tanh(gates[..., -hidden_dim:])
            cells = gates[..., :hidden_dim] * gates[..., -hidden_dim:]
            if prev:
                cells += gates[..., hidden_dim : 2 * hidden_dim] * self.cells[:, prev]
            self.cells[:, curr] = cells
            self.states[:, curr] = gates[..., 2 * hidden_dim : -hidden_dim] * np.tanh(
                cells
            )
        unpacked_states = np.empty_like(self.states)
        unpacked_states[[[0], [1]], self.orders] = self.states
        self.context = np.hstack([self.dense, *unpacked_states])


def _pack_sequences(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice | None]]]:
    """Return the packed row order for each direction: by timestep, longest sequence first.

    Also returns each timestep's slice of that order, paired with the slice of the same sequences
    at the previous timestep.
    """
    starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
    seq_lens = np.repeat(lengths, lengths)
    timesteps = np.arange(len(starts)) - starts
    forward_order = np.lexsort((-seq_lens, timesteps))
    backward_order = (starts + seq_lens - 1 - timesteps)[forward_order]
    step_slices, start, prev_start = [], 0, None
    for batch_size in np.bincount(timesteps).tolist():
        prev_slice = (
            None if prev_start is None else slice(prev_start, prev_start + batch_size)
        )
        step_slices.append((slice(start, start + batch_size), prev_slice))
        prev_start, start = start, start + batch_size
    return np.stack([forward_order, backward_order]), step_slices
