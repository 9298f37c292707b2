"""A NumPy bidirectional LSTM that outputs one logit per sequence item.

Sequences are packed by time step, longest first, to avoid computing on padding. Both directions
are processed together, stacked along the first axis of every recurrent array.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from trafficlens.llm.arrays import lengths_to_offsets, offsets_to_row_indices


class Weights(NamedTuple):
    """Parameters of the input layer, both LSTM directions and the output layer that combines them."""

    embed: np.ndarray
    embed_bias: np.ndarray
    feed: np.ndarray
    recur: np.ndarray
    gate_bias: np.ndarray
    read: np.ndarray
    direct: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls,
        input_dim: int,
        embedding_dim: int,
        hidden_dim: int,
        rng: np.random.Generator,
    ) -> "Weights":
        """Initialize random weights, with the forget gate bias set to 1."""

        def init_normal(fan_in: int, *shape: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

        gate_bias = np.zeros((2, 1, 4 * hidden_dim), np.float32)
        gate_bias[..., hidden_dim : 2 * hidden_dim] = 1
        return cls(
            init_normal(input_dim, input_dim, embedding_dim),
            np.zeros(embedding_dim, np.float32),
            init_normal(embedding_dim, 2, embedding_dim, 4 * hidden_dim),
            init_normal(hidden_dim, 2, hidden_dim, 4 * hidden_dim),
            gate_bias,
            init_normal(hidden_dim, 2, hidden_dim, 1),
            init_normal(embedding_dim, embedding_dim),
            np.zeros(1, np.float32),
        )


class ForwardPass:
    """Compute ``logits`` for concatenated sequences and cache the activations for backpropagation."""

    def __init__(self, weights: Weights, features: np.ndarray, lengths: Sequence[int]):
        offsets = lengths_to_offsets(lengths)
        sequence_ids = offsets_to_row_indices(offsets)
        time_steps = np.arange(len(features)) - offsets[sequence_ids]
        forward_order = np.lexsort((-np.diff(offsets)[sequence_ids], time_steps))
        self._order = np.stack(
            (forward_order, (offsets[sequence_ids + 1] - 1 - time_steps)[forward_order])
        )
        self._steps = list(
            pairwise(lengths_to_offsets(np.bincount(time_steps)).tolist())
        )
        self._weights, self._items = weights, features

        hidden_dim = weights.recur.shape[1]
        self._embedded = np.maximum(features @ weights.embed + weights.embed_bias, 0)
        self._gates = self._embedded[self._order] @ weights.feed + weights.gate_bias
        self._states, self._cells = np.zeros(
            (2, 2, len(features), hidden_dim), self._gates.dtype
        )
        state = cell = np.zeros((2, len(lengths), hidden_dim), self._gates.dtype)
        for start, end in self._steps:
            gates = self._gates[:, start:end]
            gates += state[:, : end - start] @ weights.recur
            gates[..., :-hidden_dim] = sigmoid(gates[..., :-hidden_dim])
            gates[..., -hidden_dim:] = np.tanh(gates[..., -hidden_dim:])
            in_gate, forget_gate, out_gate, candidate = _split_gates(gates)
            self._cells[:, start:end] = cell = (
                forget_gate * cell[:, : end - start] + in_gate * candidate
            )
            self._states[:, start:end] = state = out_gate * np.tanh(cell)

        self.logits = self._embedded @ weights.direct + weights.bias
        for order, direction_logits in zip(self._order, self._states @ weights.read):
            self.logits[order] += direction_logits[:, 0]

    def gradients(self, grad_logits: np.ndarray) -> Weights:
        """Compute weight gradients from the logit gradients using backpropagation through time."""
        weights = self._weights
        grad_packed = grad_logits[self._order][..., None]
        grad_states = grad_packed * weights.read.mT
        grad_cells = np.zeros_like(self._cells)
        grad_gates = np.zeros_like(self._gates)
        prev_states = np.zeros_like(self._states)
        for step, (start, end) in reversed(list(enumerate(self._steps))):
            in_gate, forget_gate, out_gate, candidate = _split_gates(
                self._gates[:, start:end]
            )
            grad_in, grad_forget, grad_out, grad_candidate = _split_gates(
                grad_gates[:, start:end]
            )
            tanh_cell = np.tanh(self._cells[:, start:end])
            grad_state = grad_states[:, start:end]
            grad_cell = grad_cells[:, start:end] + grad_state * out_gate * (
                1 - tanh_cell**2
            )
            grad_in += grad_cell * candidate * in_gate * (1 - in_gate)
            grad_out += grad_state * tanh_cell * out_gate * (1 - out_gate)
            grad_candidate += grad_cell * in_gate * (1 - candidate**2)
            if step:
                prev_start = self._steps[step - 1][0]
                prev_slice = np.s_[:, prev_start : prev_start + end - start]
                grad_forget += (
                    grad_cell
                    * self._cells[prev_slice]
                    * forget_gate
                    * (1 - forget_gate)
                )
                grad_cells[prev_slice] = grad_cell * forget_gate
                grad_states[prev_slice] += grad_gates[:, start:end] @ weights.recur.mT
                prev_states[:, start:end] = self._states[prev_slice]

        grad_embedded = np.outer(grad_logits, weights.direct)
        for order, direction_grad in zip(self._order, grad_gates @ weights.feed.mT):
            grad_embedded[order] += direction_grad
        grad_embedded *= self._embedded > 0
        return Weights(
            self._items.T @ grad_embedded,
            grad_embedded.sum(axis=0),
            self._embedded[self._order].mT @ grad_gates,
            prev_states.mT @ grad_gates,
            grad_gates.sum(axis=1, keepdims=True),
            self._states.mT @ grad_packed,
            self._embedded.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )


def train(
    sequences: Sequence[tuple[np.ndarray, np.ndarray]],
    *,
    epochs: int,
    embedding_dim: int = 48,
    hidden_dim: int = 24,
    batch_size: int = 32,
    learning_rate: float = 0.01,
    weight_decay: float = 0.05,
    seed: int = 0,
) -> Weights:
    """Train on (features, binary labels) pairs using logistic loss and AdamW with learning rate decay."""
    rng = np.random.default_rng(seed)
    weights = Weights.random(sequences[0][0].shape[1], embedding_dim, hidden_dim, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    shuffled_indices = np.concatenate(
        [rng.permutation(len(sequences)) for _ in range(epochs)]
    )
    batches = np.array_split(
        shuffled_indices, max(len(shuffled_indices) // batch_size, 1)
    )
    for step, batch in enumerate(batches, 1):
        features, labels = zip(*(sequences[index] for index in batch))
        forward = ForwardPass(
            weights, np.concatenate(features), list(map(len, features))
        )
        grad_logits = (sigmoid(forward.logits) - np.concatenate(labels)) / len(
            forward.logits
        )
        step_size = learning_rate * min(2 * (1 - (step - 1) / len(batches)), 1)
        for param, grad, m, v in zip(
            weights, forward.gradients(grad_logits), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            param -= step_size * (update + weight_decay * param)
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    hidden_dim = gates.shape[-1] // 4
    return [
        gates[..., start : start + hidden_dim]
        for start in range(0, 4 * hidden_dim, hidden_dim)
    ]
