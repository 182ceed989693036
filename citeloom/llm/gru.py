"""A small bidirectional GRU (Cho et al., 2014) that classifies every byte in a window.

Arrays use the layout ``(step, direction, feature, window)``, so a single matrix multiplication
covers both directions for a whole batch of windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Token id used to pad the last window of a text. Ids 0-255 are the byte values.
PADDING = 256

_DECAY_OF_MEAN, _DECAY_OF_SQUARE = 0.9, 0.99


class GRUWeights(NamedTuple):
    """GRU parameters. ``gates`` and ``candidate`` multiply the concatenation ``[hidden state, byte embedding, 1]``."""

    embedding: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def init_weights(
    n_labels: int, n_hidden: int, embedding_dim: int, rng: np.random.Generator
) -> GRUWeights:
    def sample_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    n_inputs = n_hidden + embedding_dim + 1
    gates = sample_weights(2, 2 * n_hidden, n_inputs)
    gates[
        :, n_hidden:, -1
    ] -= 1.5  # Bias the update gates towards zero to retain long-range context.
    embedding = rng.normal(0, 1, (embedding_dim, PADDING + 1)).astype(np.float32)
    bias = np.zeros((n_labels, 1), np.float32)
    return GRUWeights(
        embedding,
        gates,
        sample_weights(2, n_hidden, n_inputs),
        sample_weights(2, n_labels, n_hidden),
        bias,
    )


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def predict_proba(
    network: GRUWeights, windows: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Return ``(position, label, window)`` probabilities for ``(window, position)`` bytes.

    If ``tape`` is given, each step's activations are appended to it for backpropagation.
    """
    n_hidden = network.candidate.shape[1]
    dtype = network.gates.dtype
    inputs = np.ones((2, network.gates.shape[2], len(windows)), dtype)
    state = np.zeros((2, n_hidden, len(windows)), dtype)
    direction_logits = np.empty(
        (windows.shape[1], 2, len(network.output_bias), len(windows)), dtype
    )
    half_gate_weights = network.gates / 2  # sigmoid(x) = (1 + tanh(x / 2)) / 2
    for step, token_ids in enumerate(
        _stack_bidirectional(np.ascontiguousarray(windows.T, np.intp))
    ):
        for direction in range(2):
            np.take(
                network.embedding,
                token_ids[direction],
                axis=1,
                out=inputs[direction, n_hidden:-1],
                mode="clip",
            )
        inputs[:, :n_hidden] = state
        gates = half_gate_weights @ inputs
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        np.multiply(gates[:, :n_hidden], state, out=inputs[:, :n_hidden])
        candidate = network.candidate @ inputs
        np.tanh(candidate, out=candidate)
        if tape is not None:
            tape.append(
                (token_ids, inputs.copy(), state.copy(), gates, candidate.copy())
            )
        candidate -= state
        candidate *= gates[:, n_hidden:]
        state += candidate
        np.matmul(network.output, state, out=direction_logits[step])
    scores = direction_logits[:, 0] + direction_logits[::-1, 1] + network.output_bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    return scores / scores.sum(axis=1, keepdims=True)


def compute_gradients(
    network: GRUWeights, windows: np.ndarray, labels: np.ndarray
) -> GRUWeights:
    """Compute gradients of the mean cross-entropy over non-padding bytes using backpropagation through time."""
    tape = []
    n_hidden = network.candidate.shape[1]
    valid_mask = windows.T != PADDING
    d_logits = predict_proba(network, windows, tape)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= valid_mask[:, None] / valid_mask.sum()
    d_embedding, d_gate_weights, d_candidate_weights, d_output_weights, _ = map(
        np.zeros_like, network
    )
    d_state = 0
    d_embedded_inputs = []
    token_ids_by_step = []
    for d_step_logits, (token_ids, inputs, prev_state, gates, candidate) in zip(
        _stack_bidirectional(d_logits)[::-1], reversed(tape)
    ):
        reset = gates[:, :n_hidden]
        update = gates[:, n_hidden:]
        d_output_weights += (
            d_step_logits @ (prev_state + update * (candidate - prev_state)).mT
        )
        d_state = d_state + network.output.mT @ d_step_logits
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_candidate_weights += d_candidate @ inputs.mT
        d_candidate_inputs = network.candidate.mT @ d_candidate
        d_gates = np.concatenate(
            [
                d_candidate_inputs[:, :n_hidden] * prev_state,
                d_state * (candidate - prev_state),
            ],
            axis=1,
        )
        d_gates *= gates * (1 - gates)
        inputs[:, :n_hidden] = prev_state
        d_gate_weights += d_gates @ inputs.mT
        d_gate_inputs = network.gates.mT @ d_gates
        d_state = (
            d_state * (1 - update)
            + d_candidate_inputs[:, :n_hidden] * reset
            + d_gate_inputs[:, :n_hidden]
        )
        d_embedded_inputs.append((d_candidate_inputs + d_gate_inputs)[:, n_hidden:-1])
        token_ids_by_step.append(token_ids)
    for feature, d_feature in enumerate(np.moveaxis(np.stack(d_embedded_inputs), 2, 0)):
        d_embedding[feature] = np.bincount(
            np.ravel(token_ids_by_step), d_feature.ravel(), PADDING + 1
        )
    return GRUWeights(
        d_embedding,
        d_gate_weights,
        d_candidate_weights,
        d_output_weights,
        d_logits.sum(axis=(0, 2))[:, None],
    )


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    n_hidden: int,
    n_updates: int,
    seed: int,
    batch_size: int = 96,
) -> GRUWeights:
    """Train a GRU with Adam and class-balanced sampling. ``labels`` are zero-based class indices."""
    rng = np.random.default_rng(seed)
    label_counts = np.bincount(labels)
    network = init_weights(len(label_counts), n_hidden, n_hidden // 2 + 1, rng)
    batches = rng.choice(
        len(labels),
        (n_updates, batch_size),
        p=1 / label_counts[labels] / len(label_counts),
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in enumerate(batches, start=1):
        learning_rate = 0.04 * (1.02 - step / n_updates)
        grads = compute_gradients(network, windows[batch], labels[batch])
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += (1 - _DECAY_OF_MEAN) * (grad - first_moment)
            second_moment += (1 - _DECAY_OF_SQUARE) * (grad * grad - second_moment)
            denominator = np.sqrt(second_moment / (1 - _DECAY_OF_SQUARE**step)) + 1e-8
            weights -= (
                learning_rate * first_moment / (1 - _DECAY_OF_MEAN**step) / denominator
            )
    return network
