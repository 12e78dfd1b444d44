"""A GRU network (Cho et al., 2014) with a class-factored softmax (Goodman, 2001), implemented in NumPy.

It predicts the next of `NUM_SYMBOLS` symbols as P(class | state) * P(member | class, state), where symbol s
is member s % MEMBERS of class s // MEMBERS. Arrays store one column per token, so that sums over
features run along contiguous rows.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

CLASSES = MEMBERS = 32
NUM_SYMBOLS = CLASSES * MEMBERS
EMBEDDING = HIDDEN = 16
# End-of-document symbol. As an input, it resets the hidden state for the next document.
END_SYMBOL = 0
BPTT_STEPS = 16
UPDATES_PER_PASS = 256
TOKENS_PER_OUTPUT = 4096
_ONE_HALF = np.array(0.5, np.float32)


class Weights(NamedTuple):
    """Per-layer views into a flat parameter vector. The last column of each output layer is its bias."""

    embedding: np.ndarray
    inputs: np.ndarray
    bias: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    members: np.ndarray


_WEIGHT_SHAPES = (
    (EMBEDDING, NUM_SYMBOLS),
    (3 * HIDDEN, EMBEDDING),
    (3 * HIDDEN, 1),
    (3 * HIDDEN, HIDDEN),
    (CLASSES, HIDDEN + 1),
    (CLASSES, MEMBERS, HIDDEN + 1),
)
_WEIGHT_OFFSETS = np.cumsum([0, *map(math.prod, _WEIGHT_SHAPES)]).tolist()


def unpack(flat: np.ndarray) -> Weights:
    return Weights(
        *(
            flat[start:end].reshape(shape)
            for (start, end), shape in zip(pairwise(_WEIGHT_OFFSETS), _WEIGHT_SHAPES)
        )
    )


def initial_weights(masses: np.ndarray, seed: int) -> np.ndarray:
    """Return random weights whose initial predictions are proportional to the symbol `masses`."""
    flat = np.zeros(_WEIGHT_OFFSETS[-1], np.float32)
    weights = unpack(flat)
    rng = np.random.default_rng(seed)
    for layer in (weights.embedding, weights.inputs, weights.recurrent):
        layer[:] = rng.normal(0, 0.2, layer.shape)
    # Initialize the update gate biases to cover short to long time scales.
    weights.bias[HIDDEN : 2 * HIDDEN, 0] = np.linspace(-1, 1.5, HIDDEN)
    priors = np.maximum(masses / masses.sum(), 1e-15).reshape(CLASSES, MEMBERS)
    weights.classes[:, -1] = np.log(priors.sum(axis=1))
    weights.members[:, :, -1] = np.log(priors / priors.sum(axis=1, keepdims=True))
    return flat


def train(flat: np.ndarray, symbols: np.ndarray, learning_rate: float) -> np.ndarray:
    """Return the weights after one Adam epoch over concatenated documents, each terminated by `END_SYMBOL`.

    The input is split into enough parallel sequences to fit the epoch in `UPDATES_PER_PASS` windows.
    Gradients are truncated at window boundaries, but the hidden state carries over.
    """
    batch_size = -(-len(symbols) // (UPDATES_PER_PASS * BPTT_STEPS))
    steps = -(-len(symbols) // batch_size)

    def batchify(values: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(
            np.pad(values, (0, batch_size * steps - len(values)))
            .reshape(batch_size, steps)
            .T
        )

    inputs = batchify(np.roll(symbols, 1))
    targets = batchify(symbols)
    mask = batchify(np.ones(len(symbols), bool))
    flat, state = flat.copy(), np.zeros((HIDDEN, batch_size), flat.dtype)
    first_moment = np.zeros_like(flat)
    second_moment = np.zeros_like(flat)
    for update, start in enumerate(range(0, steps, BPTT_STEPS), 1):
        window = slice(start, start + BPTT_STEPS)
        _, gradient, state = window_gradient(
            flat, state, inputs[window], targets[window], mask[window]
        )
        gradient /= max(1.0, float(np.linalg.norm(gradient)))
        # The epsilon keeps the moments of unused weights from decaying into subnormal floats, which are slow.
        first_moment += 0.1 * (gradient - first_moment) + 1e-20
        second_moment += 0.01 * (gradient * gradient - second_moment) + 1e-20
        step_size = (
            learning_rate
            * (1 - start / steps)
            * math.sqrt(1 - 0.99**update)
            / (1 - 0.9**update)
        )
        flat -= step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
    return flat


def window_gradient(
    flat: np.ndarray,
    state: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    mask: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Backpropagate through one (steps, batch_size) window. Return the mean loss, its gradient and the final state."""
    weights = unpack(flat)
    gradient = np.zeros_like(flat)
    grads, (steps, batch_size) = unpack(gradient), inputs.shape
    embedded = _gather_columns(weights.embedding, inputs)
    input_proj = weights.inputs @ embedded
    input_proj += np.repeat(weights.bias, batch_size, axis=1)
    prev_states = np.empty((steps, HIDDEN, batch_size), flat.dtype)
    next_states = np.ones((steps, batch_size, HIDDEN + 1), flat.dtype)
    doc_starts = [np.flatnonzero(row) for row in inputs == END_SYMBOL]
    cache = []
    for step in range(steps):
        prev_states[step] = state
        prev_states[step][:, doc_starts[step]] = 0
        state, *activations = _gru_step(weights, prev_states[step], input_proj[step])
        next_states[step, :, :HIDDEN] = state.T
        cache.append(activations)

    loss_weights = (mask.ravel() / mask.sum()).astype(flat.dtype)
    output = _HierarchicalSoftmax(
        weights, next_states.reshape(-1, HIDDEN + 1), targets.ravel()
    )
    d_next_states = output.backward(loss_weights, grads).reshape(
        steps, batch_size, HIDDEN
    )

    # Gradients of the reset-gated term, both gates and the candidate. The gate gradients apply to both projections.
    step_grads = np.empty((steps, 4, HIDDEN, batch_size), flat.dtype)
    d_state = np.zeros_like(state)
    recurrent = np.roll(weights.recurrent, HIDDEN, axis=0).T
    for step in reversed(range(steps)):
        reset_gate, update_gate, gated_hidden, candidate, gated_delta = cache[step]
        d_hidden, d_reset, d_update, d_candidate = step_grads[step]
        d_state += d_next_states[step].T
        d_carry = d_state * update_gate
        d_state -= d_carry
        np.multiply(d_state, gated_delta, out=d_update)
        np.multiply(d_state, 1 - candidate * candidate, out=d_candidate)
        np.multiply(d_candidate, reset_gate, out=d_hidden)
        np.multiply(d_candidate - d_hidden, gated_hidden, out=d_reset)
        step_grads[step, 1:3] *= 2
        d_state = d_carry + recurrent @ step_grads[step, :3].reshape(-1, batch_size)
        d_state[:, doc_starts[step]] = 0

    step_grads = step_grads.reshape(steps, -1, batch_size)
    d_hidden_proj = step_grads[:, : 3 * HIDDEN]
    d_input_proj = step_grads[:, HIDDEN:]
    grads.recurrent[:] = np.roll(
        (d_hidden_proj @ prev_states.mT).sum(axis=0), -HIDDEN, axis=0
    )
    grads.inputs[:] = (d_input_proj @ embedded.mT).sum(axis=0)
    grads.bias[:] = (d_input_proj @ np.ones((batch_size, 1), flat.dtype)).sum(axis=0)
    input_ids = inputs.ravel().astype(np.intp)
    d_embedded = (weights.inputs.T @ d_input_proj).swapaxes(0, 1)
    grads.embedding[:] = [
        np.bincount(input_ids, feature.ravel(), NUM_SYMBOLS) for feature in d_embedded
    ]
    return -float(output.log_chances @ loss_weights), gradient, state


def log_likelihoods(
    flat: np.ndarray, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each document, given their concatenated symbols.

    Documents are processed as one batch, sorted by descending length, and leave the batch as they end.
    The output layer runs on chunks of tokens; each document's hidden state carries across chunks.
    """
    weights = unpack(flat)
    inputs = np.roll(symbols, 1)
    input_proj = np.asfortranarray(weights.inputs @ weights.embedding + weights.bias)
    order = np.argsort(-lengths, kind="stable")
    starts = np.cumsum(lengths) - lengths
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max())).tolist()
    sorted_starts = starts[order]
    state = np.zeros((HIDDEN, len(lengths)), flat.dtype)
    states = np.ones((TOKENS_PER_OUTPUT + len(lengths), HIDDEN + 1), flat.dtype)
    positions = np.empty(len(states), np.int64)
    n_buffered = 0
    log_probs = np.empty(len(symbols))
    for step, batch_size in enumerate(batch_sizes):
        positions[n_buffered : n_buffered + batch_size] = step_positions = (
            sorted_starts[:batch_size] + step
        )
        state = _gru_step(
            weights,
            state[:, :batch_size],
            np.ascontiguousarray(_gather_columns(input_proj, inputs[step_positions])),
        )[0]
        states[n_buffered : n_buffered + batch_size, :HIDDEN] = state.T
        n_buffered += batch_size
        if n_buffered >= TOKENS_PER_OUTPUT or step == len(batch_sizes) - 1:
            log_probs[positions[:n_buffered]] = _HierarchicalSoftmax(
                weights, states[:n_buffered], symbols[positions[:n_buffered]]
            ).log_chances
            n_buffered = 0
    return np.add.reduceat(log_probs, starts)


def _gather_columns(table: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Gather the columns of `table` for the last axis of `symbols`. Copying them as rows is several times faster."""
    return table.T.take(symbols, axis=0).mT


def _gru_step(
    weights: Weights, state: np.ndarray, input_proj: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run one GRU step. Return the next state, followed by the activations needed for backpropagation."""
    hidden_proj = weights.recurrent @ state
    gates = hidden_proj[: 2 * HIDDEN]
    reset_gate = hidden_proj[:HIDDEN]
    update_gate = hidden_proj[HIDDEN : 2 * HIDDEN]
    gated_hidden = hidden_proj[2 * HIDDEN :]
    # Compute sigmoid(2x) in place, where x is the sum of the hidden and input projections.
    gates += input_proj[: 2 * HIDDEN]
    np.tanh(gates, out=gates)
    gates *= _ONE_HALF
    gates += _ONE_HALF
    gated_hidden *= reset_gate
    candidate = np.tanh(input_proj[2 * HIDDEN :] + gated_hidden)
    gated_delta = state - candidate
    gated_delta *= update_gate
    return (
        candidate + gated_delta,
        reset_gate,
        update_gate,
        gated_hidden,
        candidate,
        gated_delta,
    )


class _HierarchicalSoftmax:
    """Two-level softmax over state rows with a trailing 1 for the bias. Only the target class's members are evaluated."""

    def __init__(self, weights: Weights, states: np.ndarray, targets: np.ndarray):
        classes, members = np.divmod(targets, MEMBERS)
        order = np.argsort(classes.astype(np.uint8), kind="stable")
        self._back = np.empty_like(order)
        positions = np.arange(len(order))
        self._back[order] = positions
        self._weights = weights
        self._states = states.take(order, axis=0).T
        bounds = np.searchsorted(classes[order], np.arange(CLASSES + 1)).tolist()
        self._runs = [
            (class_id, slice(*run))
            for class_id, run in enumerate(pairwise(bounds))
            if run[0] < run[1]
        ]
        self._hits = [
            labels[order].astype(np.intp) * len(order) + positions
            for labels in (classes, members)
        ]

        self._layers = [
            weights.classes @ self._states,
            np.empty((MEMBERS, len(order)), states.dtype),
        ]
        for class_id, run in self._runs:
            np.matmul(
                weights.members[class_id],
                self._states[:, run],
                out=self._layers[1][:, run],
            )
        self._totals, log_probs = [], 0
        for layer, target_indices in zip(self._layers, self._hits):
            layer -= layer.max(axis=0)
            logits = layer.take(target_indices)
            self._totals.append(np.exp(layer, out=layer).sum(axis=0))
            log_probs = log_probs + logits - np.log(self._totals[-1])
        self.log_chances = log_probs[self._back]

    def backward(self, loss_weights: np.ndarray, grads: Weights) -> np.ndarray:
        """Write the output layer gradients of the weighted loss to `grads`, and return the state gradients."""
        sorted_weights = np.empty_like(loss_weights)
        sorted_weights[self._back] = loss_weights
        for layer, target_indices, total in zip(self._layers, self._hits, self._totals):
            layer *= sorted_weights / total
            layer.ravel()[target_indices] -= sorted_weights
        d_class_logits, d_member_logits = self._layers
        grads.classes[:] = d_class_logits @ self._states.T
        d_states = d_class_logits.T @ self._weights.classes[:, :HIDDEN]
        for class_id, run in self._runs:
            grads.members[class_id] = d_member_logits[:, run] @ self._states[:, run].T
            d_states[run] += (
                d_member_logits[:, run].T @ self._weights.members[class_id, :, :HIDDEN]
            )
        return d_states.take(self._back, axis=0)
