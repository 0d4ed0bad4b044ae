"""A bidirectional GRU (Cho et al., 2014) that classifies every byte in a window of text.

Windows are byte arrays of shape (position, window), filled with ``PADDING`` after the end of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

# Position order for the forward and backward directions.
_DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """GRU weights. The leading axes are the direction and the gate (update, reset, candidate)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class _StepState(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


def init_network(n_classes: int, hidden_size: int, rng: np.random.Generator) -> Network:
    """Initialize random weights with ``hidden_size`` units per direction."""
    inputs = rng.normal(0, 0.2, (2, 3, PADDING + 1, hidden_size))
    # Bias the update gate so that units start with different time scales and padding leaves the state unchanged.
    inputs[:, 0] += np.linspace(-1, 1.5, hidden_size)
    inputs[:, 0, PADDING] = 1e4
    recurrent = rng.normal(
        0, 0.5 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
    )
    outputs = rng.normal(0, 1 / np.sqrt(hidden_size), (2, n_classes, hidden_size))
    return Network(
        *(
            param.astype(np.float32)
            for param in (inputs, recurrent, outputs, np.zeros((n_classes, 1)))
        )
    )


def _run_direction(
    inputs: np.ndarray, recurrent: np.ndarray, windows: np.ndarray
) -> Iterator[_StepState]:
    """Run the forward pass for one direction. Uses (1 + tanh) / 2 as the sigmoid, which is fastest in NumPy."""
    state = np.zeros((windows.shape[1], recurrent.shape[-1]), recurrent.dtype)
    for symbols in windows:
        gates = inputs.take(symbols, axis=1)
        state_proj = state @ recurrent
        update, reset, candidate = gates
        sigmoid_gates = gates[:2]
        sigmoid_gates += state_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += reset * state_proj[2]
        np.tanh(candidate, out=candidate)
        next_state = state - candidate
        next_state *= update
        next_state += candidate
        yield _StepState(state, gates, state_proj[2], next_state)
        state = next_state


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def predict_proba(
    network: Network, windows: np.ndarray, tape: list[_StepState] | None = None
) -> np.ndarray:
    """Return class probabilities of shape (position, class, window). ``tape`` records each step for backpropagation."""
    logits = np.tile(network.bias, (len(windows), 1, windows.shape[1]))
    for direction, order in enumerate(_DIRECTIONS):
        steps = _run_direction(
            network.inputs[direction], network.recurrent[direction], windows[order]
        )
        for step_logits, step in zip(logits[order], steps):
            step_logits += network.outputs[direction] @ step.after.T
            if tape is not None:
                tape.append(step)
    return _softmax(logits)


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradient of the mean per-byte cross-entropy using backpropagation through time.

    ``labels`` holds one class per window, which is the target at each of its positions.
    """
    tape: list[_StepState] = []
    logit_grads = predict_proba(network, windows, tape)
    logit_grads[:, labels, np.arange(len(labels))] -= 1
    valid_mask = windows != PADDING
    logit_grads *= valid_mask[:, None, :] / valid_mask.sum()

    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = logit_grads.sum(axis=(0, 2))
    for direction, order in enumerate(_DIRECTIONS):
        steps = tape[direction * len(windows) : (direction + 1) * len(windows)]
        prev_states, gates, candidate_proj, next_states = map(np.stack, zip(*steps))
        update, reset, candidate = gates.swapaxes(0, 1)
        grads.outputs[direction] = (logit_grads[order] @ next_states).sum(axis=0)

        # Partial derivatives of the next state with respect to each gate's input and recurrent projections.
        d_candidate = (1 - update) * (1 - candidate**2)
        d_update = (prev_states - candidate) * 2 * update * (1 - update)
        d_reset = d_candidate * candidate_proj * 2 * reset * (1 - reset)
        d_input_proj = np.stack([d_update, d_reset, d_candidate], axis=1)
        d_state_proj = np.stack([d_update, d_reset, d_candidate * reset], axis=1)

        state_grads = logit_grads[order].swapaxes(1, 2) @ network.outputs[direction]
        recurrent_transposed = network.recurrent[direction].swapaxes(1, 2).copy()
        for t in range(len(windows) - 1, 0, -1):
            state_grads[t - 1] += state_grads[t] * update[t] + (
                state_grads[t] * d_state_proj[t] @ recurrent_transposed
            ).sum(axis=0)

        grads.recurrent[direction] = (
            prev_states.swapaxes(1, 2)[:, None] @ (state_grads[:, None] * d_state_proj)
        ).sum(axis=0)
        symbols, symbol_indices = np.unique(windows[order], return_inverse=True)
        one_hot = np.eye(len(symbols), dtype=state_grads.dtype)[
            symbol_indices.ravel()
        ].T
        input_grads = (
            (state_grads[:, None] * d_input_proj)
            .swapaxes(0, 1)
            .reshape(3, windows.size, -1)
        )
        grads.inputs[direction][:, symbols] = one_hot @ input_grads
    return grads


def train(
    network: Network,
    sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Train the network in place with Adam, on batches of windows and labels from ``sample_batch``."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        grads = compute_gradients(network, *sample_batch())
        clip_scale = 1 / max(
            1.0, float(np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        )
        step_size = (
            learning_rate
            * min(1, 2 * (1 - (step - 1) / n_steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_scale * grad - first_moment)
            second_moment += 0.01 * (np.square(clip_scale * grad) - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
