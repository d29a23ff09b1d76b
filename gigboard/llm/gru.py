"""A bidirectional GRU that classifies every byte in a batch of fixed-length windows.

Both directions are computed together, so arrays have a direction axis of size two. Gates are ordered update, reset,
candidate. The first two use the activation `(1 + tanh) / 2`, a rescaled sigmoid that numpy vectorises.
"""

from typing import NamedTuple

import numpy as np

PADDING = 256
_NUM_SYMBOLS = PADDING + 1


class Network(NamedTuple):
    inputs: np.ndarray  # (gate, symbol of either direction, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    output: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class,)


def init_network(n_classes: int, units: int, rng: np.random.Generator) -> Network:
    def sample_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    inputs = sample_weights(0.3, 3, 2 * _NUM_SYMBOLS, units)
    # Vary the update gate bias to give units different timescales. Padding saturates the gate, preserving the state.
    inputs[0] += np.linspace(-1, 2, units, dtype=np.float32)
    inputs[0, [PADDING, _NUM_SYMBOLS + PADDING]] = 100
    recurrent = sample_weights(0.5 / units**0.5, 3, 2, units, units)
    output = sample_weights(0.1, 2, n_classes, units)
    return Network(inputs, recurrent, output, np.zeros(n_classes, np.float32))


def predict_positions(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities with shape (class, position, window), set to zero at padded positions."""
    return _class_probabilities(
        network, _forward(network, _to_bidirectional(windows))[1:], windows
    )


def compute_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradient of the mean cross-entropy over unpadded positions by backpropagation through time."""
    symbols, cache = _to_bidirectional(windows), []
    states = _forward(network, symbols, cache)
    mask = windows.T != PADDING
    d_logits = _class_probabilities(network, states[1:], windows)
    d_logits[labels, :, np.arange(len(windows))] -= mask.T
    d_logits /= max(mask.sum(), 1)

    d_step_logits = np.stack([d_logits, d_logits[:, ::-1]]).transpose(2, 0, 3, 1)
    d_states_from_output = d_step_logits @ network.output
    d_step_inputs = np.empty((3, *symbols.shape, states.shape[-1]), states.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    d_state_from_next = 0
    recurrent_transposed = np.ascontiguousarray(network.recurrent.swapaxes(2, 3))
    for step in reversed(range(len(symbols))):
        (update, reset, candidate), hidden_proj = cache[step]
        d_state = d_states_from_output[step] + d_state_from_next
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_update = d_state * (states[step] - candidate) * 2 * update * (1 - update)
        d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
        d_step_inputs[:, step] = d_update, d_reset, d_candidate
        d_gates = np.stack([d_update, d_reset, d_candidate * reset])
        d_recurrent += states[step].swapaxes(1, 2) @ d_gates
        d_state_from_next = d_state * update + (d_gates @ recurrent_transposed).sum(
            axis=0
        )

    d_inputs = np.zeros_like(network.inputs)
    for gate, unit in np.ndindex(3, states.shape[-1]):
        d_inputs[gate, :, unit] = np.bincount(
            symbols.ravel(), d_step_inputs[gate, ..., unit].ravel(), 2 * _NUM_SYMBOLS
        )
    d_output = (d_step_logits.swapaxes(2, 3) @ states[1:]).sum(axis=0)
    return Network(d_inputs, d_recurrent, d_output, d_logits.sum(axis=(1, 2)))


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    seed: int,
    batch_size: int = 64,
    lr: float = 0.03,
) -> Network:
    """Train a network to predict a window's label at every position, using Adam with learning rate decay."""
    rng = np.random.default_rng(seed)
    network = init_network(labels.max() + 1, units, rng)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=batch_size)
        gradients = compute_gradients(
            network, windows[batch_indices], labels[batch_indices]
        )
        norm = max(
            1.0, sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
        )
        step_size = (
            lr
            * min(1, 2 * (1 - (step - 1) / steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient / norm - first_moment)
            second_moment += 0.01 * (np.square(gradient / norm) - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _to_bidirectional(windows: np.ndarray) -> np.ndarray:
    """Return the symbol indices for both directions, with shape (step, direction, window)."""
    forward_symbols = windows.T.astype(np.intp)
    return np.ascontiguousarray(
        np.stack([forward_symbols, forward_symbols[::-1] + _NUM_SYMBOLS], axis=1)
    )


def _forward(
    network: Network, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the initial and per-step hidden states. If given, `cache` collects activations for backpropagation."""
    states = np.zeros(
        (len(symbols) + 1, *symbols.shape[1:], network.inputs.shape[-1]),
        network.inputs.dtype,
    )
    for prev_state, next_state, step_symbols in zip(states, states[1:], symbols):
        gates = network.inputs.take(step_symbols, axis=1)
        hidden_proj = prev_state @ network.recurrent
        sigmoid_gates, (update, reset, candidate) = gates[:2], gates
        sigmoid_gates += hidden_proj[:2]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        np.subtract(prev_state, candidate, out=next_state)
        next_state *= update
        next_state += candidate
        if cache is not None:
            cache.append((gates, hidden_proj[2]))
    return states


def _class_probabilities(
    network: Network, states: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    logits = network.output @ states.swapaxes(2, 3)
    scores = (
        np.ascontiguousarray((logits[:, 0] + logits[::-1, 1]).swapaxes(0, 1))
        + network.bias[:, None, None]
    )
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores *= (windows.T != PADDING) / scores.sum(axis=0)
    return scores
