"""A bidirectional GRU for per-byte classification, implemented in NumPy.

The input is a batch of byte windows with shape ``[step, window]``. With ``x`` the byte embedding
and ``h`` the hidden state, each direction computes::

    reset = sigmoid(x_r + h U_r)        update = sigmoid(x_z + h U_z)
    new = tanh(x_n + reset * (h U_n))   h' = update * h + (1 - update) * new

The two hidden states at a position give its class probabilities. Both directions are computed
together, so gate arrays are ``[gate, direction, window, unit]``. ``_KEEP`` indexes the update gate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Token used to right-pad a window. It leaves the hidden state unchanged.
PADDING = 256

_SYMBOLS = PADDING + 1
_RESET, _KEEP, _NEW = range(3)
_GATE_SATURATION = 60.0


class ByteGRU(NamedTuple):
    """The model parameters, or their gradients with the same shapes."""

    inputs: np.ndarray  # [gate, direction, symbol, unit]
    recurrent: np.ndarray  # [gate, direction, unit, unit]
    readout: np.ndarray  # [direction, class, unit]
    bias: np.ndarray  # [class, 1]

    @classmethod
    def initial(cls, units: int, num_classes: int, rng: np.random.Generator) -> ByteGRU:
        """Initialize small random weights, biasing units towards different memory timescales."""
        inputs = rng.normal(0, 0.1, (3, 2, _SYMBOLS, units))
        inputs[_KEEP] += np.linspace(-2, 3, units)
        inputs[_KEEP, :, PADDING] = _GATE_SATURATION
        recurrent = rng.normal(0, 0.5 / units**0.5, (3, 2, units, units))
        readout = rng.normal(0, 0.5 / units**0.5, (2, num_classes, units))
        parameters = (inputs, recurrent, readout, np.zeros((num_classes, 1)))
        return cls(*(values.astype(np.float32) for values in parameters))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities at every position, as ``[step, class, window]``."""
        return self._classify(
            (step.state for step in self._unroll(_bidirectional_indices(windows))),
            windows,
        )

    def gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, ByteGRU]:
        """Return the mean per-byte cross-entropy against the window labels, and its gradient."""
        indices = _bidirectional_indices(windows)
        steps = list(self._unroll(indices))
        states = np.stack([step.state for step in steps])
        probabilities = self._classify(iter(states), windows)

        one_hot = np.arange(len(self.bias))[:, None] == labels
        loss_weights = ((windows != PADDING) / max(np.sum(windows != PADDING), 1))[
            :, None
        ]
        loss = -np.sum(loss_weights * one_hot * np.log(probabilities + 1e-30))
        d_logits = (loss_weights * (probabilities - one_hot)).astype(states.dtype)
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = d_logits.swapaxes(2, 3) @ self.readout

        # Backpropagation through time.
        d_inputs = np.empty((3, *states.shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_next = 0
        for t, step in reversed(list(enumerate(steps))):
            reset, update = step.gates
            d_state = d_states[t] + d_next
            d_new = d_state * (1 - update) * (1 - step.new * step.new)
            d_update = d_state * (step.before - step.new) * update * (1 - update)
            d_reset = d_new * step.recalled * reset * (1 - reset)
            d_preact = d_inputs[:, t] = np.stack([d_reset, d_update, d_new])
            d_preact[_NEW] *= reset
            d_recurrent += step.before.swapaxes(1, 2) @ d_preact
            d_next = d_state * update + (d_preact @ self.recurrent.swapaxes(2, 3)).sum(
                axis=0
            )

        d_per_unit = np.moveaxis(d_inputs, -1, 1).reshape(-1, indices.size)
        d_embed = np.array(
            [np.bincount(indices.ravel(), row, 2 * _SYMBOLS) for row in d_per_unit]
        )
        return float(loss), ByteGRU(
            np.moveaxis(d_embed.reshape(3, -1, 2, _SYMBOLS), 1, -1).astype(
                states.dtype
            ),
            d_recurrent,
            (d_logits @ states).sum(axis=0),
            d_logits[:, 0].sum(axis=(0, 2))[:, None],
        )

    def _unroll(self, indices: np.ndarray) -> Iterator[_StepCache]:
        embeddings = self.inputs.reshape(3, 2 * _SYMBOLS, -1)
        state = np.zeros((*indices.shape[1:], embeddings.shape[-1]), embeddings.dtype)
        for step_indices in indices:
            input_proj = embeddings.take(step_indices, axis=1)
            hidden_proj = state @ self.recurrent
            gates, new = input_proj[:_NEW], input_proj[_NEW]
            gates += hidden_proj[:_NEW]
            _sigmoid_in_place(gates)
            new += gates[_RESET] * hidden_proj[_NEW]
            np.tanh(new, out=new)
            prev_state = state
            state = new + gates[_KEEP] * (state - new)
            yield _StepCache(prev_state, gates, hidden_proj[_NEW], new, state)

    def _classify(
        self, states: Iterator[np.ndarray], windows: np.ndarray
    ) -> np.ndarray:
        logits = np.tile(self.bias, (len(windows), 1, windows.shape[1]))
        for t, state in enumerate(states):
            forward, backward = self.readout @ state.swapaxes(1, 2)
            logits[t] += forward
            logits[-1 - t] += backward
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits


class _StepCache(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    new: np.ndarray
    state: np.ndarray


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the embedding indices for both directions, as ``[step, direction, window]``."""
    return np.stack([windows, windows[::-1] + _SYMBOLS], axis=1).astype(
        np.intp, order="C"
    )


def _sigmoid_in_place(values: np.ndarray) -> None:
    with np.errstate(over="ignore"):
        np.exp(np.negative(values, out=values), out=values)
    values += 1
    np.reciprocal(values, out=values)
