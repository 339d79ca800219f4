"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labeling.

A batch is an integer matrix with one window per column, so each time step is vectorized across all windows.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

# Pads a window after its last byte. It leaves the hidden state unchanged and gets no label.
PADDING = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))
_SATURATION_LOGIT = 30.0


@dataclass(frozen=True)
class ByteGru:
    """Model weights, indexed by direction and then by (gate, symbol, unit), (gate, unit, unit) and (label, unit)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_labels: int,
        hidden_size: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> Self:
        inputs = rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden_size))
        inputs[:, _UPDATE] += np.linspace(-1, 3, hidden_size)
        inputs[:, _UPDATE, PADDING] = _SATURATION_LOGIT
        recurrent = rng.normal(0, hidden_size**-0.5, (2, 3, hidden_size, hidden_size))
        outputs = rng.normal(0, hidden_size**-0.5, (2, num_labels, hidden_size))
        return cls(
            *(
                weights.astype(dtype)
                for weights in (inputs, recurrent, outputs, np.zeros(num_labels))
            )
        )

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.recurrent, self.outputs, self.bias

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities indexed by (label, position, window). Padded positions are zero."""
        states = [
            self._run(direction, windows[order])[1:]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return self._softmax(states, windows)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the gradients of the mean per-byte cross-entropy loss. `labels` has the same shape as `windows`."""
        caches = [], []
        states = [
            self._run(direction, windows[order], caches[direction])
            for direction, order in enumerate(_DIRECTIONS)
        ]
        valid_mask = windows != PADDING
        targets = (labels == np.arange(len(self.bias))[:, None, None]) & valid_mask
        grad_logits = (
            self._softmax([state[1:] for state in states], windows) - targets
        ) / int(valid_mask.sum())
        grads_by_direction = [
            self._backpropagate(
                direction,
                windows[order],
                states[direction],
                caches[direction],
                grad_logits[:, order],
            )
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return *map(np.stack, zip(*grads_by_direction)), grad_logits.sum(axis=(1, 2))

    def train(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Update the weights in place with one Adam step per (windows, labels) batch and learning rate."""
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in self.weights
        ]
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
            gradients = self.gradients(*batch)
            norm = max(
                1.0,
                sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5,
            )
            for weights, gradient, (first_moment, second_moment) in zip(
                self.weights, gradients, moments
            ):
                first_moment += 0.1 * (gradient / norm - first_moment)
                second_moment += 0.01 * (np.square(gradient / norm) - second_moment)
                weights -= (
                    lr
                    * first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
                )

    def _run(
        self, direction: int, windows: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return the initial hidden state and the state after each byte. Append activations to `cache`, if given."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        states = np.zeros(
            (len(windows) + 1, windows.shape[1], inputs.shape[-1]), inputs.dtype
        )
        for position, symbols in enumerate(windows):
            input_proj = inputs.take(symbols, axis=1)
            hidden_proj = states[position] @ recurrent
            update, reset = _sigmoid(input_proj[:_CANDIDATE] + hidden_proj[:_CANDIDATE])
            candidate = np.tanh(
                input_proj[_CANDIDATE] + reset * hidden_proj[_CANDIDATE]
            )
            np.add(
                candidate,
                update * (states[position] - candidate),
                out=states[position + 1],
            )
            if cache is not None:
                cache.append((update, reset, candidate, hidden_proj[_CANDIDATE]))
        return states

    def _softmax(self, states: list[np.ndarray], windows: np.ndarray) -> np.ndarray:
        logits = self.bias[:, None, None] + sum(
            (outputs @ state.reshape(windows.size, -1).T).reshape(-1, *windows.shape)[
                :, order
            ]
            for outputs, state, order in zip(self.outputs, states, _DIRECTIONS)
        )
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits * ((windows != PADDING) / exp_logits.sum(axis=0))

    def _backpropagate(
        self,
        direction: int,
        windows: np.ndarray,
        states: np.ndarray,
        cache: list,
        grad_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagate through time and return the gradients of the input, recurrent and output weights."""
        grad_from_outputs = np.tensordot(
            grad_logits, self.outputs[direction], axes=(0, 0)
        )
        recurrent_transposed = self.recurrent[direction].transpose(0, 2, 1)
        grad_input_proj = np.empty(
            (3, *grad_from_outputs.shape), grad_from_outputs.dtype
        )
        grad_recurrent = np.zeros_like(recurrent_transposed)
        grad_state = 0
        for position in reversed(range(len(windows))):
            update, reset, candidate, hidden_proj = cache[position]
            grad_state = grad_state + grad_from_outputs[position]
            grad_gates = grad_input_proj[:, position]
            grad_gates[_CANDIDATE] = (
                grad_state * (1 - update) * (1 - candidate * candidate)
            )
            grad_gates[_UPDATE] = (
                grad_state * (states[position] - candidate) * update * (1 - update)
            )
            grad_gates[_RESET] = (
                grad_gates[_CANDIDATE] * hidden_proj * reset * (1 - reset)
            )
            grad_hidden_proj = grad_gates.copy()
            grad_hidden_proj[_CANDIDATE] *= reset
            grad_recurrent += states[position].T @ grad_hidden_proj
            grad_state = grad_state * update + (
                grad_hidden_proj @ recurrent_transposed
            ).sum(axis=0)

        symbols, inverse_indices = np.unique(windows.ravel(), return_inverse=True)
        one_hot = (inverse_indices == np.arange(len(symbols))[:, None]).astype(
            grad_input_proj.dtype
        )
        grad_inputs = np.zeros_like(self.inputs[direction])
        grad_inputs[:, symbols] = one_hot @ grad_input_proj.reshape(3, windows.size, -1)
        grad_inputs[:, PADDING] = 0
        return (
            grad_inputs,
            grad_recurrent,
            np.tensordot(grad_logits, states[1:], axes=2),
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid function in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values
