"""A bidirectional GRU that predicts class probabilities for every byte in a window."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class _StepState(NamedTuple):
    """Activations for one time step, each of shape (direction, unit, window)."""

    state: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    proposal: np.ndarray
    recalled: np.ndarray


class ByteGru(NamedTuple):
    """Model weights. All except `embedding` and `prior` (the output bias) have direction as their first axis.

    The rows of `incoming`, `recurrent` and `bias` hold the update gate, reset gate and candidate state. Windows are
    batched along the last axis of every activation, so each time step takes only a few large array operations.
    """

    embedding: np.ndarray
    incoming: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    outgoing: np.ndarray
    prior: np.ndarray

    @classmethod
    def untrained(
        cls, n_classes: int, n_units: int, n_inputs: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialize random weights, with a negative update gate bias to retain long-range context."""

        def init_weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

        bias = np.zeros((2, 3 * n_units, 1), np.float32)
        bias[:, :n_units] = -0.5
        return cls(
            embedding=init_weights(256, n_inputs),
            incoming=init_weights(2, 3 * n_units, n_inputs),
            recurrent=init_weights(2, 3 * n_units, n_units),
            bias=bias,
            outgoing=init_weights(2, n_classes, n_units),
            prior=np.zeros((n_classes, 1), np.float32),
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map bytes of shape (window, position) to probabilities of shape (position, class, window)."""
        return self._softmax(
            [self.outgoing @ step.state for step in self._read(windows)]
        )

    def gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "ByteGru"]:
        """Return the mean cross-entropy over all positions and its gradient, using backpropagation through time."""
        steps = list(self._read(windows))
        states = np.stack([step.state for step in steps])
        d_logits = self._softmax(self.outgoing @ states)
        batch_indices = np.arange(len(windows))
        loss = -np.log(d_logits[:, labels, batch_indices] + 1e-30).mean()
        d_logits[:, labels, batch_indices] -= 1
        d_logits /= windows.size

        # From here on, the time axis follows each direction's own processing order.
        d_directional_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        d_state, d_input_proj, d_hidden_proj = 0, [], []
        for step, prev_state, d_step_logits in zip(
            steps[::-1], prev_states[::-1], d_directional_logits[::-1], strict=True
        ):
            d_state = d_state + self.outgoing.mT @ d_step_logits
            d_candidate = d_state * step.update * (1 - step.proposal**2)
            d_update = (
                d_state
                * (step.proposal - prev_state)
                * 2
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * 2 * step.reset * (1 - step.reset)
            d_input_proj.append(
                np.concatenate([d_update, d_reset, d_candidate], axis=1)
            )
            d_hidden_proj.append(
                np.concatenate([d_update, d_reset, d_candidate * step.reset], axis=1)
            )
            d_state = (
                d_state * (1 - step.update) + self.recurrent.mT @ d_hidden_proj[-1]
            )
        d_input_proj = np.stack(d_input_proj[::-1])
        d_hidden_proj = np.stack(d_hidden_proj[::-1])

        byte_ids = _bidirectional_inputs(windows)
        d_embedding = np.zeros_like(self.embedding)
        np.add.at(d_embedding, byte_ids, d_input_proj.mT @ self.incoming)
        return float(loss), ByteGru(
            embedding=d_embedding,
            incoming=(d_input_proj @ self.embedding[byte_ids]).sum(0),
            recurrent=(d_hidden_proj @ prev_states.mT).sum(0),
            bias=d_input_proj.sum((0, 3))[..., None],
            outgoing=(d_directional_logits @ states.mT).sum(0),
            prior=d_logits.sum((0, 2))[:, None],
        )

    def _read(self, windows: np.ndarray) -> Iterator[_StepState]:
        n_units = self.recurrent.shape[-1]
        state = np.zeros((2, n_units, len(windows)), self.recurrent.dtype)
        for byte_ids in _bidirectional_inputs(windows):
            input_proj = self.incoming @ self.embedding.take(byte_ids, axis=0).mT
            input_proj += self.bias
            hidden_proj = self.recurrent @ state
            # Gates use (1 + tanh(x)) / 2, which equals sigmoid(2x) and is faster to compute.
            gates = input_proj[:, : 2 * n_units] + hidden_proj[:, : 2 * n_units]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update = gates[:, :n_units]
            reset = gates[:, n_units:]
            candidate_proj = hidden_proj[:, 2 * n_units :]
            candidate = reset * candidate_proj
            candidate += input_proj[:, 2 * n_units :]
            np.tanh(candidate, out=candidate)
            state = state + update * (candidate - state)
            yield _StepState(state, update, reset, candidate, candidate_proj)

    def _softmax(self, directional_logits) -> np.ndarray:
        directional_logits = np.asarray(directional_logits)
        scores = directional_logits[:, 0] + directional_logits[::-1, 1]
        scores += self.prior
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores


def _bidirectional_inputs(windows: np.ndarray) -> np.ndarray:
    """Stack the forward and reversed byte sequences into an array of shape (time, direction, window)."""
    return np.ascontiguousarray(np.stack([windows.T, windows.T[::-1]], axis=1))


def train(
    model: ByteGru, batches: Iterator[tuple], n_steps: int, learning_rate: float
) -> None:
    """Train `model` in place on (windows, labels) batches using Adam, learning rate decay and gradient clipping."""
    first_moments = [np.zeros_like(weights) for weights in model]
    second_moments = [np.zeros_like(weights) for weights in model]
    for step in range(1, n_steps + 1):
        _, grads = model.gradient(*next(batches))
        norm = max(1.0, float(np.sqrt(sum(np.vdot(grad, grad) for grad in grads))))
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad / norm - first_moment)
            second_moment += 0.01 * ((grad / norm) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
