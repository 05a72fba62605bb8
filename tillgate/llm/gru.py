"""A byte-level bidirectional GRU that predicts a label at every position.

The cell follows Cho et al. (2014), with softsign in place of tanh and sigmoid: it has the same
shape and takes a quarter of the time. Byte arrays have shape ``(time, batch)``. Both directions
are computed together, stacked along an axis of length two.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Network(NamedTuple):
    """GRU weights or gradients. The leading size-3 axis is update gate, reset gate and candidate."""

    inputs: np.ndarray  # (3, 2 * 256, hidden): input embedding per direction and byte
    recurrent: np.ndarray  # (3, 2, hidden, hidden)
    outputs: np.ndarray  # (2, labels, hidden)
    bias: np.ndarray  # (labels, 1)

    @classmethod
    def random(cls, hidden: int, n_labels: int, rng: np.random.Generator) -> "Network":
        shapes = [
            (3, 512, hidden),
            (3, 2, hidden, hidden),
            (2, n_labels, hidden),
            (n_labels, 1),
        ]
        scales = [0.1, hidden**-0.5, hidden**-0.5, 0]
        return cls(
            *(rng.normal(0, *spec).astype(np.float32) for spec in zip(scales, shapes))
        )

    def probabilities(self, byte_ids: np.ndarray) -> np.ndarray:
        """Return the label probabilities at every position, with shape ``(time, label, batch)``."""
        return self._softmax(self._states(_bidirectional_indices(byte_ids))[1:])

    def gradients(
        self, byte_ids: np.ndarray, labels: np.ndarray, loss_weights: np.ndarray
    ) -> tuple[float, "Network"]:
        """Compute the weighted cross-entropy and its gradients by backpropagation through time.

        ``labels`` has one entry per sequence and ``loss_weights`` has one per position.
        """
        indices = _bidirectional_indices(byte_ids)
        cache = []
        batch_idx = np.arange(len(labels))
        states = self._states(indices, cache)
        d_logits = self._softmax(states[1:])
        loss = -(loss_weights * np.log(d_logits[:, labels, batch_idx] + 1e-30)).sum()
        d_logits[:, labels, batch_idx] -= 1
        d_logits *= loss_weights[:, None]
        d_logits_bidir = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_state_from_outputs = d_logits_bidir.swapaxes(2, 3) @ self.outputs

        d_inputs = np.empty((len(indices), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for t in reversed(range(len(indices))):
            gates, candidate, hidden_proj = cache[t]
            d_state = d_state + d_state_from_outputs[t]
            d_preact = d_inputs[t]
            d_preact[2] = d_state * gates[0] * (1 - np.abs(candidate)) ** 2
            d_preact[1] = d_preact[2] * hidden_proj
            d_preact[0] = d_state * (candidate - states[t])
            d_preact[:2] *= 2 * np.minimum(gates, 1 - gates) ** 2
            d_hidden_proj = d_preact.copy()
            d_hidden_proj[2] *= gates[1]
            d_recurrent += states[t].swapaxes(1, 2) @ d_hidden_proj
            d_state_from_gates = (d_hidden_proj @ self.recurrent.swapaxes(2, 3)).sum(
                axis=0
            )
            d_state = d_state * (1 - gates[0]) + d_state_from_gates

        unit_grads = d_inputs.transpose(1, 4, 0, 2, 3).reshape(-1, indices.size)
        byte_grads = np.array(
            [np.bincount(indices.ravel(), grad, 512) for grad in unit_grads]
        )
        d_embed = byte_grads.reshape(3, -1, 512).swapaxes(1, 2).astype(states.dtype)
        d_outputs = (d_logits_bidir @ states[1:]).sum(axis=0)
        return loss, Network(
            d_embed, d_recurrent, d_outputs, d_logits.sum(axis=(0, 2))[:, None]
        )

    def _states(self, indices: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return hidden states as ``(time, direction, batch, hidden)``, initial zero state first."""
        shape = (len(indices) + 1, *indices.shape[1:], self.inputs.shape[2])
        states = np.empty(shape, self.inputs.dtype)
        states[0] = 0
        for t, state in enumerate(states[:-1]):
            preact = self.inputs.take(indices[t], axis=1)
            hidden_proj = state @ self.recurrent
            gates, candidate = preact[:2], preact[2]
            gates += hidden_proj[:2]
            _softsign(gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            _softsign(candidate)
            delta = candidate - state
            delta *= gates[0]
            np.add(state, delta, out=states[t + 1])
            if cache is not None:
                cache.append((gates, candidate, hidden_proj[2]))
        return states

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.outputs @ states.swapaxes(2, 3)
        scores = direction_logits[:, 0] + direction_logits[::-1, 1]
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Train ``network`` in place with Adam and gradient clipping, one batch per learning rate."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
        _, gradients = network.gradients(*batch)
        grad_norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        for param, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            clipped = gradient / max(grad_norm, 1)
            m += 0.1 * (clipped - m)
            v += 0.01 * (clipped**2 - v)
            denom = np.sqrt(v / (1 - 0.99**step)) + 1e-8
            param -= lr * m / (1 - 0.9**step) / denom


def _bidirectional_indices(byte_ids: np.ndarray) -> np.ndarray:
    """Return lookup indices into ``Network.inputs``, with shape ``(time, direction, batch)``."""
    forward = byte_ids.astype(np.intp, order="C")
    return np.stack([forward, forward[::-1] + 256], axis=1)


def _softsign(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale
