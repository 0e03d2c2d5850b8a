"""Forward and backward passes of a bidirectional GRU with attention pooling.

The batch of windows is the last axis of every state, so each time step is a few operations on long contiguous rows.
Both directions are computed together; the backward direction reads the window in reverse.
"""

from dataclasses import dataclass

import numpy as np

from tablewright.llm.support.training import sigmoid, softmax

Weights = dict[str, np.ndarray]

_MASKED_LOGIT = -1e4


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise the network weights.

    ``input``, ``recurrent`` and ``bias`` are indexed by direction, with rows ordered as update gate, reset gate and
    candidate state.
    """
    return {
        "input": 0.3
        * rng.standard_normal((2, 3 * hidden_size, input_size), np.float32),
        "recurrent": 0.1
        * rng.standard_normal((2, 3 * hidden_size, hidden_size), np.float32),
        "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": np.zeros(2 * hidden_size, np.float32),
        "output": np.zeros(2 * hidden_size, np.float32),
        "intercept": np.zeros(1, np.float32),
    }


def _reverse_backward_direction(sequence: np.ndarray) -> np.ndarray:
    """Reverse the backward direction's time axis in a (step, direction, ...) array. This is its own inverse."""
    return np.stack([sequence[:, 0], sequence[::-1, 1]], axis=1)


@dataclass(frozen=True)
class Pass:
    """A forward pass over a batch of windows. ``steps`` optionally caches per-step activations for backpropagation."""

    weights: Weights
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray

    @classmethod
    def forward(
        cls,
        weights: Weights,
        vectors: np.ndarray,
        lengths: np.ndarray,
        remember: bool = False,
    ) -> "Pass":
        """Run the network on ``vectors`` of shape (step, window, input). Padding is masked out of the attention."""
        (seq_len, batch_size, _), hidden_size = (
            vectors.shape,
            weights["recurrent"].shape[2],
        )
        inputs = np.stack([vectors, vectors[::-1]], axis=1)
        steps = []
        states = np.zeros((seq_len + 1, 2, hidden_size, batch_size), vectors.dtype)
        for step in range(seq_len):
            h_prev = states[step]
            x_proj = weights["input"] @ inputs[step].mT + weights["bias"]
            h_proj = weights["recurrent"] @ h_prev
            gates = sigmoid(x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            h_proj_cand = h_proj[:, 2 * hidden_size :]
            candidate = np.tanh(x_proj[:, 2 * hidden_size :] + reset * h_proj_cand)
            np.add(h_prev, update * (candidate - h_prev), out=states[step + 1])
            if remember:
                steps.append((h_prev, update, reset, h_proj_cand, candidate))
        outputs = _reverse_backward_direction(states[1:]).reshape(
            seq_len, 2 * hidden_size, batch_size
        )
        attention = softmax(
            np.where(
                np.arange(seq_len)[:, None] < lengths,
                weights["attention"] @ outputs,
                _MASKED_LOGIT,
            ),
            0,
        )
        return cls(
            weights,
            inputs,
            steps,
            outputs,
            attention,
            np.einsum("tn,thn->hn", attention, outputs),
        )

    @property
    def logits(self) -> np.ndarray:
        return self.weights["output"] @ self.pooled + self.weights["intercept"]

    def backward(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the gradients with respect to the weights and the input vectors."""
        weights, (seq_len, _, batch_size) = self.weights, self.states.shape
        grad_pooled = np.outer(weights["output"], grad_logits)
        grad_scores = self.attention * np.einsum(
            "thn,hn->tn", self.states - self.pooled, grad_pooled
        )
        grad_states = (
            self.attention[:, None] * grad_pooled
            + grad_scores[:, None] * weights["attention"][:, None]
        )
        grad_states = _reverse_backward_direction(
            grad_states.reshape(seq_len, 2, -1, batch_size)
        )
        grad_state, grad_x_proj, grad_h_proj = 0, [], []
        for step, (h_prev, update, reset, h_proj_cand, candidate) in reversed(
            list(enumerate(self.steps))
        ):
            grad_state = grad_state + grad_states[step]
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = grad_state * (candidate - h_prev) * update * (1 - update)
            grad_reset = grad_candidate * h_proj_cand * reset * (1 - reset)
            grad_x_proj.append(
                np.concatenate([grad_update, grad_reset, grad_candidate], axis=1)
            )
            grad_h_proj.append(
                np.concatenate(
                    [grad_update, grad_reset, grad_candidate * reset], axis=1
                )
            )
            grad_state = (
                grad_state * (1 - update) + weights["recurrent"].mT @ grad_h_proj[-1]
            )
        grad_x_proj = np.stack(grad_x_proj[::-1])
        grad_h_proj = np.stack(grad_h_proj[::-1])
        gradients = {
            "input": (grad_x_proj @ self.inputs).sum(axis=0),
            "recurrent": (
                grad_h_proj @ np.stack([h_prev for h_prev, *_ in self.steps]).mT
            ).sum(axis=0),
            "bias": grad_x_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("tn,thn->h", grad_scores, self.states),
            "output": self.pooled @ grad_logits,
            "intercept": grad_logits.sum(keepdims=True),
        }
        return gradients, _reverse_backward_direction(
            grad_x_proj.mT @ weights["input"]
        ).sum(axis=1)
