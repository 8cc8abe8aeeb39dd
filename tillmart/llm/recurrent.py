"""Forward and backward passes of a bidirectional GRU (Cho et al., 2014) with attention pooling.

Arrays are laid out as (step, feature, sequence), so that every operation runs over long contiguous rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]
_DIRECTIONS = (slice(None), slice(None, None, -1))


def sigmoid(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        result = np.exp(-values)
    result += 1
    return np.divide(1, result, out=result)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. Axis 0 of the GRU weights is the direction; gate order is reset, update, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over a batch of sequences. ``attention_mask`` is true for the steps to attend to."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        attention_mask: np.ndarray,
        training: bool = False,
    ):
        self._weights, self._inputs = weights, inputs
        self._hidden = hidden_size = weights["recurrent"].shape[-1]
        self._steps: tuple[list, list] = ([], [])
        seq_len, _, batch_size = inputs.shape
        states = np.empty((seq_len, 2, hidden_size, batch_size), inputs.dtype)
        for direction, step_order in enumerate(_DIRECTIONS):
            state = np.zeros((hidden_size, batch_size), inputs.dtype)
            for step in range(seq_len)[step_order]:
                input_proj = (
                    weights["input"][direction] @ inputs[step]
                    + weights["gate_bias"][direction]
                )
                hidden_proj = weights["recurrent"][direction] @ state
                reset, update = sigmoid(
                    input_proj[:-hidden_size] + hidden_proj[:-hidden_size]
                ).reshape(2, hidden_size, batch_size)
                candidate = (
                    2
                    * sigmoid(
                        2
                        * (
                            input_proj[-hidden_size:]
                            + reset * hidden_proj[-hidden_size:]
                        )
                    )
                    - 1
                )
                if training:
                    self._steps[direction].append(
                        (
                            step,
                            state,
                            reset,
                            update,
                            candidate,
                            hidden_proj[-hidden_size:],
                        )
                    )
                states[step, direction] = state = candidate + update * (
                    state - candidate
                )

        self._states = states.reshape(seq_len, 2 * hidden_size, batch_size)
        attention_scores = np.where(
            attention_mask, weights["attention"] @ self._states, -np.inf
        )
        attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._opinions = weights["output"] @ self._states
        self._pooled = (self._attention * self._opinions).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients with respect to the weights and inputs."""
        weights, hidden_size = self._weights, self._hidden
        grad_step_logits = self._attention * grad_logits
        grad_attention_scores = grad_step_logits * (self._opinions - self._pooled)
        grads = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "gate_bias")
        }
        grads["output_bias"] = grad_logits.sum(keepdims=True)
        grad_states = np.zeros_like(self._states)
        for name, gradient in (
            ("output", grad_step_logits),
            ("attention", grad_attention_scores),
        ):
            grads[name] = np.einsum("tfs,ts->f", self._states, gradient)
            grad_states += weights[name][:, None] * gradient[:, None, :]

        grad_inputs = np.zeros(self._inputs.shape, self._inputs.dtype)
        for direction, steps in enumerate(self._steps):
            grad_state = 0
            for step, prev_state, reset, update, candidate, hidden_proj in reversed(
                steps
            ):
                grad_state = (
                    grad_state
                    + grad_states[
                        step, direction * hidden_size : (direction + 1) * hidden_size
                    ]
                )
                grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
                grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
                grad_update = (
                    grad_state * (prev_state - candidate) * update * (1 - update)
                )
                grad_input_proj = np.concatenate(
                    [grad_reset, grad_update, grad_candidate]
                )
                grad_hidden_proj = np.concatenate(
                    [grad_reset, grad_update, grad_candidate * reset]
                )
                grads["input"][direction] += grad_input_proj @ self._inputs[step].T
                grads["gate_bias"][direction] += grad_input_proj.sum(
                    axis=1, keepdims=True
                )
                grads["recurrent"][direction] += grad_hidden_proj @ prev_state.T
                grad_inputs[step] += weights["input"][direction].T @ grad_input_proj
                grad_state = (
                    grad_state * update
                    + weights["recurrent"][direction].T @ grad_hidden_proj
                )
        return grads, grad_inputs


@dataclass
class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), with a learning rate for each array of weights."""

    weights: Weights
    rates: dict[str, float]
    _moments: dict[str, tuple] = field(default_factory=dict)
    _steps: int = 0

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        bias_correction = (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            mean, mean_sq = self._moments.get(name, (0, 0))
            mean, mean_sq = self._moments[name] = (
                0.9 * mean + 0.1 * gradient,
                0.999 * mean_sq + 0.001 * gradient**2,
            )
            self.weights[name] -= (
                self.rates[name] * bias_correction * mean / (np.sqrt(mean_sq) + 1e-8)
            )
