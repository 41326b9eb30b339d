"""A bidirectional GRU with attention pooling, and its gradients.

Inputs have the shape (step, feature, window), so that each time step is one matrix product over the
whole batch of windows. Both directions are computed together along a leading axis of length two.
"""

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(features: int, hidden: int, rng: np.random.Generator) -> Weights:
    """Return randomly initialized weights. Gate rows are in the order reset, update, candidate."""

    def scaled_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": scaled_normal(2, 3 * hidden, features),
        "recurrent": scaled_normal(2, 3 * hidden, hidden) / 2,
        "gate_bias": np.zeros((2, 3 * hidden, 1), np.float32),
        "attention": scaled_normal(2 * hidden),
        "output": scaled_normal(2 * hidden),
        "output_bias": np.zeros(1, np.float32),
    }


@dataclass(frozen=True)
class _StepCache:
    inputs: np.ndarray
    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class ForwardPass:
    """A forward pass over a batch of windows; ``logits`` has one value per window.

    ``mask`` (step, window) is true for words and false for padding, which gets zero attention.
    Every window must contain at least one word.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray):
        self._weights = weights
        n_steps, _, batch_size = self._shape = inputs.shape
        hidden = weights["recurrent"].shape[-1]
        self._steps: list[_StepCache] = []
        states = np.empty((n_steps, 2, hidden, batch_size), inputs.dtype)
        state = np.zeros_like(states[0])
        for step in range(n_steps):
            step_inputs = inputs[[step, -1 - step]]
            x_proj = weights["input"] @ step_inputs + weights["gate_bias"]
            h_proj = weights["recurrent"] @ state
            gates = sigmoid(x_proj[:, :-hidden] + h_proj[:, :-hidden])
            reset = gates[:, :hidden]
            update = gates[:, hidden:]
            h_proj_cand = h_proj[:, -hidden:]
            candidate = np.tanh(x_proj[:, -hidden:] + reset * h_proj_cand)
            self._steps.append(
                _StepCache(step_inputs, state, reset, update, h_proj_cand, candidate)
            )
            state = candidate + update * (state - candidate)
            states[step, 0], states[-1 - step, 1] = state

        self._states = states.reshape(n_steps, 2 * hidden, batch_size)
        scores = np.where(mask, weights["attention"] @ self._states, -np.inf)
        self._attention = np.exp(scores - scores.max(0))
        self._attention /= self._attention.sum(0)
        self._pooled = np.einsum("tn,thn->hn", self._attention, self._states)
        self.logits = weights["output"] @ self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the weight gradients and input gradients."""
        weights = self._weights
        d_pooled = weights["output"][:, None] * d_logits
        d_attention = np.einsum("hn,thn->tn", d_pooled, self._states)
        d_scores = self._attention * (
            d_attention - (self._attention * d_attention).sum(0)
        )
        d_states = self._attention[:, None] * d_pooled
        d_states += d_scores[:, None] * weights["attention"][:, None]
        d_states = d_states.reshape(len(d_states), 2, -1, len(d_logits))

        grads = {name: np.zeros_like(value) for name, value in weights.items()}
        grads["output"] += self._pooled @ d_logits
        grads["output_bias"] += d_logits.sum()
        grads["attention"] += np.einsum("tn,thn->h", d_scores, self._states)

        d_inputs = np.zeros(self._shape, d_states.dtype)
        d_state = np.zeros_like(d_states[0])
        for index, step in reversed(list(enumerate(self._steps))):
            d_state = d_state + d_states[[index, -1 - index], [0, 1]]
            d_candidate = d_state * (1 - step.update) * (1 - step.candidate**2)
            d_update = (
                d_state
                * (step.before - step.candidate)
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_x_proj = np.concatenate([d_reset, d_update, d_candidate], 1)
            d_h_proj = np.concatenate([d_reset, d_update, d_candidate * step.reset], 1)
            grads["input"] += d_x_proj @ step.inputs.mT
            grads["recurrent"] += d_h_proj @ step.before.mT
            grads["gate_bias"] += d_x_proj.sum(2, keepdims=True)
            d_forward, d_backward = weights["input"].mT @ d_x_proj
            d_inputs[index] += d_forward
            d_inputs[-1 - index] += d_backward
            d_state = d_state * step.update + weights["recurrent"].mT @ d_h_proj
        return grads, d_inputs


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self._square = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._mean[name] += 0.1 * (gradient - self._mean[name])
            self._square[name] += 0.01 * (gradient**2 - self._square[name])
            mean = self._mean[name] / (1 - 0.9**self._steps)
            rms = np.sqrt(self._square[name] / (1 - 0.99**self._steps))
            self._weights[name] -= learning_rate * mean / (rms + 1e-6)
