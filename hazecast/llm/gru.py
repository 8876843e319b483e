"""Forward and backward passes for a bidirectional GRU with attention pooling.

A batch consists of ``inputs[step, sequence, feature]`` and a ``mask[step, sequence]`` that is false
for padding. The two directions are stacked on a leading axis and share each matrix multiplication.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

Parameters = Mapping[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_parameters(inputs: int, hidden_size: int, rng: np.random.Generator) -> dict:
    """Initialize the network with random weights and zero biases.

    ``input``, ``recurrent`` and ``gate_bias`` each stack the rows for the update gate, reset gate
    and candidate state. ``heads`` projects each direction's hidden state to its contribution to a
    step's attention score and evidence (the per-step logit).
    """

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": init_weights(2, 3 * hidden_size, inputs),
        "recurrent": init_weights(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "heads": init_weights(2, 2, hidden_size),
        "bias": np.zeros(1, np.float32),
    }


class _StepCache(NamedTuple):
    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ForwardPass:
    """Forward pass over one batch, exposing per-sequence ``logits`` and per-step ``attention``."""

    def __init__(
        self,
        parameters: Parameters,
        inputs: np.ndarray,
        mask: np.ndarray,
        training: bool = False,
    ) -> None:
        self._parameters, self._steps = parameters, []
        self._inputs = _stack_bidirectional(inputs).swapaxes(2, 3)
        step_mask = _stack_bidirectional(mask)[:, :, None].astype(inputs.dtype)
        hidden_size = parameters["recurrent"].shape[-1]
        state = np.zeros((2, hidden_size, mask.shape[1]), inputs.dtype)
        heads = np.empty((len(mask), 2, 2, mask.shape[1]), inputs.dtype)
        for step, step_input in enumerate(self._inputs):
            input_proj = parameters["input"] @ step_input + parameters["gate_bias"]
            hidden_proj = parameters["recurrent"] @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            update = gates[:, :hidden_size] * step_mask[step]
            reset = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
            )
            previous = state
            state = state + update * (candidate - state)
            heads[step] = parameters["heads"] @ state
            if training:
                hidden_proj = hidden_proj[:, -hidden_size:]
                self._steps.append(
                    _StepCache(previous, update, reset, hidden_proj, candidate, state)
                )

        scores, self._evidence = (heads[:, 0] + heads[::-1, 1]).swapaxes(0, 1)
        scores = np.where(mask, scores, -np.inf)
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self._pooled = (self.attention * self._evidence).sum(axis=0)
        self.logits = self._pooled + parameters["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[dict, np.ndarray]:
        """Backpropagate through time and return the parameter gradients and input gradients."""
        parameters = self._parameters
        d_evidence = d_logits * self.attention
        d_scores = d_evidence * (self._evidence - self._pooled)
        d_heads = _stack_bidirectional(np.stack([d_scores, d_evidence], axis=1))
        d_states = parameters["heads"].mT @ d_heads

        d_input_proj, d_hidden_proj, d_carry = [], [], 0
        for step, d_state in zip(reversed(self._steps), d_states[::-1], strict=True):
            d_state = d_state + d_carry
            d_candidate = d_state * step.update * (1 - step.candidate**2)
            d_update = (
                d_state
                * (step.candidate - step.previous)
                * step.update
                * (1 - step.update)
            )
            d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
            d_input_proj.append(
                np.concatenate([d_update, d_reset, d_candidate], axis=1)
            )
            d_hidden_proj.append(
                np.concatenate([d_update, d_reset, d_candidate * step.reset], axis=1)
            )
            d_carry = (
                d_state * (1 - step.update)
                + parameters["recurrent"].mT @ d_hidden_proj[-1]
            )

        d_input_proj = np.stack(d_input_proj[::-1])
        d_hidden_proj = np.stack(d_hidden_proj[::-1])
        states = np.stack([step.state for step in self._steps])
        gradients = {
            "input": (d_input_proj @ self._inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj[1:] @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "heads": (d_heads @ states.mT).sum(axis=0),
            "bias": d_logits.sum(keepdims=True),
        }
        d_inputs = d_input_proj.mT @ parameters["input"]
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


def _stack_bidirectional(steps: np.ndarray) -> np.ndarray:
    return np.stack([steps, steps[::-1]], axis=1)


class Adam:
    """Adam optimizer that updates ``parameters`` in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: dict) -> None:
        self._parameters, self._count = parameters, 0
        self._moments = {
            name: np.zeros((2, *p.shape), p.dtype) for name, p in parameters.items()
        }

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self._count += 1
        learning_rate *= (1 - 0.99**self._count) ** 0.5 / (1 - 0.9**self._count)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-5)
            )
