"""A NumPy bidirectional GRU (Cho et al., 2014) with attention pooling that scores windows of word vectors.

Arrays use a batch-last layout, so every gate is a contiguous block. Both directions are computed together along an
axis of size two.
"""

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Initialize random weights. Gate rows are ordered reset, update, candidate."""

    def init_weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": init_weights(2, 3 * hidden_size, input_size),
        "state": init_weights(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": init_weights(2 * hidden_size),
        "output": init_weights(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def _flip_backward_direction(values: np.ndarray) -> np.ndarray:
    """Reverse the backward direction along the time axis. This operation is its own inverse."""
    return np.stack([values[:, 0], values[::-1, 1]], axis=1)


class ForwardPass:
    """Computes ``logits`` for a batch of windows, given as ``vectors`` of shape (seq_len, batch_size, input_size).

    If ``learning`` is true, the gate activations are cached for :meth:`gradients`.
    """

    def __init__(
        self, parameters: Parameters, vectors: np.ndarray, learning: bool = False
    ):
        self._parameters, self._steps = parameters, []
        seq_len, batch_size, _ = vectors.shape
        hidden_size = parameters["state"].shape[2]
        state = np.zeros((2, hidden_size, batch_size), vectors.dtype)
        states = np.empty((seq_len, *state.shape), vectors.dtype)
        for step in range(seq_len):
            inputs = vectors[[step, -1 - step]]
            input_proj = parameters["input"] @ inputs.mT
            state_proj = parameters["state"] @ state
            input_proj += parameters["gate_bias"]
            gates = sigmoid(input_proj[:, :-hidden_size] + state_proj[:, :-hidden_size])
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            recurrent_term = state_proj[:, -hidden_size:]
            candidate = np.tanh(input_proj[:, -hidden_size:] + reset * recurrent_term)
            if learning:
                self._steps.append(
                    (inputs, state, reset, update, recurrent_term, candidate)
                )
            state = candidate + update * (state - candidate)
            states[step, 0], states[-1 - step, 1] = state

        self._states = states.reshape(seq_len, 2 * hidden_size, batch_size)
        attention_scores = parameters["attention"] @ self._states
        self._attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        # The output layer is linear, so it can be applied before the states are pooled.
        self._votes = parameters["output"] @ self._states + parameters["output_bias"]
        self.logits = (self._attention * self._votes).sum(axis=0)

    def gradients(self, grad_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate ``grad_logits`` through time and return the gradients for the parameters and input vectors."""
        parameters = self._parameters
        seq_len = len(self._steps)
        grad_step_logits = self._attention * grad_logits
        grad_scores = grad_step_logits * (self._votes - self.logits)
        grads = {name: np.zeros_like(values) for name, values in parameters.items()}
        grads["output_bias"] += grad_logits.sum()
        grads["output"] += np.einsum("tb,thb->h", grad_step_logits, self._states)
        grads["attention"] += np.einsum("tb,thb->h", grad_scores, self._states)
        grad_states = parameters["output"][:, None] * grad_step_logits[:, None]
        grad_states += parameters["attention"][:, None] * grad_scores[:, None]
        grad_states = _flip_backward_direction(
            grad_states.reshape(seq_len, 2, -1, len(grad_logits))
        )

        grad_inputs, grad_carry = [], 0
        for grad_state, (
            inputs,
            prev_state,
            reset,
            update,
            recurrent_term,
            candidate,
        ) in zip(grad_states[::-1], self._steps[::-1]):
            grad_state = grad_state + grad_carry
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_reset = grad_candidate * recurrent_term * reset * (1 - reset)
            grad_update = grad_state * (prev_state - candidate) * update * (1 - update)
            grad_input_proj = np.concatenate(
                [grad_reset, grad_update, grad_candidate], axis=1
            )
            grad_state_proj = np.concatenate(
                [grad_reset, grad_update, grad_candidate * reset], axis=1
            )
            grads["input"] += grad_input_proj @ inputs
            grads["state"] += grad_state_proj @ prev_state.mT
            grads["gate_bias"] += grad_input_proj.sum(axis=2, keepdims=True)
            grad_inputs.append(grad_input_proj.mT @ parameters["input"])
            grad_carry = grad_state * update + parameters["state"].mT @ grad_state_proj
        return grads, _flip_backward_direction(np.stack(grad_inputs[::-1])).sum(axis=1)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates ``parameters`` in place."""

    def __init__(self, parameters: Parameters):
        self._parameters, self._steps = parameters, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in parameters.items()
        }

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8
            self._parameters[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
