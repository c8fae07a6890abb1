"""A GRU language model with a class-factored softmax, for use within a single task.

The network processes a batch of symbol sequences one window of time steps at a time. The hidden
state carries over between windows and resets only at document boundaries. Backpropagation is
truncated to the window. A symbol's probability is P(class) * P(symbol | class), so each step
computes `classes + members` outputs instead of their product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

from ticketloom.llm.batches import offsets, slice_by_size

END_SYMBOL = 0

_SYMBOLS_PER_WINDOW = 8192
_MIN_STEPS_PER_CHUNK = 128


@dataclass(frozen=True)
class NetworkConfig:
    """Layer sizes and the `window` length for truncated backpropagation through time."""

    classes: int = 32
    members: int = 32
    embedding: int = 8
    hidden: int = 16
    window: int = 16

    @property
    def symbols(self) -> int:
        """The vocabulary size."""
        return self.classes * self.members

    def views(self, flat: np.ndarray | None = None) -> SimpleNamespace:
        """Return the weight arrays as views of the vector `flat`, which defaults to zeros."""
        gate_size = 3 * self.hidden
        shapes = {
            "embed": (self.symbols, self.embedding),
            "from_input": (gate_size, self.embedding),
            "from_state": (gate_size, self.hidden),
            "gate_bias": (gate_size, 1),
            "to_class": (self.classes, self.hidden),
            "class_bias": (self.classes, 1),
            "to_member": (self.classes, self.members, self.hidden),
            "member_bias": (self.classes, self.members, 1),
        }
        bounds = offsets([math.prod(shape) for shape in shapes.values()])
        flat = np.zeros(bounds[-1], np.float32) if flat is None else flat
        parts = zip(shapes.items(), np.split(flat, bounds[1:-1]))
        return SimpleNamespace(
            flat=flat, **{name: v.reshape(shape) for (name, shape), v in parts}
        )

    def initial_weights(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Return random initial weights that predict the given unigram frequencies."""
        w, rng = self.views(), np.random.default_rng(seed)
        for array in (w.embed, w.from_input, w.from_state):
            array[:] = rng.normal(0, 0.5 / math.sqrt(array.shape[1]), array.shape)
        # Spread update gate biases across timescales, so some units retain state far past a window.
        w.gate_bias[: self.hidden, 0] = np.linspace(-1, 1.5, self.hidden)
        by_class = frequencies.clip(1e-6).reshape(self.classes, self.members, 1)
        w.class_bias[:] = np.log(by_class.sum(axis=1) / by_class.sum())
        w.member_bias[:] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        return w.flat


class Network:
    """A GRU that scores documents and trains its own copy of the weights with Adam.

    Documents are passed as one flat symbol array, each terminated by `END_SYMBOL`.
    """

    def __init__(self, config: NetworkConfig, weights: np.ndarray):
        self.shape = config
        self.w = config.views(weights.copy())
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def log_probabilities(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log probability given its document's preceding symbols."""
        steps = max(
            lengths.max(), len(symbols) * self.shape.window // _SYMBOLS_PER_WINDOW
        )
        packed_lengths = np.array(
            [lengths[docs].sum() for docs in slice_by_size(lengths, steps)]
        )
        mask = np.arange(packed_lengths.max()) < packed_lengths[:, None]
        batch = np.full(mask.shape, END_SYMBOL, symbols.dtype)
        batch[mask] = symbols
        log_probs = np.empty(mask.T.shape, np.float32)
        state = self._blank_state(len(batch))
        for steps, inputs, targets in _iter_windows(
            batch, -(-_SYMBOLS_PER_WINDOW // len(batch))
        ):
            states = self._unroll(inputs, state).states
            log_probs[steps] = self._predict(states, targets).log_p.reshape(
                targets.shape
            )
            state = states[-1]
        return log_probs.T[mask]

    def learn(self, symbols: np.ndarray, learning_rate: float) -> None:
        """Batch `symbols` into equal-length sequences and take one optimizer step per window."""
        symbols_per_step = min(
            _SYMBOLS_PER_WINDOW, len(symbols) // _MIN_STEPS_PER_CHUNK
        )
        batch_size = max(1, symbols_per_step // self.shape.window)
        batch = np.resize(symbols, (batch_size, -(-len(symbols) // batch_size)))
        state = self._blank_state(batch_size)
        for _, inputs, targets in _iter_windows(batch, self.shape.window):
            _, gradient, state = self.loss_and_gradient(inputs, targets, state)
            self._descend(gradient / max(1.0, np.linalg.norm(gradient)), learning_rate)

    def loss_and_gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss, its gradient and the final state for a (time, batch) window."""
        cache = self._unroll(inputs, state)
        grads = self.shape.views(np.zeros_like(self.w.flat))
        prediction = self._predict(cache.states, targets)
        d_states = self._back_through_outputs(prediction, grads)
        d_states = d_states.reshape(*targets.shape, -1).transpose(0, 2, 1).copy()
        self._back_through_time(cache, inputs, d_states, grads)
        return -prediction.log_p.mean(), grads.flat / targets.size, cache.states[-1]

    def _blank_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((self.shape.hidden, batch_size), self.w.flat.dtype)

    def _unroll(self, inputs: np.ndarray, state: np.ndarray) -> SimpleNamespace:
        """Run the forward pass; cached gates and states have shape (time, unit, batch)."""
        w, hidden = self.w, self.shape.hidden
        embedded = w.embed.take(inputs, axis=0)
        gates = w.from_input @ embedded.transpose(0, 2, 1) + w.gate_bias
        state_mask = (inputs != END_SYMBOL).astype(state.dtype)
        hidden_projs = np.empty_like(gates)
        prev_states, states = np.empty((2, len(inputs), *state.shape), state.dtype)
        for t, gate in enumerate(gates):
            prev_state = np.multiply(state, state_mask[t], out=prev_states[t])
            hidden_proj = np.matmul(w.from_state, prev_state, out=hidden_projs[t])
            update_reset = gate[: 2 * hidden]
            candidate = gate[2 * hidden :]
            update_reset += hidden_proj[: 2 * hidden]
            np.multiply(np.tanh(update_reset) + 1, 0.5, out=update_reset)
            np.tanh(
                candidate + update_reset[hidden:] * hidden_proj[2 * hidden :],
                out=candidate,
            )
            state = np.add(
                candidate,
                update_reset[:hidden] * (prev_state - candidate),
                out=states[t],
            )
        return SimpleNamespace(
            embedded=embedded,
            gates=gates,
            goes_on=state_mask,
            recalled=hidden_projs[:, 2 * hidden :],
            previous=prev_states,
            states=states,
        )

    def _predict(self, states: np.ndarray, targets: np.ndarray) -> SimpleNamespace:
        """Compute both softmaxes, sorting targets by class so each class needs only one matmul."""
        w, flat_targets = self.w, targets.ravel()
        order = np.argsort(flat_targets, kind="stable")
        classes, members = np.divmod(flat_targets[order], self.shape.members)
        states = states.transpose(0, 2, 1).reshape(len(order), -1).take(order, axis=0)
        bounds = np.searchsorted(classes, np.arange(self.shape.classes + 1))
        groups = list(enumerate(map(slice, bounds, bounds[1:])))
        class_logits = w.to_class @ states.T + w.class_bias
        member_logits = np.empty((self.shape.members, len(order)), states.dtype)
        for c, group in groups:
            np.add(
                w.to_member[c] @ states[group].T,
                w.member_bias[c],
                out=member_logits[:, group],
            )
        log_p = np.empty(len(order), states.dtype)
        log_p[order] = _log_softmax_with_grad(
            class_logits, classes
        ) + _log_softmax_with_grad(member_logits, members)
        return SimpleNamespace(
            log_p=log_p,
            order=order,
            states=states,
            groups=groups,
            errors=(class_logits, member_logits),
        )

    def _back_through_outputs(
        self, prediction: SimpleNamespace, grads: SimpleNamespace
    ) -> np.ndarray:
        class_error, member_error = prediction.errors
        grads.to_class[:] = class_error @ prediction.states
        grads.class_bias[:, 0] = class_error.sum(axis=1)
        d_sorted = class_error.T @ self.w.to_class
        for c, group in prediction.groups:
            error = member_error[:, group]
            grads.to_member[c] = error @ prediction.states[group]
            grads.member_bias[c, :, 0] = error.sum(axis=1)
            d_sorted[group] += error.T @ self.w.to_member[c]
        d_states = np.empty_like(d_sorted)
        d_states[prediction.order] = d_sorted
        return d_states

    def _back_through_time(
        self,
        cache: SimpleNamespace,
        inputs: np.ndarray,
        d_states: np.ndarray,
        grads: SimpleNamespace,
    ) -> None:
        update, reset, candidate = np.split(cache.gates, 3, axis=1)
        # State derivatives w.r.t. each pre-activation; update and reset gates are (1 + tanh) / 2.
        candidate_deriv = (1 - update) * (1 - candidate * candidate)
        hidden_proj_deriv = candidate_deriv * reset
        reset_deriv = 2 * hidden_proj_deriv * cache.recalled * (1 - reset)
        update_deriv = 2 * (cache.previous - candidate) * update * (1 - update)
        d_stacked = np.stack([update_deriv, reset_deriv, hidden_proj_deriv], axis=1)
        d_gates = d_stacked.reshape(cache.gates.shape)
        d_prev_state = 0
        for t in reversed(range(len(inputs))):
            d_states[t] += d_prev_state
            d_stacked[t] *= d_states[t]
            d_prev_state = d_states[t] * update[t] + self.w.from_state.T @ d_gates[t]
            d_prev_state *= cache.goes_on[t]
        grads.from_state[:] = (d_gates @ cache.previous.transpose(0, 2, 1)).sum(axis=0)
        d_stacked[:, 2] = candidate_deriv * d_states
        grads.from_input[:] = (d_gates @ cache.embedded).sum(axis=0)
        grads.gate_bias[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        d_embedded = self.w.from_input.T @ d_gates
        symbols = inputs.ravel().astype(np.intp)
        for dim in range(self.shape.embedding):
            grads.embed[:, dim] = np.bincount(
                symbols, d_embedded[:, dim].ravel(), len(grads.embed)
            )

    def _descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        bias_correction = math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        self.w.flat -= (
            learning_rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 1e-7)
        )


def _iter_windows(
    batch: np.ndarray, size: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each window's time slice, and its inputs and targets with shape (time, batch)."""
    time_major = np.vstack(
        [np.full((1, len(batch)), END_SYMBOL, batch.dtype), batch.T]
    ).copy(order="C")
    for start in range(0, batch.shape[1], size):
        steps = slice(start, start + size)
        yield steps, time_major[:-1][steps], time_major[1:][steps]


def _log_softmax_with_grad(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each column's target log probability, overwriting `logits` with the loss gradient."""
    flat_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(flat_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / sum_exp
    logits.ravel()[flat_indices] -= 1
    return target_logits - np.log(sum_exp)
