"""Local mini-batch training that a task runs on its own block of rows between parameter averaging steps."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np

from tabwright.learning.blocks import Examples
from tabwright.learning.network import (
    MAX_DENSE_INPUTS,
    Architecture,
    SparseBatch,
    backward,
    generate_dropout_masks,
    to_dense,
    forward,
    forward_hidden,
    compact_inputs,
)
from tabwright.learning.objectives import Objective, MetricAccumulator
from tabwright.learning.pruning import ActiveSubnetwork
from tabwright.learning.recipes import FIRST_BETA, SECOND_BETA, Adam, Recipe

SKIPPED_STEP_TERMS = 5

# Periodically flush values that decay towards 0, because subnormal floats make arithmetic about 100x slower.
_FLUSH_THRESHOLDS = (1e-12, 1e-12, 1e-30)
_STEPS_PER_FLUSH = 128
_CACHE_LINE_BYTES = 64
# Inputs and dropout masks are prepared for chunks of batches totalling this many rows. This does not affect results.
_ROWS_AT_ONCE = 1024
# After this many steps without a gradient, the remaining momentum is far too small to change a sum.
_MOMENTUM_STEPS = 1024
# Extracting the active subnetwork pays off given at least this many steps and at most this fraction of the parameters.
_STEPS_TO_PRUNE, _SHARE_TO_PRUNE = 96, 0.9
# A weight lookup for one categorical field costs about as much as multiplying by this many one-hot inputs.
_INDICATORS_PER_LOOKUP = 16


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros. Alignment makes vector instructions about 25% faster."""
    num_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:num_bytes]
        .view(dtype)
        .reshape(shape)
    )


def apply_skipped_steps(
    state_rows: np.ndarray, skipped_terms: np.ndarray, scratch: np.ndarray | None = None
) -> None:
    """Update ``state_rows`` in place with the closed form of the AdamW steps in which they had no gradient.

    ``skipped_terms`` has five values per row: the decay factors of the weights and of both moments, the weight
    drift per unit of momentum, and that drift weighted by epsilon.
    """
    (weights, first_moment, second_moment), drift = state_rows, skipped_terms[3]
    epsilon = np.divide(
        skipped_terms[4],
        drift,
        out=np.ones_like(drift),
        where=(drift > 0) & (skipped_terms[4] > 0),
    )
    weight_decay, first_decay, second_decay, drift, epsilon = np.array(
        [*skipped_terms[:4], epsilon], state_rows.dtype
    )[..., None]
    update = np.sqrt(second_moment, out=scratch)
    update += epsilon
    np.divide(first_moment, update, out=update)
    update *= drift
    weights *= weight_decay
    weights -= update
    first_moment *= first_decay * (first_decay > _FLUSH_THRESHOLDS[1])
    second_moment *= second_decay


class _SkippedStepTracker:
    """Tracks the AdamW steps that each input has skipped since it was last updated.

    Inputs last updated at the same step have skipped the same steps, so sums are stored per step rather than per input.
    Each step adds only to the most recent sums; older ones only decay, which is applied lazily when they are read.
    """

    def __init__(self, optimizer: Adam, num_inputs: int):
        self._optimizer = optimizer
        self._shrink = 1 - optimizer.rate * optimizer.decay
        self._now = 0
        self._left_at = np.zeros(num_inputs, np.int64)
        # Per step: the cumulative weight drift per unit of momentum since that step, and that sum weighted by epsilon.
        self._carried = np.zeros((2, _MOMENTUM_STEPS))
        num_skipped = np.arange(_MOMENTUM_STEPS, 0, -1.0)
        self._fading = np.array(
            [
                (FIRST_BETA / math.sqrt(SECOND_BETA)) ** num_skipped,
                (FIRST_BETA / SECOND_BETA) ** num_skipped,
            ]
        )

    def add_step(self, step: int) -> None:
        """Record step number ``step`` as skipped by every input."""
        self._now += 1
        if self._now == self._carried.shape[1]:
            self._carried = np.hstack([self._carried, np.zeros_like(self._carried)])
        step_size, epsilon = self._optimizer.step_terms(step)
        recent_sums = self._carried[:, : self._now][:, -_MOMENTUM_STEPS:]
        recent_sums *= self._shrink
        recent_sums += [[step_size], [step_size * epsilon]] * self._fading[
            :, -self._now :
        ]

    def clear(self, input_indices: np.ndarray | slice) -> None:
        """Mark the given inputs as up to date."""
        self._left_at[input_indices] = self._now

    def idling(self, input_indices: np.ndarray | slice | int) -> np.ndarray:
        """Return the skipped-step terms of the given inputs, in the format :func:`apply_skipped_steps` expects."""
        last_updated = self._left_at[input_indices]
        num_skipped = (self._now - last_updated).astype(np.float64)
        drift, epsilon = self._carried[:, last_updated] * self._shrink ** np.maximum(
            num_skipped - _MOMENTUM_STEPS, 0
        )
        return np.array(
            [
                self._shrink**num_skipped,
                FIRST_BETA**num_skipped,
                SECOND_BETA**num_skipped,
                drift,
                epsilon,
            ]
        )


class Learner:
    """Trains a local copy of a state (a parameter matrix and its two Adam moments) on a stream of examples.

    ``state`` is the local copy, and ``rows`` holds the indices of its rows in the full state.
    """

    def __init__(
        self, recipe: Recipe, objective: Objective, state: np.ndarray, steps: int
    ):
        self.recipe = recipe
        self.objective = objective
        self.steps = steps
        self.architecture = recipe.architecture(objective.outputs)
        self._dropout = [(layer.units, layer.dropout) for layer in recipe.hidden]
        self._waiting = []
        self._tally = MetricAccumulator.zeros()
        self._units = ()
        self._copy(state)

    def _copy(self, state: np.ndarray) -> None:
        workspace = _aligned_zeros((4, *state.shape[1:]), state.dtype)
        workspace[:3] = state
        self._bench, self.state, self.rows = (
            workspace,
            workspace[:3],
            np.arange(state.shape[1]),
        )
        self._work_on(workspace, self.architecture)

    def idling(self) -> np.ndarray:
        """Return the skipped-step terms for state rows this learner does not hold; see :func:`apply_skipped_steps`."""
        return np.zeros(SKIPPED_STEP_TERMS)

    def _work_on(
        self,
        workspace: np.ndarray,
        architecture: Architecture,
        active_units: Sequence[np.ndarray] = (),
    ) -> None:
        """Bind subsequent steps to ``workspace``, a stack of parameters, first moments, second moments and gradients.

        If it holds only a subnetwork, ``active_units`` lists the units included from each layer.
        """
        self._layers, self._gradients = architecture.layers(
            workspace[0]
        ), architecture.layers(workspace[3])
        self._flat, self._units = [
            architecture.learned(matrix) for matrix in workspace
        ], active_units

    def feed(self, window: Examples, rng: np.random.Generator) -> None:
        """Train on a window in shuffled batches. Trailing rows are buffered, so only an epoch's last batch is short."""
        examples = Examples.joined(
            [*self._waiting, window.take(rng.permutation(len(window.labels)))]
        )
        num_ready = (
            max(len(examples.labels) // self.recipe.batch_size - 1, 0)
            * self.recipe.batch_size
        )
        self._waiting = [examples.take(slice(num_ready, None))]
        if num_ready:
            self._learn(examples.take(slice(num_ready)), rng)

    def end_epoch(self, rng: np.random.Generator) -> MetricAccumulator:
        """Train on the buffered rows and return the epoch's metrics. Loss is the mean batch loss, weighted by batch size."""
        self._learn(self._waiting.pop(), rng)
        metrics, self._tally = (
            MetricAccumulator(*self._tally),
            MetricAccumulator.zeros(),
        )
        return metrics

    def _learn(self, examples: Examples, rng: np.random.Generator) -> None:
        numeric, onehot_indices, labels, _ = examples
        batch_bounds = [*self.recipe.batch_starts(len(labels)), len(labels)]
        batch_sizes = np.diff(batch_bounds)
        sample_weights = self.objective.weights(labels)
        loss_weights = sample_weights / np.repeat(
            np.add.reduceat(sample_weights, batch_bounds[:-1]), batch_sizes
        )
        outputs = np.empty((len(labels), self.objective.outputs))
        last_batch = len(batch_sizes) - 1
        batches_per_chunk = max(_ROWS_AT_ONCE // self.recipe.batch_size, 1)
        for start, stop in pairwise(
            [*range(0, last_batch, batches_per_chunk), last_batch, last_batch + 1]
        ):
            batch_indices = np.arange(batch_bounds[start], batch_bounds[stop]).reshape(
                stop - start, -1
            )
            inputs = self._prepared(
                numeric[batch_indices], onehot_indices[batch_indices]
            )
            dropout_masks = generate_dropout_masks(
                *batch_indices.shape, self._dropout, self.state.dtype, rng, self._units
            )
            outputs[batch_indices] = list(
                map(
                    self._step,
                    inputs,
                    labels[batch_indices],
                    loss_weights[batch_indices, None],
                    dropout_masks,
                )
            )
        self._tally += self.objective.tally(
            outputs, labels, loss_weights * np.repeat(batch_sizes, batch_sizes)
        )

    def _prepared(self, numeric: np.ndarray, onehot_indices: np.ndarray) -> Iterable:
        """Convert equally sized batches to the input format that :meth:`_step` expects."""
        return to_dense(numeric, onehot_indices, len(self._layers[0].weights))

    def _forward(self, x, dropout_masks) -> tuple[np.ndarray, list[tuple]]:
        return forward(self._layers, x, dropout_masks)

    def _step(self, x, labels, loss_weights, dropout_masks) -> np.ndarray:
        outputs, cache = self._forward(x, dropout_masks)
        output_grad = (self.objective.slopes(outputs, labels) * loss_weights).astype(
            x.dtype
        )
        backward(self._layers, cache, output_grad, self._gradients, training=True)
        self._update()
        return outputs

    def _update(self) -> None:
        self.steps += 1
        self.recipe.optimizer.update(*self._flat, self.steps)
        if self.steps % _STEPS_PER_FLUSH == 0:
            for values, threshold in zip(self._flat, _FLUSH_THRESHOLDS):
                values *= np.abs(values, out=self._flat[3]) >= threshold


class PruningLearner(Learner):
    """A :class:`Learner` that takes the same steps, but computes them only for the :class:`ActiveSubnetwork`.

    The subnetwork is recomputed for every window. Outside it, a step only decays the second moments.
    """

    _live: ActiveSubnetwork | None = None

    def _learn(self, examples: Examples, rng: np.random.Generator) -> None:
        subnetwork = self._live = self._live_part(examples)
        if subnetwork is None:
            super()._learn(examples, rng)
            return
        full_state, self._output_weights = (
            self._flat[:3],
            self._layers[-1].weights.copy(),
        )
        shape = (
            len(subnetwork.inputs) + subnetwork.architecture.tail_rows,
            subnetwork.architecture.widths[0],
        )
        self._work_on(
            _aligned_zeros((4, *shape), self.state.dtype),
            subnetwork.architecture,
            subnetwork.units,
        )
        self._output_terms = np.searchsorted(
            subnetwork.units[-2], np.arange(len(self._output_weights))
        )
        for full_values, active_values in zip(full_state, self._flat):
            active_values[:] = full_values[subnetwork.parameters]
        decay_mask = full_state[2] != 0
        decay_mask[subnetwork.parameters] = False
        self._fading = full_state[2][decay_mask]
        super()._learn(
            examples._replace(places=subnetwork.renumbered(examples.places)), rng
        )
        for full_values, active_values in zip(full_state, self._flat):
            full_values[subnetwork.parameters] = active_values
        full_state[2][decay_mask] = self._fading
        self._work_on(self._bench, self.architecture)

    def _live_part(self, examples: Examples) -> ActiveSubnetwork | None:
        """Return the subnetwork that these examples can update, or None if pruning would not save time."""
        if (
            not self.recipe.optimizer.l2
            or len(examples.labels) < _STEPS_TO_PRUNE * self.recipe.batch_size
        ):
            return None
        input_mask = np.arange(len(self._layers[0].weights)) < examples.numbers.shape[1]
        input_mask[examples.places[examples.places >= 0]] = True
        subnetwork = ActiveSubnetwork.find(self.architecture, self.state, input_mask)
        return (
            subnetwork
            if len(subnetwork.parameters) <= _SHARE_TO_PRUNE * len(self._flat[0])
            else None
        )

    def _forward(self, x, dropout_masks) -> tuple[np.ndarray, list[tuple]]:
        if self._live is None:
            return super()._forward(x, dropout_masks)
        (hidden, cache), output_layer = (
            forward_hidden(self._layers, x, dropout_masks),
            self._layers[-1],
        )
        # Rounding of a single output's sum depends on the positions of its terms, so restore the unpruned layout.
        # A pruned unit's position gets a neighbour's activation, which its zero weight cancels.
        expanded_hidden = hidden.take(self._output_terms, axis=1, mode="clip")
        self._output_weights[self._units[-2]] = output_layer.weights
        return expanded_hidden @ self._output_weights + output_layer.bias, cache

    def _update(self) -> None:
        super()._update()
        if self._live is not None and len(self._fading):
            self._fading *= SECOND_BETA
            if self.steps % _STEPS_PER_FLUSH == 0:
                self._fading *= self._fading >= _FLUSH_THRESHOLDS[2]


class SparseLearner(Learner):
    """A :class:`Learner` whose cost per step is independent of the number of one-hot inputs.

    It holds only the state rows of inputs that can be active in its examples, and each step updates only those
    used by its batch. Adam also changes the other rows through decay and residual momentum; that update has a
    closed form and is applied lazily when a row is next used.
    """

    def __init__(
        self,
        recipe: Recipe,
        objective: Objective,
        state: np.ndarray,
        steps: int,
        input_indices: np.ndarray,
        max_batch_inputs: int,
    ):
        """``input_indices`` are the inputs this learner holds, of which a batch uses at most ``max_batch_inputs``."""
        self._inputs = input_indices
        self._seats = min(len(input_indices), max_batch_inputs)
        super().__init__(recipe, objective, state, steps)

    def _copy(self, state: np.ndarray) -> None:
        input_indices = self._inputs
        tail_rows = self.architecture.tail_rows
        self.rows = np.concatenate(
            [input_indices, np.arange(state.shape[1] - tail_rows, state.shape[1])]
        )
        self.state = state.take(self.rows, axis=1)
        self._bench = _aligned_zeros(
            (4, self._seats + tail_rows, state.shape[2]), state.dtype
        )
        self._bench[:3, -tail_rows:] = state[:, -tail_rows:]
        # The extra last entry represents all inputs that are not active in any example.
        self._absences = _SkippedStepTracker(
            self.recipe.optimizer, len(input_indices) + 1
        )

    def idling(self) -> np.ndarray:
        return self._absences.idling(-1)

    def feed(self, window: Examples, rng: np.random.Generator) -> None:
        local_indices = np.where(
            window.places < 0, -1, np.searchsorted(self._inputs, window.places)
        )
        super().feed(window._replace(places=local_indices), rng)

    def end_epoch(self, rng: np.random.Generator) -> MetricAccumulator:
        metrics = super().end_epoch(rng)
        num_inputs = len(self._inputs)
        self.state[:, num_inputs:] = self._bench[:3, self._seats :]
        for start in range(0, num_inputs, max(self._seats, 1)):
            chunk = slice(start, min(start + self._seats, num_inputs))
            self._catch_up(chunk, self.state[:, chunk])
        return metrics

    def _prepared(self, numeric: np.ndarray, onehot_indices: np.ndarray) -> Iterable:
        return zip(numeric, onehot_indices)

    def _step(self, x, labels, loss_weights, dropout_masks) -> np.ndarray:
        numeric, onehot_indices = x
        active_inputs, local_indices = compact_inputs(onehot_indices, numeric.shape[1])
        workspace = self._bench[:, self._seats - len(active_inputs) :]
        active_state = workspace[:3, : len(active_inputs)]
        for source, target in zip(self.state, active_state):
            source.take(active_inputs, axis=0, out=target, mode="clip")
        self._catch_up(active_inputs, active_state)
        self._work_on(workspace, self.architecture)
        use_dense = (
            len(active_inputs) - numeric.shape[1]
            <= _INDICATORS_PER_LOOKUP * onehot_indices.shape[1]
        )
        x = (
            to_dense(numeric, local_indices, len(active_inputs))
            if use_dense
            else SparseBatch(numeric, local_indices)
        )
        outputs = super()._step(x, labels, loss_weights, dropout_masks)
        self.state[:, active_inputs] = active_state
        self._absences.add_step(self.steps)
        self._absences.clear(active_inputs)
        return outputs

    def _catch_up(
        self, input_indices: np.ndarray | slice, state_rows: np.ndarray
    ) -> None:
        """Apply the steps that the given inputs skipped and mark them as up to date."""
        apply_skipped_steps(
            state_rows,
            self._absences.idling(input_indices),
            self._bench[3, : state_rows.shape[1]],
        )
        self._absences.clear(input_indices)


def should_use_sparse_learner(optimizer: Adam, num_inputs: int) -> bool:
    """Return True for high-dimensional inputs, unless an L2 penalty gives even unused inputs a gradient."""
    return num_inputs > MAX_DENSE_INPUTS and not optimizer.l2


def _can_prune(recipe: Recipe) -> bool:
    """Return whether the recipe supports pruning.

    Only an L2 penalty drives units to zero. Batch normalisation rules pruning out because a zeroed unit still has
    statistics, and gradient clipping because the norm sums over all units.
    """
    has_plain_layers = bool(recipe.hidden) and not any(
        layer.batch_norm for layer in recipe.hidden
    )
    return (
        has_plain_layers
        and bool(recipe.optimizer.l2)
        and not recipe.optimizer.clip_norm
    )


def create_learner(
    recipe: Recipe,
    objective: Objective,
    examples: Examples,
    state: np.ndarray,
    steps: int,
    streaming: bool = False,
) -> Learner:
    """Create a learner for ``examples``. With ``streaming``, it also accepts other examples with the same features."""
    num_inputs = state.shape[1] - recipe.architecture(objective.outputs).tail_rows
    num_numeric = examples.numbers.shape[1]
    if not should_use_sparse_learner(recipe.optimizer, num_inputs):
        return (PruningLearner if _can_prune(recipe) else Learner)(
            recipe, objective, state, steps
        )
    input_indices = (
        np.arange(num_inputs)
        if streaming
        else compact_inputs(examples.places, num_numeric)[0]
    )
    max_batch_inputs = num_numeric + examples.places.shape[1] * (recipe.batch_size + 1)
    return SparseLearner(
        recipe, objective, state, steps, input_indices, max_batch_inputs
    )
