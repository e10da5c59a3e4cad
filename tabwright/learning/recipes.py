"""Training hyperparameters and the three preset recipes."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from tabwright.learning.network import Architecture
from tabwright.operators.splits import SEED

FIRST_BETA = 0.9
SECOND_BETA = 0.999
ADAM_EPSILON = 1e-8
DEFAULT_WORKERS = 8
_CLIP_EPSILON = 1e-6
# An update processes blocks of this many values, so that each block stays in the CPU cache for about a dozen passes.
_CACHED_VALUES = 36_000


@dataclass(frozen=True)
class Adam:
    """Adam with bias correction.

    ``l2`` adds that multiple of each parameter to its gradient, while ``decay`` applies decoupled weight
    decay (AdamW). ``clip_norm`` clips the gradient by its global L2 norm.
    """

    rate: float = 0.001
    l2: float = 0.0
    decay: float = 0.0
    clip_norm: float | None = None

    def step_terms(self, step: int) -> tuple[float, float]:
        """Return the step size and epsilon for moments stored as unnormalised decayed sums, which saves passes."""
        correction = math.sqrt((1 - SECOND_BETA) / (1 - SECOND_BETA**step))
        return (
            self.rate * (1 - FIRST_BETA) / (1 - FIRST_BETA**step) / correction,
            ADAM_EPSILON / correction,
        )

    def update(
        self,
        weights: np.ndarray,
        moment1: np.ndarray,
        moment2: np.ndarray,
        gradient: np.ndarray,
        step: int,
    ):
        """Apply optimiser step ``step`` (1-based) in place on flat arrays. ``gradient`` is overwritten."""
        step_size, epsilon = self.step_terms(step)
        clip = (
            min(1.0, self.clip_norm / (math.sqrt(gradient @ gradient) + _CLIP_EPSILON))
            if self.clip_norm
            else 1.0
        )
        # Merge a short remainder into the previous block, as it is not worth separate passes.
        starts = range(
            0, max(len(weights) - _CACHED_VALUES * 2 // 3, 1), _CACHED_VALUES
        )
        for start in starts:
            block = slice(
                start, None if start == starts[-1] else start + _CACHED_VALUES
            )
            w = weights[block]
            m = moment1[block]
            v = moment2[block]
            g = gradient[block]
            if clip < 1:
                g *= clip
            if self.l2:
                g += self.l2 * w
            if self.decay:
                w *= 1 - self.rate * self.decay
            m *= FIRST_BETA
            m += g
            v *= SECOND_BETA
            v += np.square(g, out=g)
            np.sqrt(v, out=g)
            g += epsilon
            np.divide(m, g, out=g)
            g *= step_size
            w -= g


class SchedulerState(NamedTuple):
    """The state of a :class:`PlateauScheduler` after an epoch."""

    learning_rate: float
    best_loss: float = math.inf
    stalled_epochs: int = 0


@dataclass(frozen=True)
class PlateauScheduler:
    """Reduces the learning rate when the validation loss has not improved for more than ``patience`` epochs."""

    patience: int = 50
    factor: float = 0.1
    threshold: float = 1e-4
    min_rate: float = 1e-8

    def after(self, state: SchedulerState, loss: float) -> SchedulerState:
        if loss < state.best_loss * (1 - self.threshold):
            return SchedulerState(state.learning_rate, loss, 0)
        if state.stalled_epochs < self.patience:
            return SchedulerState(
                state.learning_rate, state.best_loss, state.stalled_epochs + 1
            )
        return SchedulerState(
            max(state.learning_rate * self.factor, self.min_rate), state.best_loss, 0
        )

    def steady_epochs(self, state: SchedulerState) -> float:
        """Return the number of upcoming epochs guaranteed to use the current learning rate, regardless of loss."""
        return (
            math.inf
            if state.learning_rate == self.min_rate
            else self.patience + 1 - state.stalled_epochs
        )


@dataclass(frozen=True)
class HiddenLayer:
    """A hidden layer: linear, ReLU, then optionally batch normalisation and dropout."""

    units: int
    batch_norm: bool = False
    dropout: float = 0.0


@dataclass(frozen=True)
class Recipe:
    """Training configuration for a network. Derive variants of a preset with ``dataclasses.replace``.

    ``workers`` is the number of model replicas trained in parallel. They are averaged every ``epochs_per_average``
    epochs, and whenever the ``plateau`` scheduler could reduce the learning rate. Any worker count works with any
    row count. To fully utilise a cluster, use at least one worker per core, or set ``rows_per_worker`` to scale the
    worker count with the data. ``shuffle_rows`` is the approximate size of each worker's shuffle buffer.

    ``start_at_mean`` initialises the output bias to the mean training label. A network that has to learn this offset
    through its hidden units comes to rely on dropout noise, which raises every ReLU's mean activation, and so
    underpredicts once dropout is disabled.

    The trained model depends only on these settings and the data, not on the cluster, memory limits or other networks
    trained in the same job.
    """

    hidden: tuple[HiddenLayer, ...]
    epochs: int
    batch_size: int
    optimizer: Adam = Adam()
    plateau: PlateauScheduler | None = None
    seed: int = SEED
    workers: int = DEFAULT_WORKERS
    rows_per_worker: int | None = None
    epochs_per_average: int = 1
    shuffle_rows: int = 1 << 18
    start_at_mean: bool = False

    def __post_init__(self):
        counts = [
            self.epochs,
            self.batch_size,
            self.workers,
            self.epochs_per_average,
            self.shuffle_rows,
        ]
        counts += [layer.units for layer in self.hidden]
        if min(counts) < 1 or (
            self.rows_per_worker is not None and self.rows_per_worker < 1
        ):
            raise ValueError(
                "epochs, batch size, units, workers and their rows must be positive"
            )
        if not all(0 <= layer.dropout < 1 for layer in self.hidden):
            raise ValueError("dropout must be at least 0 and below 1")

    def for_rows(self, num_rows: int) -> Recipe:
        """Return a copy with the worker count increased as needed to satisfy ``rows_per_worker``."""
        return replace(
            self,
            workers=max(
                self.workers, math.ceil(num_rows / (self.rows_per_worker or math.inf))
            ),
        )

    def batch_starts(self, num_rows: int) -> range:
        """Return the batch start offsets. With batch norm, a single trailing row has no variance and starts no batch."""
        skip_singleton = num_rows > 1 and any(layer.batch_norm for layer in self.hidden)
        return range(0, num_rows - skip_singleton, self.batch_size)

    def architecture(self, num_outputs: int) -> Architecture:
        widths = (*(layer.units for layer in self.hidden), num_outputs)
        return Architecture(
            widths, (*(layer.batch_norm for layer in self.hidden), False)
        )


CLASSIFIER_RECIPE = Recipe(
    hidden=(HiddenLayer(20),), epochs=50, batch_size=32, epochs_per_average=10
)

REGRESSOR_RECIPE = Recipe(
    hidden=(HiddenLayer(256, dropout=0.1), HiddenLayer(128, dropout=0.1)),
    epochs=100,
    batch_size=16,
    optimizer=Adam(rate=0.01, l2=0.1),
    epochs_per_average=10,
)

ROBUST_REGRESSOR_RECIPE = Recipe(
    hidden=(
        *(
            HiddenLayer(units, batch_norm=True, dropout=0.5)
            for units in (1024, 512, 256, 128)
        ),
        HiddenLayer(64),
    ),
    epochs=1000,
    batch_size=128,
    optimizer=Adam(rate=0.001, decay=0.01, clip_norm=1.0),
    plateau=PlateauScheduler(),
    start_at_mean=True,
)
