"""Task-side logic for one training round: local epochs on each worker, parameter averaging, and evaluation.

The averaging rule is the same for any data size and input width: after a round, every parameter is the mean of all
workers' replicas, weighted by row count. A worker need not send the weights of one-hot inputs that are never active in
its rows, since its values for those have a closed form. For intermediate epochs of a round, the network is that same
weighted mean, which is evaluated but not sent back to the workers.

Tasks seed their RNG from the seed, fold, epoch and worker, so a retried task returns the same result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tabwright.learning.blocks import NO_FOLD, Examples
from tabwright.learning.crews import MatricesByRun, DataPasses, PartialsByRun
from tabwright.learning.local_steps import (
    SKIPPED_STEP_TERMS,
    create_learner,
    apply_skipped_steps,
)
from tabwright.learning.network import Network
from tabwright.learning.objectives import Objective, MetricAccumulator
from tabwright.learning.partials import PartialSum
from tabwright.learning.recipes import Adam, Recipe
from tabwright.learning.snapshots import iter_snapshot_outputs
from tabwright.learning.state import with_moments

# Layout of a worker's per-epoch log: its presence (row count and row-weighted skipped-step terms), then its metrics.
_PRESENCE = slice(1 + SKIPPED_STEP_TERMS)
_TALLY = slice(1 + SKIPPED_STEP_TERMS, None)


@dataclass(frozen=True)
class RunSpec:
    """Specification of one training run: validate on ``fold`` and train on the other folds, or train on all rows.

    Without ``curve``, only the last epoch is evaluated. Training metrics are normally accumulated from the
    batches during training; ``rescore`` computes them after the epoch instead, without dropout. If set,
    ``optimizer`` overrides the recipe's optimizer.
    """

    objective: Objective
    fold: int | None = None
    curve: bool = True
    rescore: bool = False
    optimizer: Adam | None = None

    def trains_on(self, folds: np.ndarray) -> np.ndarray:
        """Return a mask of the training rows. Rows without a fold are used only by a run that trains on all rows."""
        return (
            np.full(len(folds), True)
            if self.fold is None
            else (folds != self.fold) & (folds != NO_FOLD)
        )

    def rng(
        self, recipe: Recipe, epoch: int = 0, worker: int = 0
    ) -> np.random.Generator:
        """Return the RNG for one worker and epoch. Epoch 0 is used for weight initialisation."""
        return np.random.default_rng(
            [
                recipe.seed % 2**64,
                0 if self.fold is None else self.fold + 1,
                epoch,
                worker,
            ]
        )

    def scores(self, epoch: int, recipe: Recipe) -> bool:
        """Return whether the epoch is evaluated and recorded in the history."""
        return self.curve or recipe.plateau is not None or epoch == recipe.epochs

    def initial_weights(
        self, recipe: Recipe, num_inputs: int, mean_label: float
    ) -> np.ndarray:
        network = Network.initial(
            recipe.architecture(self.objective.outputs), num_inputs, self.rng(recipe)
        )
        if recipe.start_at_mean:
            network.layers[-1].bias[:] = mean_label
        return network.matrix


class TrainingRowStats(NamedTuple):
    """Aggregates over a run's training rows: row count, label sum, and row-weighted sum of worker batch counts."""

    rows: float = 0
    labels: float = 0
    batches: float = 0

    @property
    def mean_label(self) -> float:
        return self.labels / max(self.rows, 1)

    def steps_after(self, epoch: int, epochs_per_average: int) -> int:
        """Return the averaged network's step count after ``epoch``. Each round adds the workers' mean, rounded."""
        (full_rounds, extra_epochs), steps_per_epoch = divmod(
            epoch, epochs_per_average
        ), self.batches / max(self.rows, 1)
        return full_rounds * round(epochs_per_average * steps_per_epoch) + round(
            extra_epochs * steps_per_epoch
        )


def take_census(
    runs: Sequence[RunSpec],
    recipe: Recipe,
    _worker: int,
    own: range,
    passes: DataPasses,
    _: MatricesByRun,
) -> PartialsByRun:
    """Worker task: compute the partial :class:`TrainingRowStats` of each run."""
    sums_by_run = {run_idx: np.zeros(2) for run_idx in own}
    for window in next(passes):
        for run_idx in own:
            labels = window.labels[runs[run_idx].trains_on(window.folds)]
            sums_by_run[run_idx] += len(labels), labels.sum()
    return {
        run_idx: PartialSum(
            np.append(sums, sums[0] * len(recipe.batch_starts(int(sums[0]))))
        )
        for run_idx, sums in sums_by_run.items()
    }


class RunContext(NamedTuple):
    """A run at the start of a round: its recipe at the current learning rate, step count, and total training rows."""

    run: RunSpec
    recipe: Recipe
    steps: int
    rows: float

    def scored(self, epochs: range) -> list[int]:
        return [epoch for epoch in epochs if self.run.scores(epoch, self.recipe)]


class _ModelReplica:
    """One worker's replica of one network, initialised lazily when the worker's first training rows arrive."""

    def __init__(self, context: RunContext, state: np.ndarray, streaming: bool):
        self._course = context
        self._state = state
        self._streaming = streaming
        self._learner = None
        self._earlier = []
        self._log = []

    def feed(self, window: Examples, rng: np.random.Generator) -> None:
        run, recipe, steps, _ = self._course
        train_examples = window.take(run.trains_on(window.folds))
        if not len(train_examples.labels):
            return
        self._learner = self._learner or create_learner(
            recipe, run.objective, train_examples, self._state, steps, self._streaming
        )
        self._learner.feed(train_examples, rng)

    def end_epoch(self, rng: np.random.Generator, keep_weights: bool) -> None:
        if learner := self._learner:
            metrics = learner.end_epoch(rng)
            self._log.append(
                [*metrics.rows * np.array([1, *learner.idling()]), *metrics]
            )
            if keep_weights:
                self._earlier.append(learner.state[0].copy())

    def share(self) -> PartialSum | None:
        """Return this replica's contribution to the average: weights, moments, snapshots, then per-row presence."""
        if not self._learner:
            return None
        log = np.array(self._log)
        row_indices = self._learner.rows
        matrices = [*self._learner.state, *self._earlier]
        for matrix in matrices:
            matrix *= matrix.dtype.type(log[0, 0] / self._course.rows)
        return PartialSum(
            log,
            row_indices,
            [*matrices, np.tile(log[:, _PRESENCE].ravel(), (len(row_indices), 1))],
        )


@dataclass(frozen=True)
class TrainingRound:
    """A range of ``epochs`` for all runs in ``courses``. ``streaming`` workers read several windows and hold all inputs."""

    courses: Sequence[RunContext]
    epochs: range
    streaming: bool

    def learn(
        self, worker: int, own: range, passes: DataPasses, states: MatricesByRun
    ) -> PartialsByRun:
        """Worker task: train a replica of each network for this round. All replicas share each window read."""
        states.update({run_idx: with_moments(states[run_idx]) for run_idx in own})
        replicas = {
            run_idx: _ModelReplica(
                self.courses[run_idx], states[run_idx], self.streaming
            )
            for run_idx in own
        }
        for epoch, windows in zip(self.epochs, passes):
            rngs = {
                run_idx: self.courses[run_idx].run.rng(
                    self.courses[run_idx].recipe, epoch, worker
                )
                for run_idx in own
            }
            for window in windows:
                for run_idx, replica in replicas.items():
                    replica.feed(window, rngs[run_idx])
            for run_idx, replica in replicas.items():
                replica.end_epoch(
                    rngs[run_idx],
                    keep_weights=epoch
                    in self.courses[run_idx].scored(self.epochs[:-1]),
                )
        return {
            run_idx: partial
            for run_idx, replica in replicas.items()
            if (partial := replica.share()) is not None
        }

    def average(
        self, run_idx: int, start_state: np.ndarray, total: PartialSum | None
    ) -> np.ndarray:
        """Average the weights, moments and snapshots of some parameter rows, adding what workers omitted from ``total``."""
        snapshot_epochs = self.courses[run_idx].scored(self.epochs[:-1])
        if total is None:
            return np.concatenate(
                [start_state, *[start_state[:1]] * len(snapshot_epochs)]
            )
        means = np.zeros(
            (len(start_state) + len(snapshot_epochs), *start_state.shape[1:]),
            start_state.dtype,
        )
        row_presence = np.zeros((start_state.shape[1], total.values[-1].shape[1]))
        for target, values in zip([*means, row_presence], total.values):
            target[total.rows] = values
        total_presence = total.totals[:, _PRESENCE]
        incomplete_rows = np.flatnonzero(row_presence[:, 0] < total_presence[0, 0])
        missing_terms = (
            total_presence
            - row_presence.reshape(-1, *total_presence.shape)[incomplete_rows]
        ) / total_presence[0, 0]
        for epoch, matrices in zip(
            [self.epochs[-1], *snapshot_epochs],
            np.split(means, range(len(start_state), len(means))),
        ):
            missing_state = start_state[:, incomplete_rows]
            apply_skipped_steps(
                missing_state, missing_terms[:, self.epochs.index(epoch), 1:].T
            )
            matrices[:, incomplete_rows] += missing_state[: len(matrices)]
        return means

    def score(
        self,
        _worker: int,
        own: range,
        passes: DataPasses,
        averaged_weights: MatricesByRun,
    ) -> PartialsByRun:
        """Worker task: compute the averaged network's training and validation metrics for each evaluated epoch."""
        metrics_by_run = {
            run_idx: MetricAccumulator.zeros(
                len(self.courses[run_idx].scored(self.epochs)), 2
            )
            for run_idx in own
        }
        for window in next(passes):
            for run_idx in own:
                run, recipe, *_ = self.courses[run_idx]
                eval_mask = (window.folds == run.fold) | (
                    run.trains_on(window.folds) & run.rescore
                )
                numeric, onehot_indices, labels, folds = window.take(eval_mask)
                snapshots = [
                    Network(recipe.architecture(run.objective.outputs), matrix)
                    for matrix in averaged_weights[run_idx]
                ]
                phase_masks = folds != run.fold, folds == run.fold
                for metrics, outputs in zip(
                    metrics_by_run[run_idx],
                    iter_snapshot_outputs(snapshots, numeric, onehot_indices),
                ):
                    metrics += [
                        run.objective.tally(outputs[mask], labels[mask])
                        for mask in phase_masks
                    ]
        return {
            run_idx: PartialSum(metrics) for run_idx, metrics in metrics_by_run.items()
        }

    def tallies(
        self, run_idx: int, log: np.ndarray | None, eval_totals: PartialSum | None
    ) -> Iterator[tuple[int, dict]]:
        """Yield each evaluated epoch with the metrics of its non-empty phases, from the summed logs and evaluations."""
        context = self.courses[run_idx]
        empty_metrics = MetricAccumulator.zeros(2)
        for i, epoch in enumerate(context.scored(self.epochs)):
            train, valid = (
                empty_metrics if eval_totals is None else eval_totals.totals[i]
            )
            if log is not None and not context.run.rescore:
                train = log.reshape(len(self.epochs), -1)[
                    self.epochs.index(epoch), _TALLY
                ]
            metrics_by_phase = {
                "train": MetricAccumulator(*train),
                "valid": MetricAccumulator(*valid),
            }
            yield epoch, {
                phase: metrics
                for phase, metrics in metrics_by_phase.items()
                if metrics.rows
            }
