"""Data-parallel training with local steps and periodic averaging (McDonald et al., 2010; Stich, 2019).

Running one Spark job per mini-batch would be dominated by scheduling overhead. Instead, each round sends every task
the parameter rows its blocks use, runs many local steps per worker, and writes the average, including Adam moments and
normalisation statistics, as the next state table. Only scores are collected to the driver, which uses them to schedule
the learning rate. With one worker this is ordinary mini-batch training. Cross-validation networks train in the same
jobs, so they share every scan of the data.

Scoring a round overlaps with training the next one, unless the scores could change the next round's learning rate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tabwright.learning.blocks import BlockStore, validate_parameter_size
from tabwright.learning.crews import WorkerGroups, Staffing
from tabwright.learning.cycles import (
    TrainingRowStats,
    RunContext,
    TrainingRound,
    RunSpec,
    take_census,
)
from tabwright.learning.local_steps import should_use_sparse_learner
from tabwright.learning.network import Network
from tabwright.learning.partials import collect_sums
from tabwright.learning.progress import Checkpoints, EpochScore, TrainingProgress
from tabwright.learning.recipes import Recipe, SchedulerState
from tabwright.learning.state import (
    ParameterLayout,
    StateTable,
    build_initial_state_rows,
)
from tabwright.operators.features import Features
from tabwright.session import BackgroundRunner


def _layout(
    blocks: BlockStore, num_inputs: int, recipe: Recipe, runs: Sequence[RunSpec]
) -> ParameterLayout:
    if len({run.objective.outputs for run in runs}) > 1:
        raise ValueError(
            "networks that train together must have the same number of outputs"
        )
    if recipe.plateau and recipe.epochs_per_average > 1 and len(runs) > 1:
        raise ValueError(
            "a rate cut ends a cycle early, so such a network must train alone or average every epoch"
        )
    architecture = recipe.architecture(runs[0].objective.outputs)
    epochs_per_round = min(recipe.epochs_per_average, recipe.epochs)
    num_snapshots = (
        epochs_per_round - 1 if any(run.scores(1, recipe) for run in runs) else 0
    )
    layout = ParameterLayout(
        num_inputs + architecture.tail_rows,
        architecture.widths[0],
        blocks.dtype,
        3 + num_snapshots,
    )
    validate_parameter_size(
        layout.run_bytes // layout.matrices * max(layout.matrices, len(runs))
    )
    return layout


class Trainer:
    """Trains one or more runs of a recipe on the same blocks. Create instances with :meth:`started`.

    ``epoch`` is the number of completed epochs, ``state`` holds the resulting parameters, and ``progress`` the scores.
    """

    def __init__(
        self,
        worker_groups: WorkerGroups,
        features: Features,
        recipe: Recipe,
        runs: Sequence[RunSpec],
        checkpoints: Checkpoints | None,
    ):
        self._crews = worker_groups
        self._recipe = recipe
        self._runs = runs
        self._checkpoints = checkpoints
        self._spark = worker_groups.table.sparkSession
        num_inputs = features.width
        restored = None
        row_sums = collect_sums(
            worker_groups.run(partial(take_census, runs, recipe)),
            worker_groups.staffing.crews,
        )
        self._censuses = [
            TrainingRowStats(*row_sums[i].totals) if row_sums else TrainingRowStats()
            for i in range(len(runs))
        ]
        if checkpoints:
            self._identity = repr(
                (
                    worker_groups.blocks.fingerprint(),
                    num_inputs,
                    replace(recipe, epochs=1),
                    list(runs),
                )
            )
            restored = checkpoints.restore(self._spark, self._identity)
        self.progress, state_df = restored or self._start(num_inputs)
        self.epoch = self.progress[0].epoch
        if self.epoch > recipe.epochs:
            raise ValueError(
                f"the newest checkpoint is of epoch {self.epoch}, past the {recipe.epochs} asked for"
            )
        use_sparse = all(
            should_use_sparse_learner(run.optimizer or recipe.optimizer, num_inputs)
            for run in runs
        )
        on_demand_rows = (
            range(features.numbers, num_inputs)
            if use_sparse and worker_groups.blocks.windows == 1
            else range(0)
        )
        self.state = StateTable(
            worker_groups.layout, worker_groups.with_readers(state_df, on_demand_rows)
        )

    @classmethod
    @contextmanager
    def started(
        cls,
        blocks: BlockStore,
        features: Features,
        recipe: Recipe,
        runs: Sequence[RunSpec],
        checkpoints: Checkpoints | None = None,
    ) -> Iterator[Trainer]:
        """Yield a trainer restored from the latest checkpoint or newly initialized. Its tables are dropped on exit."""
        layout = _layout(blocks, features.width, recipe, runs)
        num_cores = blocks.table.sparkSession.sparkContext.defaultParallelism
        worker_plan = Staffing.plan(
            blocks, len(runs), layout.run_bytes, recipe.epochs_per_average, num_cores
        )
        full_data_runs = [i for i, run in enumerate(runs) if run.fold is None]
        with closing(
            WorkerGroups(blocks, worker_plan, layout, full_data_runs)
        ) as worker_groups:
            trainer = cls(worker_groups, features, recipe, runs, checkpoints)
            try:
                yield trainer
            finally:
                trainer.state.discard()

    def _start(self, num_inputs: int) -> tuple[list[TrainingProgress], DataFrame]:
        recipe = self._recipe
        runs = self._runs
        row_stats = self._censuses
        initializers = [
            partial(run.initial_weights, recipe, num_inputs, stats.mean_label)
            for run, stats in zip(runs, row_stats)
        ]
        progress = [
            TrainingProgress(SchedulerState((run.optimizer or recipe.optimizer).rate))
            for run in runs
        ]
        return progress, build_initial_state_rows(
            self._spark, self._crews.layout, initializers
        )

    def train(
        self, on_round_end: Callable[[], None] = lambda: None, pause: bool = False
    ) -> None:
        """Run the remaining epochs, calling ``on_round_end`` after each round once its scores are in ``progress``.

        Training continues concurrently with the callback unless ``pause`` is set.
        """
        recipe = self._recipe
        last_stable_epoch = self._steady_until()
        with closing(BackgroundRunner(self._spark)) as scoring_runner:
            while self.epoch < recipe.epochs:
                last_epoch = min(
                    (self.epoch // recipe.epochs_per_average + 1)
                    * recipe.epochs_per_average,
                    recipe.epochs,
                )
                if pause or last_epoch > last_stable_epoch:
                    scoring_runner.wait()
                    last_stable_epoch = self._steady_until()
                previous_state, training_round = self.state, self._learn_until(
                    min(last_epoch, last_stable_epoch)
                )
                try:
                    scoring_runner.wait()
                finally:
                    previous_state.discard()
                last_stable_epoch = self._steady_until()
                scoring_runner.start(
                    partial(self._conclude, training_round, self.state, on_round_end)
                )
            scoring_runner.wait()

    def networks(self) -> list[Network]:
        """Collect the current weights and return one network per run."""
        architecture = self._recipe.architecture(self._runs[0].objective.outputs)
        return [
            Network(architecture, matrix)
            for matrix in self.state.fetch_weights(len(self._runs))
        ]

    def _steady_until(self) -> float:
        """Return the last epoch guaranteed to use the current learning rates, given the scores so far."""
        plateau = self._recipe.plateau
        return (
            min(
                run.epoch + plateau.steady_epochs(run.schedule) for run in self.progress
            )
            if plateau
            else math.inf
        )

    def _learn_until(self, last_epoch: int) -> TrainingRound:
        """Run one training round, up to and including ``last_epoch``."""
        worker_groups, contexts = self._crews, []
        for run, progress, stats in zip(self._runs, self.progress, self._censuses):
            optimizer = replace(
                run.optimizer or self._recipe.optimizer,
                rate=progress.schedule.learning_rate,
            )
            steps = stats.steps_after(self.epoch, self._recipe.epochs_per_average)
            contexts.append(
                RunContext(
                    run, replace(self._recipe, optimizer=optimizer), steps, stats.rows
                )
            )
        training_round = TrainingRound(
            contexts,
            range(self.epoch + 1, last_epoch + 1),
            streaming=worker_groups.blocks.windows > 1,
        )
        chunks_df = worker_groups.run(
            training_round.learn,
            self.state.for_learning(),
            len(training_round.epochs),
            worker_groups.layout.firsts,
        )
        self.state, self.epoch = (
            self.state.after(
                chunks_df,
                worker_groups.staffing.crews,
                len(contexts),
                training_round.average,
            ),
            last_epoch,
        )
        return training_round

    def _conclude(
        self,
        training_round: TrainingRound,
        state: StateTable,
        on_round_end: Callable[[], None],
    ) -> None:
        """Score a completed round, step the learning rate schedules, checkpoint if due, and call ``on_round_end``."""
        worker_groups = self._crews
        train_totals = state.totals()
        eval_sums = {}
        if any(
            c.scored(training_round.epochs)
            and (c.run.rescore or c.run.fold is not None)
            for c in training_round.courses
        ):
            eval_sums = collect_sums(
                worker_groups.run(training_round.score, state.for_scoring()),
                worker_groups.staffing.crews,
            )
        for i, (run, progress) in enumerate(zip(self._runs, self.progress)):
            for epoch, metrics in training_round.tallies(
                i, train_totals.get(i), eval_sums.get(i)
            ):
                if self._recipe.plateau and "valid" in metrics:
                    progress.schedule = self._recipe.plateau.after(
                        progress.schedule, metrics["valid"].mean_loss
                    )
                learning_rate = progress.schedule.learning_rate
                progress.history += [
                    EpochScore.of(epoch, *phase, run.objective, learning_rate)
                    for phase in metrics.items()
                ]
            progress.epoch = training_round.epochs[-1]
        if self._checkpoints and self._checkpoints.is_due(
            training_round.epochs, self._recipe.epochs
        ):
            self._checkpoints.save(self._identity, self.progress, state.kept())
        on_round_end()
