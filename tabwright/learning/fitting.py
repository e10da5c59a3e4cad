"""Fit and cross-validate networks on DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabwright.learning.blocks import BlockStore
from tabwright.learning.cycles import RunSpec
from tabwright.learning.model import Model
from tabwright.learning.objectives import CrossEntropy, Huber, SquaredError
from tabwright.learning.progress import Checkpoints, EpochScore
from tabwright.learning.recipes import (
    CLASSIFIER_RECIPE,
    REGRESSOR_RECIPE,
    ROBUST_REGRESSOR_RECIPE,
    Recipe,
)
from tabwright.learning.trainer import Trainer
from tabwright.operators.bounded import create_small_df
from tabwright.operators.features import Features
from tabwright.operators.splits import (
    balanced_class_weights,
    count_by_class,
    validate_num_folds,
)


@dataclass(frozen=True)
class ScoreHistory:
    """The per-epoch scores of a run so far.

    ``epochs_trained`` excludes epochs restored from a checkpoint. ``recipe`` has the resolved number of workers.
    """

    run: RunSpec
    history: tuple[EpochScore, ...]
    epochs_trained: int
    recipe: Recipe


@dataclass(frozen=True)
class FitResult(ScoreHistory):
    """The result of a completed run: its score history and the model with its final weights."""

    model: Model


ProgressCallback = Callable[[list[ScoreHistory]], None]


def fit_runs(
    df: DataFrame,
    features: Features,
    label: str,
    recipe: Recipe,
    runs: Sequence[RunSpec],
    *,
    key: str = "row_id",
    fold: str = "fold",
    rows: int | None = None,
    checkpoints: Checkpoints | None = None,
    watchers: Sequence[ProgressCallback] = (),
    pause: bool = False,
) -> list[FitResult]:
    """Train a new network for each run, sharing the same Spark jobs across runs.

    ``key`` must be unique. ``fold`` is a SQL expression for a row's fold, evaluated only if a run holds out a fold.
    Pass the row count as ``rows`` to avoid counting ``df``. After each averaging round, the ``watchers`` callbacks
    receive the scores so far. With ``pause``, training blocks until they return.
    """
    rows = df.count() if rows is None else rows
    features = (
        checkpoints.pin_features(df.sparkSession, features) if checkpoints else features
    )
    recipe = recipe.for_rows(rows)
    fold = fold if any(run.fold is not None for run in runs) else "NULL"
    partition_options = {
        "workers": recipe.workers,
        "window_rows": recipe.shuffle_rows,
        "seed": recipe.seed,
    }
    blocks = BlockStore.deal(
        df, features, label, key=key, rows=rows, fold=fold, **partition_options
    )
    with Trainer.started(blocks, features, recipe, runs, checkpoints) as trainer:
        restored_epoch = trainer.epoch

        def get_histories() -> list[ScoreHistory]:
            run_progress = zip(runs, trainer.progress)
            return [
                ScoreHistory(
                    run,
                    tuple(progress.history),
                    progress.epoch - restored_epoch,
                    recipe,
                )
                for run, progress in run_progress
            ]

        def report_progress() -> None:
            for callback in watchers:
                callback(get_histories())

        trainer.train(report_progress, pause)
        return [
            FitResult(**vars(history), model=Model(features, network))
            for history, network in zip(get_histories(), trainer.networks())
        ]


def build_history_table(
    spark: SparkSession, fits: Sequence[ScoreHistory], after_epoch: int = 0
) -> DataFrame:
    """Return scores and training settings per ``fold``, ``epoch`` and ``phase``. A fit on all rows has a null fold."""
    schema = {
        "fold": "INT",
        "epoch": "INT",
        "phase": "STRING",
        "row_count": "BIGINT",
        "loss": "DOUBLE",
    }
    schema |= {
        fits[0].run.objective.score_name: "DOUBLE",
        "mean_error": "DOUBLE",
        "learning_rate": "DOUBLE",
    }
    schema |= {"workers": "INT", "epochs_per_average": "INT"}
    rows = (
        (fit.run.fold, *score, fit.recipe.workers, fit.recipe.epochs_per_average)
        for fit in fits
        for score in fit.history
        if score.epoch > after_epoch
    )
    return create_small_df(spark, rows, schema).coalesce(1)


def build_class_objective(
    class_counts: Mapping[Hashable, int], weighted: bool = True, classes: int = 2
) -> CrossEntropy:
    """Build a cross-entropy objective, with balanced class weights from ``class_counts`` if ``weighted``."""
    if invalid_labels := set(class_counts) - set(range(classes)):
        raise ValueError(
            f"labels must be 0 to {classes - 1}, but there is also {invalid_labels.pop()}"
        )
    weights = balanced_class_weights(class_counts, classes) if weighted else {}
    return CrossEntropy(tuple(weights.get(label, 1.0) for label in range(classes)))


def fit_classifier(
    df: DataFrame,
    features: Features,
    label: str,
    weighted: bool = True,
    *,
    classes: int = 2,
    recipe: Recipe = CLASSIFIER_RECIPE,
    **options,
) -> FitResult:
    """Train a softmax classifier on all rows. ``options`` are passed to :func:`fit_runs`."""
    class_counts = count_by_class(df, label)
    run = RunSpec(build_class_objective(class_counts, weighted, classes))
    return fit_runs(
        df, features, label, recipe, [run], rows=sum(class_counts.values()), **options
    )[0]


def fit_regressor(
    df: DataFrame,
    features: Features,
    label: str,
    validation: str | None = None,
    *,
    recipe: Recipe = REGRESSOR_RECIPE,
    **options,
) -> FitResult:
    """Train a squared-error regressor. Rows matching the SQL predicate ``validation`` are held out for evaluation."""
    run = RunSpec(SquaredError(), fold=0 if validation else None, rescore=True)
    return fit_runs(
        df, features, label, recipe, [run], fold=f"if({validation}, 0, 1)", **options
    )[0]


def fit_robust_regressor(
    df: DataFrame,
    features: Features,
    label: str,
    validation: str,
    *,
    recipe: Recipe = ROBUST_REGRESSOR_RECIPE,
    **options,
) -> FitResult:
    """Train on Huber loss. Rows matching the SQL predicate ``validation`` are held out for learning rate scheduling."""
    return fit_runs(
        df,
        features,
        label,
        recipe,
        [RunSpec(Huber(), fold=0)],
        fold=f"if({validation}, 0, 1)",
        **options,
    )[0]


def cross_validate_classifier(
    df: DataFrame,
    features: Features,
    label: str,
    k: int = 5,
    *,
    weighted: bool = True,
    classes: int = 2,
    refit: bool = False,
    recipe: Recipe = CLASSIFIER_RECIPE,
    **options,
) -> list[FitResult]:
    """Train one classifier per value of the ``fold`` column and, with ``refit``, a final one on all rows.

    All runs use class weights computed from the full dataset.
    """
    validate_num_folds(k)
    class_counts = count_by_class(df, label)
    runs = [
        RunSpec(build_class_objective(class_counts, weighted, classes), fold)
        for fold in [*range(k), *[None] * refit]
    ]
    return fit_runs(
        df, features, label, recipe, runs, rows=sum(class_counts.values()), **options
    )


def cross_validate_regressor(
    df: DataFrame,
    features: Features,
    label: str,
    k: int = 5,
    *,
    curves: Sequence[int] = (),
    refit: bool = False,
    recipe: Recipe = REGRESSOR_RECIPE,
    **options,
) -> list[FitResult]:
    """Train one regressor per value of the ``fold`` column and, with ``refit``, a final one on all rows.

    The folds in ``curves`` and the refit are evaluated after every epoch, the others only after the last.
    """
    validate_num_folds(k)
    folds = [*range(k), *[None] * refit]
    runs = [
        RunSpec(
            SquaredError(), fold, curve=fold is None or fold in curves, rescore=True
        )
        for fold in folds
    ]
    return fit_runs(df, features, label, recipe, runs, **options)
