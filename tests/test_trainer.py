"""Test that distributed training is deterministic, resumable, free of holdout leakage and invariant to task layout."""

import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml.evaluation import RegressionEvaluator
from tabwright.learning import blocks, crews, fitting, partials, state
from tabwright.learning.cycles import RunSpec
from tabwright.learning.estimators import NeuralRegressor, RobustNeuralRegressor
from tabwright.learning.model import fit_or_load, load_model, save_model, predict_value
from tabwright.learning.objectives import Huber
from tabwright.learning.partials import to_pieces
from tabwright.learning.progress import Checkpoints
from tabwright.learning.recipes import (
    Adam,
    HiddenLayer,
    PlateauScheduler,
    Recipe,
    SchedulerState,
)
from tabwright.learning.trainer import Trainer
from tabwright.operators.bounded import TooLargeError
from tabwright.operators.encoding import Encoder
from tabwright.operators.features import Features
from tabwright.operators.scaling import Scale, Scaler
from tests.support import collect_rows

RECIPE = Recipe(
    (HiddenLayer(16, batch_norm=True, dropout=0.1),),
    4,
    16,
    Adam(0.01, decay=0.01),
    PlateauScheduler(),
    workers=3,
)
FEATURES = Features(
    Scaler((Scale("x", 0.0, 1.0),)),
    Encoder(tuple(("level", str(level)) for level in range(300))),
)
HOLDOUT_CONDITION = "row_id % 5 = 0"


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed dataset in which a third of the rows share one categorical level."""
    inputs_df = spark.range(3000).selectExpr(
        "id AS row_id", "sin(id) AS x", "if(id % 3 = 0, 0, id % 299) AS level"
    )
    return inputs_df.selectExpr(
        "*", "3 + 2 * x + int(level = 0) AS y", "int(x > -0.5) + int(x > 0.5) AS band"
    )


def fit(rows, recipe=RECIPE, **options):
    return fitting.fit_robust_regressor(
        rows, FEATURES, "y", HOLDOUT_CONDITION, recipe=recipe, **options
    )


@pytest.fixture(scope="module")
def fitted(rows):
    return fit(rows)


def have_equal_weights(left, right):
    return np.array_equal(left.model.network.matrix, right.model.network.matrix)


def test_seeded_losses_are_stable_across_releases(rows):
    # Use double precision: in single precision, Adam amplifies CPU-specific rounding enough to change the losses.
    store_options = {
        "workers": RECIPE.workers,
        "fold": f"if({HOLDOUT_CONDITION}, 0, 1)",
        "element_type": "DOUBLE",
    }
    store = blocks.BlockStore.deal(
        rows, FEATURES, "y", key="row_id", rows=3000, **store_options
    )
    with Trainer.started(
        store, FEATURES, RECIPE, [RunSpec(Huber(), fold=0)]
    ) as trainer:
        trainer.train()
    expected_losses = [
        1.5982241,
        0.5262479,
        0.2478496,
        0.0312086,
        0.1512773,
        0.0143054,
        0.1577868,
        0.0157466,
    ]
    assert [score.loss for score in trainer.progress[0].history] == pytest.approx(
        expected_losses, rel=1e-5
    )


def test_model_depends_only_on_seed_and_training_rows(rows, fitted):
    perturbed_df = rows.repartition(5).selectExpr(
        "* EXCEPT (y)", f"if({HOLDOUT_CONDITION}, 99, y) AS y"
    )
    assert have_equal_weights(fit(perturbed_df), fitted)
    assert not have_equal_weights(fit(rows, replace(RECIPE, seed=7)), fitted)


def test_task_retries_do_not_change_results(rows, fitted, monkeypatch, tmp_path):
    def emit_then_crash(run, source, *args):
        yield from to_pieces(run, source, *args)
        if TaskContext.get().attemptNumber() == 0 and source == 1:
            (tmp_path / str(TaskContext.get().stageId())).touch()
            os._exit(1)

    monkeypatch.setattr(crews, "to_pieces", emit_then_crash)
    retried = fit(rows)
    assert len(list(tmp_path.iterdir())) > RECIPE.epochs
    assert have_equal_weights(retried, fitted) and retried.history == fitted.history


@pytest.fixture(scope="module")
def wide(rows):
    """Return a dataset and a pipeline with 1,500 levels, most seen by only one or two workers and some by none."""
    features = Features(
        FEATURES.scaler, Encoder(tuple(("level", str(level)) for level in range(1500)))
    )
    return (
        rows.selectExpr(
            "* EXCEPT (level)", "row_id * 7 % 1409 AS level", "row_id % 5 AS fold"
        ),
        features,
    )


def test_model_is_independent_of_concurrent_runs_and_memory_limits(wide, monkeypatch):
    (df, features), recipe = wide, replace(
        RECIPE, plateau=None, epochs_per_average=2, workers=4
    )
    runs = [RunSpec(Huber(), fold) for fold in (0, 1, 2, 3, 4, None)]
    concurrent_fits = fitting.fit_runs(df, features, "y", recipe, runs)
    (single_fit,) = fitting.fit_runs(df, features, "y", recipe, runs[1:2])
    assert (
        have_equal_weights(single_fit, concurrent_fits[1])
        and single_fit.history == concurrent_fits[1].history
    )

    monkeypatch.setattr(crews, "TASK_BYTES", 1)
    monkeypatch.setattr(partials, "COLLECT_BYTES", 0)
    monkeypatch.setattr(state, "PIECE_BYTES", 30_000)
    for low_memory, baseline in zip(
        fitting.fit_runs(df, features, "y", recipe, runs[:2]), concurrent_fits
    ):
        assert (
            have_equal_weights(low_memory, baseline)
            and low_memory.history == baseline.history
        )


def test_single_worker_trains_on_data_exceeding_task_memory(rows, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_WINDOW_BYTES", 12_000)
    with pytest.raises(TooLargeError, match="can shuffle 375 such rows"):
        fit(rows)
    history = fit(rows, replace(RECIPE, workers=1, shuffle_rows=375)).history
    assert [score.row_count for score in history] == [2400, 600] * 4 and history[
        -1
    ].loss < 0.02


def test_single_worker_results_are_independent_of_averaging_interval(rows):
    recipe = replace(RECIPE, plateau=None, workers=1, epochs=3)
    short_cycle, long_cycle = (
        fitting.fit_regressor(
            rows,
            FEATURES,
            "y",
            HOLDOUT_CONDITION,
            recipe=replace(recipe, epochs_per_average=epochs),
        )
        for epochs in (1, 3)
    )
    assert short_cycle.history == long_cycle.history
    # The last level is unused, so its weights only decay. One closed-form update per cycle makes the rounding differ.
    left = short_cycle.model.network.matrix
    right = long_cycle.model.network.matrix
    unused_index = FEATURES.width - 1
    np.testing.assert_array_equal(
        np.delete(left, unused_index, 0), np.delete(right, unused_index, 0)
    )
    np.testing.assert_allclose(left[unused_index], right[unused_index], rtol=1e-6)


@pytest.mark.parametrize("workers", [1, 3])
def test_checkpoint_restores_weights_optimizer_and_scheduler_state(
    rows, tmp_path, workers
):
    recipe = replace(
        RECIPE,
        plateau=PlateauScheduler(patience=1, threshold=0.999),
        epochs=5,
        workers=workers,
    )
    baseline = fit(rows, recipe)
    checkpoints = Checkpoints(str(tmp_path), every=1)
    scheduler_state = SchedulerState(0.01)
    for score in baseline.history[1::2]:
        scheduler_state = recipe.plateau.after(scheduler_state, score.loss)
        assert score.learning_rate == scheduler_state.learning_rate
    assert scheduler_state.learning_rate == pytest.approx(0.0001)

    fit(rows, replace(recipe, epochs=3), checkpoints=checkpoints)
    (tmp_path / "version=2/_SUCCESS").unlink()
    resumed = fit(rows, recipe, checkpoints=checkpoints)
    assert (
        resumed.epochs_trained == 3
        and have_equal_weights(resumed, baseline)
        and resumed.history == baseline.history
    )
    with pytest.raises(ValueError, match="other rows or settings"):
        fit(rows.filter("row_id > 0"), recipe, checkpoints=checkpoints)


def test_learning_rate_is_reduced_on_schedule_mid_cycle(rows):
    recipe = replace(
        RECIPE,
        plateau=PlateauScheduler(patience=2, threshold=0.999),
        epochs=9,
        workers=1,
    )
    short_cycle, long_cycle = (
        fit(rows, replace(recipe, epochs_per_average=epochs)) for epochs in (1, 5)
    )
    assert short_cycle.history == long_cycle.history
    assert [score.learning_rate for score in long_cycle.history[::2]] == pytest.approx(
        np.repeat([1e-2, 1e-3, 1e-4], 3)
    )
    with pytest.raises(ValueError, match="must train alone"):
        fitting.fit_runs(
            rows,
            FEATURES,
            "y",
            replace(recipe, epochs_per_average=5),
            [RunSpec(Huber())] * 2,
        )


def test_null_label_is_rejected(rows):
    with pytest.raises(
        Exception, match="finite features and labels, but row 1 has not"
    ):
        fit(rows.selectExpr("* EXCEPT (y)", "if(row_id = 1, NULL, y) AS y"))


def test_saved_model_round_trips_and_partial_save_is_ignored(
    spark, rows, fitted, tmp_path
):
    with pytest.raises(FileNotFoundError):
        load_model(spark, tmp_path)
    save_model(spark, fitted.model, tmp_path)
    loaded, was_trained = fit_or_load(
        spark, tmp_path, lambda: pytest.fail("the model is complete")
    )
    assert not was_trained and loaded.features == FEATURES
    assert collect_rows(predict_value(loaded, rows)) == collect_rows(
        predict_value(fitted.model, rows)
    )
    (tmp_path / "version=0/encoder/_SUCCESS").unlink()
    assert fit_or_load(spark, tmp_path, lambda: fitted.model)[1]


def test_oversized_parameters_are_not_broadcast(rows, fitted, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_PARAMETER_BYTES", 100)
    with pytest.raises(TooLargeError):
        predict_value(fitted.model, rows)


def test_rows_per_worker_matches_explicit_worker_count(rows):
    params = {"numericCols": ["x"], "labelCol": "y", "maxIter": 1}
    auto_sized_stage = NeuralRegressor(**params, workers=1, rowsPerWorker=1000)
    assert have_equal_weights(
        NeuralRegressor(**params, workers=3).fit(rows), auto_sized_stage.fit(rows)
    )


@pytest.mark.parametrize("estimator", [NeuralRegressor, RobustNeuralRegressor])
def test_regressors_outperform_constant_baseline(rows, estimator):
    stage = estimator(
        numericCols=["x"], categoricalCols=["band"], labelCol="y", maxIter=6
    )
    model = stage.fit(rows.filter(f"NOT {HOLDOUT_CONDITION}"))
    assert (
        RegressionEvaluator(labelCol="y", metricName="r2").evaluate(
            model.transform(rows.filter(HOLDOUT_CONDITION))
        )
        > 0.5
    )
