"""Test the numerical routines in training tasks against finite differences and reference formulas."""

import tracemalloc
from dataclasses import replace
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pytest

from tabwright.learning.blocks import Examples
from tabwright.learning.cycles import RunContext, TrainingRound, RunSpec
from tabwright.learning.local_steps import Learner, SparseLearner, create_learner
from tabwright.learning.network import (
    Network,
    backward,
    generate_dropout_masks,
    to_dense,
    forward,
)
from tabwright.learning.objectives import CrossEntropy, Huber, SquaredError
from tabwright.learning.recipes import (
    CLASSIFIER_RECIPE,
    REGRESSOR_RECIPE,
    ROBUST_REGRESSOR_RECIPE,
    Adam,
    HiddenLayer,
    PlateauScheduler,
    Recipe,
    SchedulerState,
)
from tabwright.learning.snapshots import iter_snapshot_outputs

SMALL_RECIPE = Recipe(
    (HiddenLayer(7, batch_norm=True, dropout=0.3), HiddenLayer(5)),
    1,
    8,
    Adam(0.01, decay=0.5, clip_norm=1.0),
)
SMALL_DROPOUT = [(layer.units, layer.dropout) for layer in SMALL_RECIPE.hidden]


def make_initial_state(recipe, inputs, outputs=1):
    matrix = Network.initial(
        recipe.architecture(outputs), inputs, np.random.default_rng(0)
    ).matrix.astype(np.float64)
    return np.stack([matrix, 0 * matrix, 0 * matrix])


def random_examples(count, inputs):
    rng = np.random.default_rng(1)
    onehot_indices = np.stack(
        [rng.choice([-1, 3, 4], count), rng.integers(5, inputs, count)], axis=1
    )
    return Examples(
        rng.normal(size=(count, 3)),
        onehot_indices,
        rng.integers(0, 2, count) * 1.0,
        np.zeros(count, int),
    )


def train_one_epoch(learner, windows, seed=0):
    rng = np.random.default_rng(seed)
    for window in windows:
        learner.feed(window, rng)
    return learner.end_epoch(rng)


@pytest.mark.parametrize("training", [True, False])
@pytest.mark.parametrize(
    "objective", [CrossEntropy((0.5, 3.0)), SquaredError(), Huber(0.5)], ids=repr
)
def test_gradients_match_finite_differences(objective, training):
    architecture = SMALL_RECIPE.architecture(objective.outputs)
    examples = random_examples(12, 9)
    matrix = make_initial_state(SMALL_RECIPE, 9, objective.outputs)[0]
    matrix += np.random.default_rng(2).uniform(0, 0.1, matrix.shape)
    x = to_dense(examples.numbers, examples.places, 9)
    sample_weights = objective.weights(examples.labels)
    (dropout_masks,) = generate_dropout_masks(
        1, 12, SMALL_DROPOUT, x.dtype, np.random.default_rng(3)
    )

    def run_forward():
        return forward(
            architecture.layers(matrix), x, dropout_masks if training else None
        )

    outputs, trace = run_forward()
    gradient = np.zeros_like(matrix)
    output_gradient = (
        objective.slopes(outputs, examples.labels) * sample_weights[:, None]
    )
    backward(
        architecture.layers(matrix),
        trace,
        output_gradient,
        architecture.layers(gradient),
        training,
    )
    parameters = architecture.learned(matrix)
    numerical_gradient = []
    for i, value in enumerate(parameters.copy()):
        losses = []
        for perturbed in (value + 1e-6, value - 1e-6):
            parameters[i] = perturbed
            losses.append(
                sample_weights @ objective.losses(run_forward()[0], examples.labels)
            )
        parameters[i] = value
        numerical_gradient.append((losses[0] - losses[1]) / 2e-6)
    np.testing.assert_allclose(
        architecture.learned(gradient), numerical_gradient, atol=1e-6
    )


@pytest.mark.parametrize(
    "adam",
    [Adam(0.1), Adam(0.1, l2=0.3), Adam(0.1, decay=0.3, clip_norm=1.0)],
    ids=repr,
)
def test_adam_matches_reference_formula(adam):
    rng = np.random.default_rng(0)
    expected = rng.normal(size=50_000)
    first_moment = 0
    second_moment = 0
    state = np.stack([expected, 0 * expected, 0 * expected])
    for step, scale in enumerate([1, 1e-9, 1e-3, 5], 1):
        gradient = scale * rng.normal(size=len(expected))
        adam.update(*state, gradient.copy(), step)
        clip_factor = (
            min(1, 1 / (np.linalg.norm(gradient) + 1e-6)) if adam.clip_norm else 1
        )
        gradient = gradient * clip_factor + adam.l2 * expected
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        update = (
            0.1
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        expected = expected * (1 - 0.1 * adam.decay) - update
        np.testing.assert_allclose(state[0], expected, atol=1e-10)


def test_sparse_updates_match_dense_updates():
    examples = random_examples(400, 300)
    state = make_initial_state(SMALL_RECIPE, 300)
    dense = Learner(SMALL_RECIPE, Huber(), state, 0)
    sparse = create_learner(SMALL_RECIPE, Huber(), examples, state, 0)
    assert isinstance(sparse, SparseLearner) and len(sparse.rows) < len(dense.rows)
    for epoch in range(2):
        assert train_one_epoch(sparse, [examples], epoch) == pytest.approx(
            train_one_epoch(dense, [examples], epoch)
        )
    np.testing.assert_allclose(sparse.state, dense.state[:, sparse.rows], atol=1e-7)
    assert np.abs(dense.state[0] - state[0]).max() > 0.1


def test_sparse_updates_match_dense_when_input_reappears_after_long_gap():
    recipe = Recipe((HiddenLayer(3),), 1, 2, Adam(0.001, decay=0.5))
    rare = random_examples(20, 300)
    common = random_examples(4400, 9)
    state = make_initial_state(recipe, 300)
    dense = Learner(recipe, Huber(), state, 0)
    sparse = create_learner(recipe, Huber(), rare, state, 0, streaming=True)
    assert train_one_epoch(sparse, [rare, common, rare]) == pytest.approx(
        train_one_epoch(dense, [rare, common, rare])
    )
    np.testing.assert_allclose(sparse.state, dense.state, atol=1e-7)


@pytest.mark.parametrize("hidden", [(), SMALL_RECIPE.hidden], ids=["linear", "deep"])
def test_high_cardinality_batch_matches_dense_update_without_full_onehot_expansion(
    monkeypatch, hidden
):
    recipe = replace(SMALL_RECIPE, hidden=hidden, batch_size=128)
    examples = random_examples(640, 1000)
    state = make_initial_state(recipe, 1000)
    put_along_axis_spy = Mock(wraps=np.put_along_axis)
    dense = Learner(recipe, Huber(), state, 0)
    sparse = create_learner(recipe, Huber(), examples, state, 0)
    expected = train_one_epoch(dense, [examples])
    monkeypatch.setattr(np, "put_along_axis", put_along_axis_spy)
    assert train_one_epoch(sparse, [examples]) == pytest.approx(expected)
    np.testing.assert_allclose(sparse.state, dense.state[:, sparse.rows], atol=1e-6)
    assert max(call.args[0].shape[1] for call in put_along_axis_spy.call_args_list) < 30


def test_sparse_update_memory_does_not_scale_with_unused_inputs():
    def measure_peak_bytes(inputs):
        examples = random_examples(80, 300)
        learner = create_learner(
            SMALL_RECIPE,
            Huber(),
            examples,
            make_initial_state(SMALL_RECIPE, inputs),
            0,
            streaming=True,
        )
        learner.feed(examples, np.random.default_rng(0))
        tracemalloc.start()
        try:
            learner.feed(examples, np.random.default_rng(1))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(100_000) < 2 * measure_peak_bytes(300)


def make_state_with_dead_units(recipe, outputs=1):
    """Build a 12-input state with the last two inputs and every other hidden unit zeroed, except for second moments."""
    state = make_initial_state(recipe, 12, outputs)
    layers = recipe.architecture(outputs).layers(state[0])
    layers[0].weights[10:] = 0
    for layer, next_layer in pairwise(layers):
        layer.weights[:, ::2] = layer.bias[::2] = next_layer.weights[::2] = 0
    state[2] = np.random.default_rng(0).choice([0, 1.1e-30, 0.5], state[2].shape)
    return state


@pytest.mark.parametrize("objective", [Huber(), CrossEntropy((0.5, 3.0))], ids=repr)
@pytest.mark.parametrize(
    "hidden",
    [
        REGRESSOR_RECIPE.hidden,
        (HiddenLayer(64),),
        (HiddenLayer(48, dropout=0.5), HiddenLayer(16), HiddenLayer(80)),
    ],
)
def test_pruning_dead_units_preserves_state_and_scores(hidden, objective):
    recipe = replace(REGRESSOR_RECIPE, hidden=hidden, optimizer=Adam(0.001, l2=0.001))
    state = make_state_with_dead_units(recipe, objective.outputs)
    weights, momentum = map(recipe.architecture(objective.outputs).layers, state[:2])
    # A nonzero bias, weight or momentum prevents pruning a unit or input. Inputs set by the last window are also kept.
    weights[0].bias[-2] = weights[1].weights[-4, -1] = momentum[0].weights[0, -6] = (
        momentum[0].weights[11, 1]
    ) = 0.3
    windows = [
        random_examples(2100, 9),
        random_examples(50, 9),
        random_examples(1700, 11),
    ]
    unpruned = Learner(recipe, objective, state, 0)
    pruned = create_learner(recipe, objective, windows[0], state, 0)
    assert train_one_epoch(pruned, windows) == pytest.approx(
        train_one_epoch(unpruned, windows), rel=1e-9
    )
    np.testing.assert_allclose(pruned.state, unpruned.state, rtol=1e-7, atol=1e-10)
    assert (
        np.array_equal(pruned.state[2] == 0, unpruned.state[2] == 0)
        and unpruned.state[0, 10].any()
    )


def test_dropout_masks_for_unit_subset_match_sliced_full_masks():
    hidden = [(9, 0.5), (4, 0.0), (6, 0.3)]
    unit_indices = [np.array([0, 3, 8]), np.array([1]), np.arange(6)]
    rngs = np.random.default_rng(0), np.random.default_rng(0)
    full_masks = generate_dropout_masks(3, 5, hidden, np.float32, rngs[0])
    for full, subset in zip(
        full_masks,
        generate_dropout_masks(3, 5, hidden, np.float32, rngs[1], unit_indices),
        strict=True,
    ):
        assert (
            np.array_equal(subset[0], full[0][:, unit_indices[0]])
            and subset[1] is None
            and np.array_equal(subset[2], full[2])
        )
    assert rngs[0].random() == rngs[1].random()


def test_optimizer_skips_parameters_of_dead_units_and_inputs(monkeypatch):
    update_sizes = set()
    examples = random_examples(2100, 9)
    monkeypatch.setattr(
        Adam, "update", lambda _, weights, *args: update_sizes.add(len(weights))
    )
    learner = create_learner(
        REGRESSOR_RECIPE,
        Huber(),
        examples,
        make_state_with_dead_units(REGRESSOR_RECIPE),
        0,
    )
    learner.feed(examples, np.random.default_rng(0))
    assert update_sizes == {(10 + 1) * 128 + (128 + 1) * 64 + 64 + 1}


@pytest.mark.parametrize("count", [0, 1, 1100])
@pytest.mark.parametrize(
    "hidden",
    [
        (),
        SMALL_RECIPE.hidden,
        REGRESSOR_RECIPE.hidden,
        (HiddenLayer(64, batch_norm=True), HiddenLayer(16)),
    ],
)
def test_batched_snapshot_scoring_matches_individual_scoring(hidden, count):
    recipe, (numeric_features, onehot_indices, *_) = replace(
        REGRESSOR_RECIPE, hidden=hidden
    ), random_examples(count, 12)
    matrices = [
        make_initial_state(recipe, 12, 2)[0],
        *(make_state_with_dead_units(recipe, 2)[0] * i / 8 for i in range(18)),
    ]
    snapshots = [Network(recipe.architecture(2), matrix) for matrix in matrices]
    expected = [
        snapshot.outputs(numeric_features, onehot_indices) for snapshot in snapshots
    ]
    np.testing.assert_allclose(
        list(iter_snapshot_outputs(snapshots, numeric_features, onehot_indices)),
        expected,
        rtol=1e-12,
        atol=1e-12,
    )


def test_multi_epoch_scoring_densifies_rows_once_and_skips_dead_units(monkeypatch):
    examples = random_examples(500, 12)
    mean_weights = {0: np.stack([make_state_with_dead_units(REGRESSOR_RECIPE)[0]] * 10)}
    training_round = TrainingRound(
        [RunContext(RunSpec(Huber(), rescore=True), REGRESSOR_RECIPE, 0, 500)],
        range(1, 11),
        streaming=False,
    )
    for name in ("put_along_axis", "maximum"):
        monkeypatch.setattr(np, name, Mock(wraps=getattr(np, name)))
    totals = training_round.score(0, range(1), iter([[examples]]), mean_weights)[
        0
    ].totals
    assert totals[:, 0, 0].tolist() == [500] * 10 and np.put_along_axis.call_count == 1
    assert [relu_call.args[0].shape[1] for relu_call in np.maximum.call_args_list] == [
        128,
        64,
    ] * 10


def test_network_with_only_dead_units_still_learns_output_bias():
    examples = random_examples(2100, 9)
    state = 0 * make_initial_state(REGRESSOR_RECIPE, 9)
    learner = create_learner(REGRESSOR_RECIPE, Huber(), examples, state, 0)
    train_one_epoch(learner, [examples])
    bias = learner.architecture.layers(learner.state[0])[-1].bias[0]
    assert np.count_nonzero(learner.state[0]) == 1 and bias == pytest.approx(
        examples.labels.mean(), abs=0.1
    )


def test_single_trailing_row_merges_into_previous_batch_only_with_batch_norm():
    for recipe, expected_steps in (
        (SMALL_RECIPE, 2),
        (replace(SMALL_RECIPE, hidden=(HiddenLayer(7),)), 3),
    ):
        learner = Learner(recipe, Huber(), make_initial_state(recipe, 9), 0)
        assert (
            train_one_epoch(learner, [random_examples(17, 9)]).rows,
            learner.steps,
        ) == (17, expected_steps)


@pytest.mark.parametrize(
    "sizes", [(1,), (3, 3, 3), (16, 1), (5, 40, 1, 1, 13), (8, 8, 8)]
)
def test_batches_span_window_boundaries(sizes):
    learner = Learner(SMALL_RECIPE, Huber(), make_initial_state(SMALL_RECIPE, 9), 0)
    assert train_one_epoch(
        learner, [random_examples(size, 9) for size in sizes]
    ).rows == sum(sizes)
    assert learner.steps == max((sum(sizes) + 6) // 8, 1)


@pytest.mark.parametrize("inputs", [9, 300], ids=["dense", "sparse"])
@pytest.mark.parametrize(("batch_size", "count"), [(1, 6), (3, 100), (5, 101), (7, 4)])
@pytest.mark.parametrize(
    "hidden",
    [(), (*SMALL_RECIPE.hidden, HiddenLayer(3, dropout=0.5))],
    ids=["linear", "deep"],
)
def test_preparing_batches_in_bulk_gives_identical_results(
    monkeypatch, hidden, batch_size, count, inputs
):
    recipe = replace(SMALL_RECIPE, hidden=hidden, batch_size=batch_size)
    examples = random_examples(count, inputs)
    results = []
    for chunk_size in (1, 16, 1000):
        monkeypatch.setattr("tabwright.learning.local_steps._ROWS_AT_ONCE", chunk_size)
        learner = create_learner(
            recipe, Huber(), examples, make_initial_state(recipe, inputs), 0
        )
        results.append((train_one_epoch(learner, [examples]), learner.state.tolist()))
    assert results[0] == results[1] == results[2] and learner.steps == len(
        recipe.batch_starts(count)
    )


def test_training_updates_batch_norm_statistics_and_applies_dropout():
    layers = SMALL_RECIPE.architecture(1).layers(make_initial_state(SMALL_RECIPE, 3)[0])
    x = np.random.default_rng(0).normal(size=(5000, 3))
    activations = np.maximum(x @ layers[0].weights + layers[0].bias, 0)
    (dropout_masks,) = generate_dropout_masks(
        1, len(x), SMALL_DROPOUT, x.dtype, np.random.default_rng(0)
    )
    dropout_factors = forward(layers, x, dropout_masks)[1][0][-1]
    np.testing.assert_allclose(layers[0].norm_mean, 0.1 * activations.mean(0))
    np.testing.assert_allclose(
        layers[0].norm_var, 0.9 + 0.1 * activations.var(0, ddof=1)
    )
    assert ((dropout_factors == 0).mean(), dropout_factors.mean()) == pytest.approx(
        (0.3, 1), abs=0.02
    )


def test_extreme_labels_and_logits_give_finite_results():
    examples = random_examples(64, 9)._replace(labels=np.array([1e300, *[1.0] * 63]))
    examples = examples._replace(numbers=examples.numbers.astype(np.float32))
    learner = Learner(
        REGRESSOR_RECIPE,
        SquaredError(),
        make_initial_state(REGRESSOR_RECIPE, 9).astype(np.float32),
        0,
    )
    with np.errstate(over="ignore"):
        train_one_epoch(learner, [examples])
    assert np.isfinite(learner.state).all()
    assert CrossEntropy().losses(np.array([[1000.0, 0.0]]), np.array([1.0])) == [1000]


@pytest.mark.parametrize(
    ("recipe", "outputs", "per_input", "others"),
    [
        (CLASSIFIER_RECIPE, 2, 20, 62),
        (REGRESSOR_RECIPE, 1, 256, 33_281),
        (ROBUST_REGRESSOR_RECIPE, 1, 1024, 702_209),
    ],
)
def test_preset_parameter_counts_and_initial_weights(
    recipe, outputs, per_input, others
):
    network = Network.initial(
        recipe.architecture(outputs), 25, np.random.default_rng(0)
    )
    assert len(network.architecture.learned(network.matrix)) == 25 * per_input + others
    assert (
        network.layers[0].weights.min(),
        network.layers[0].weights.max(),
    ) == pytest.approx((-0.2, 0.2), abs=0.005)


@pytest.mark.parametrize("inputs", [9, 3000])
def test_row_scores_are_independent_of_batch_composition(inputs):
    network = Network.initial(
        REGRESSOR_RECIPE.architecture(1), inputs, np.random.default_rng(0)
    )
    numeric_features, onehot_indices, *_ = random_examples(1000, inputs)
    full_outputs = network.outputs(numeric_features, onehot_indices)
    for row_slice in (slice(0, 1), slice(3, 10), slice(500, 757)):
        assert np.array_equal(
            network.outputs(numeric_features[row_slice], onehot_indices[row_slice]),
            full_outputs[row_slice],
        )


def test_learning_rate_is_reduced_once_patience_is_exceeded():
    state, rates = SchedulerState(0.001), []
    for _ in range(53):
        state = PlateauScheduler().after(state, 1.0)
        rates.append(state.learning_rate)
    assert (
        rates == pytest.approx([0.001] * 51 + [0.0001] * 2)
        and state.stalled_epochs == 1
    )


def test_workers_scale_with_row_count_only_when_configured():
    row_counts = (0, 2000, 50_000, 10**8, 10**10)
    autoscaling_recipe = replace(CLASSIFIER_RECIPE, workers=1, rows_per_worker=32_768)
    assert [
        autoscaling_recipe.for_rows(row_count).workers for row_count in row_counts
    ] == [1, 1, 2, 3052, 305_176]
    for preset in (CLASSIFIER_RECIPE, REGRESSOR_RECIPE, ROBUST_REGRESSOR_RECIPE):
        assert {preset.for_rows(row_count) for row_count in row_counts} == {preset}


def test_rejects_invalid_recipes():
    for overrides in (
        {"epochs": 0},
        {"workers": 0},
        {"rows_per_worker": 0},
        {"hidden": (HiddenLayer(4, dropout=1.0),)},
    ):
        with pytest.raises(ValueError):
            replace(SMALL_RECIPE, **overrides)
