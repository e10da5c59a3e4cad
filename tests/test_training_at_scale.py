"""Test how training scales across a cluster: persisted state, streaming workers and map-side aggregation."""

from collections import Counter
from contextlib import closing
from dataclasses import replace
from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.classic.dataframe import DataFrame

from tabwright.learning import blocks, partials
from tabwright.learning.blocks import BlockStore, Examples, read_windows
from tabwright.learning.crews import WorkerGroups, Staffing, fan_out_parameters
from tabwright.learning.cycles import RunSpec, take_census
from tabwright.learning.fitting import fit_runs
from tabwright.learning.local_steps import Learner
from tabwright.learning.network import Network
from tabwright.learning.objectives import Huber
from tabwright.learning.partials import (
    CHUNK_SCHEMA,
    PartialSum,
    collect_sums,
    to_pieces,
)
from tabwright.learning.progress import Checkpoints
from tabwright.learning.recipes import Adam, HiddenLayer, Recipe
from tabwright.learning.state import ParameterLayout, StateTable
from tabwright.learning.trainer import Trainer
from tabwright.operators.encoding import Encoder
from tabwright.operators.features import Features
from tabwright.operators.scaling import Scale, Scaler
from tabwright.session import unless_configured
from tabwright.sources.storage import glob
from tabwright.workspace import get_checkpoint_root
from tests.support import get_physical_plan

RECIPE = Recipe(
    (HiddenLayer(16, True, 0.1),),
    4,
    16,
    Adam(0.01, decay=0.01),
    workers=4,
    epochs_per_average=2,
)
SCALER = Scaler((Scale("x", 0.0, 1.0),))
# Most of these categorical levels are seen by only one or two workers, and some by none.
WIDE_FEATURES = Features(
    SCALER, Encoder(tuple(("level", str(level)) for level in range(1500)))
)
RUN = RunSpec(Huber(), rescore=True)
FOLD_RUNS = [RunSpec(Huber(), fold) for fold in (0, 1, None)]


def make_synthetic_rows(spark, count=3000):
    columns = (
        "id AS row_id",
        "sin(id) AS x",
        "id * 7 % 1409 AS level",
        "id % 5 AS fold",
    )
    return spark.range(count).selectExpr(
        *columns, "3 + 2 * sin(id) + int(id % 3 = 0 OR id % 299 = 0) AS y"
    )


def deal(spark, recipe, features=WIDE_FEATURES, count=3000, **options):
    store_options = {
        "workers": recipe.workers,
        "window_rows": recipe.shuffle_rows,
        **options,
    }
    return BlockStore.deal(
        make_synthetic_rows(spark, count),
        features,
        "y",
        key="row_id",
        rows=count,
        **store_options,
    )


def outcome(fits):
    return [(fit.model.network.matrix.tolist(), fit.history) for fit in fits]


def run_reference_training(store, recipe):
    """Train and average workers on the full dense matrix in one process. Return the final state and epoch losses."""
    block_rows = store.table.orderBy("window", "part").collect()
    windows = [
        list(read_windows(row for row in block_rows if row.worker == i))
        for i in range(recipe.workers)
    ]
    row_counts = [
        sum(len(window.labels) for window in worker_windows)
        for worker_windows in windows
    ]
    all_examples = Examples.joined(
        window for worker_windows in windows for window in worker_windows
    )
    assert len(all_examples.labels) == 3000 and all(
        680 < row_count < 820 for row_count in row_counts
    )
    weights = RUN.initial_weights(
        recipe, WIDE_FEATURES.width, all_examples.labels.mean()
    ).astype(np.float64)
    state, steps, losses = np.stack([weights, 0 * weights, 0 * weights]), 0, []
    for epochs in ((1, 2), (3, 4)):
        learners = [Learner(recipe, Huber(), state, steps) for _ in windows]
        for epoch in epochs:
            for worker_id, learner in enumerate(learners):
                rng = RUN.rng(recipe, epoch, worker_id)
                for window in windows[worker_id]:
                    learner.feed(window, rng)
                learner.end_epoch(rng)
            state = np.average(
                [learner.state for learner in learners], axis=0, weights=row_counts
            )
            outputs = Network(recipe.architecture(1), state[0]).outputs(
                all_examples.numbers, all_examples.places
            )
            losses.append(Huber().losses(outputs, all_examples.labels).mean())
        steps = round(
            np.average([learner.steps for learner in learners], weights=row_counts)
        )
    return state, losses


@pytest.mark.parametrize(
    "change",
    [{}, {"shuffle_rows": 100, "start_at_mean": True}],
    ids=["held", "streamed"],
)
def test_persisted_state_matches_single_process_reference(spark, change):
    recipe = replace(RECIPE, **change)
    # Adam amplifies rounding errors into full-size updates, so this comparison requires double precision.
    store = deal(spark, recipe, element_type="DOUBLE")
    with Trainer.started(store, WIDE_FEATURES, recipe, [RUN]) as trainer:
        trainer.train()
        rows = trainer.state.kept().orderBy("row").collect()
    actual_state = np.stack(
        [np.frombuffer(row.weights + row.moments).reshape(3, -1) for row in rows],
        axis=1,
    )
    expected_state, expected_losses = run_reference_training(store, recipe)
    np.testing.assert_allclose(actual_state, expected_state, rtol=1e-6, atol=1e-6)
    assert [score.loss for score in trainer.progress[0].history] == pytest.approx(
        expected_losses
    )


def test_driver_collects_only_metrics_and_tables_are_cleaned_up(spark, monkeypatch):
    collected_bytes = []
    table_counts = []
    original_to_arrow = DataFrame.toArrow

    def list_state_tables():
        return glob(spark, f"{get_checkpoint_root(spark)}/*/state-*")

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        collected_bytes.append(table.nbytes)
        return table

    with Trainer.started(
        deal(spark, RECIPE), WIDE_FEATURES, replace(RECIPE, epochs_per_average=1), [RUN]
    ) as trainer:
        with monkeypatch.context() as patch:
            patch.setattr(DataFrame, "toArrow", to_arrow_spy)
            patch.setattr(
                DataFrame,
                "collect",
                lambda df: [
                    tuple(row.values()) for row in to_arrow_spy(df).to_pylist()
                ],
            )
            patch.setattr(
                SparkContext,
                "broadcast",
                lambda *_: pytest.fail("nothing may be broadcast"),
            )
            trainer.train(
                lambda: table_counts.append(len(list_state_tables())), pause=True
            )
        assert sum(collected_bytes) < trainer.networks()[0].matrix.nbytes / 10
    assert (
        table_counts == [1] * 4
        and not list_state_tables()
        and spark._jsparkSession.sharedState().cacheManager().isEmpty()
    )


def test_tasks_receive_only_required_parameters_without_shuffling_blocks(spark):
    store = deal(spark, RECIPE)
    layout = ParameterLayout(WIDE_FEATURES.width + 2, 1, np.float32, 3)
    parameters_df = spark.range(layout.rows).selectExpr(
        "0L AS run", "id AS row", "X'00000000' AS values"
    )
    with closing(WorkerGroups(store, Staffing(4, 1, 1, 1), layout)) as groups:
        groups.table.count()
        task_input_df = groups.stream(
            groups.with_readers(
                parameters_df, range(1, WIDE_FEATURES.width)
            ).checkpoint()
        )
        partitions = task_input_df.rdd.glom().collect()
        assert (
            get_physical_plan(task_input_df)
            .split("InMemoryRelation")[0]
            .count("Exchange")
            == 1
        )
    assert len(partitions) == 4
    for *param_rows, block in partitions:
        used = set(blocks.deserialize_block(block.examples).places.ravel())
        assert {row.row for row in param_rows} == {
            0,
            *used,
            WIDE_FEATURES.width,
            WIDE_FEATURES.width + 1,
        } and len(used) < 750


def test_cache_eviction_after_each_cycle_does_not_change_results(spark):
    sc, evicted_ids = spark.sparkContext, []

    def evict_blocks(_):
        for rdd_id in sc._jsc.getPersistentRDDs():
            sc._jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
            evicted_ids.append(rdd_id)

    train = partial(
        fit_runs, make_synthetic_rows(spark), WIDE_FEATURES, "y", RECIPE, [RUN]
    )
    assert (
        outcome(train(watchers=[evict_blocks], pause=True)) == outcome(train())
        and evicted_ids
    )


def test_tasks_fail_when_parameters_are_missing(spark):
    with unless_configured(spark, {"spark.sql.unionOutputPartitioning": "false"}):
        with pytest.raises(Exception, match="without parameters"):
            fit_runs(make_synthetic_rows(spark), WIDE_FEATURES, "y", RECIPE, [RUN])


def test_block_size_does_not_change_results_across_restart(
    spark, monkeypatch, tmp_path
):
    recipe = replace(RECIPE, workers=2, shuffle_rows=400)
    checkpoints = Checkpoints(str(tmp_path))
    train = partial(
        fit_runs, make_synthetic_rows(spark), WIDE_FEATURES, "y", runs=FOLD_RUNS
    )
    large_block_fits = train(recipe)
    train(replace(recipe, epochs=2), checkpoints=checkpoints)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1000)
    assert deal(spark, recipe).table.count() > 90
    with unless_configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        small_block_fits = train(recipe, checkpoints=checkpoints)
    assert (
        outcome(small_block_fits) == outcome(large_block_fits)
        and small_block_fits[0].epochs_trained == 2
    )


def test_results_are_identical_across_worker_groups_lanes_and_merge_depths(
    spark, monkeypatch
):
    recipe = replace(RECIPE, workers=37, epochs=2)
    results = []
    monkeypatch.setattr(partials, "FAN_IN", 4)
    for task_plan in (
        Staffing(37, 1, 1, 3),
        Staffing(10, 4, 2, 3),
        Staffing(1, 64, 3, 3),
    ):
        monkeypatch.setattr(
            "tabwright.learning.trainer.Staffing",
            Mock(**{"plan.return_value": task_plan}),
        )
        results.append(
            outcome(
                fit_runs(
                    make_synthetic_rows(spark, 90),
                    WIDE_FEATURES,
                    "y",
                    recipe,
                    FOLD_RUNS,
                )
            )
        )
    assert results[0] == results[1] == results[2]


def test_fan_out_delivers_once_per_reader_and_balances_load(spark, monkeypatch):
    monkeypatch.setattr("tabwright.learning.crews.FAN_OUT", 4)
    readers = "CASE WHEN id > 2 THEN sequence(0L, 36L) WHEN id = 2 THEN array(5L) WHEN id = 1 THEN array() END"
    parameters_df = spark.range(0, 100, numPartitions=1).selectExpr(
        "0L AS run", "id AS row", f"{readers} AS readers"
    )
    copies = (
        fan_out_parameters(parameters_df, 37)
        .selectExpr("row", "readers", "spark_partition_id() AS sender")
        .collect()
    )
    deliveries = Counter(
        (copy.row, reader) for copy in copies for reader in copy.readers
    )
    assert deliveries == Counter(
        [(2, 5), *((row, reader) for row in range(3, 100) for reader in range(37))]
    )
    sender_load = Counter(copy.sender for copy in copies for _ in copy.readers)
    assert (
        max(len(copy.readers) for copy in copies) == 4
        and max(sender_load.values()) < 2 * deliveries.total() / 37
    )
    assert fan_out_parameters(parameters_df, 4) is parameters_df


def test_fan_out_does_not_change_results(spark, monkeypatch):
    train = partial(
        fit_runs,
        make_synthetic_rows(spark, 300),
        WIDE_FEATURES,
        "y",
        replace(RECIPE, workers=7),
        [RUN],
    )
    baseline = outcome(train())
    monkeypatch.setattr("tabwright.learning.crews.FAN_OUT", 2)
    assert outcome(train()) == baseline


def test_worker_group_output_is_smaller_than_input_blocks(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    output_stats = []
    original_after = StateTable.after
    recipe = replace(RECIPE, workers=16 * cores, epochs=2)
    numeric_features = Features(SCALER, Encoder(()))
    store = deal(spark, recipe, numeric_features, count=100 * recipe.workers)

    def state_update_spy(state, chunks_df, *args):
        output_stats.append(
            chunks_df.selectExpr(
                "count(DISTINCT source)", "sum(length(payload))"
            ).first()
        )
        return original_after(state, chunks_df, *args)

    monkeypatch.setattr(StateTable, "after", state_update_spy)
    with Trainer.started(store, numeric_features, recipe, [RUN]) as trainer:
        trainer.train()
    ((num_sources, output_bytes),), input_bytes = (
        output_stats,
        store.table.selectExpr("sum(length(examples))").first()[0],
    )
    assert (
        num_sources == cores
        and output_bytes < input_bytes / 4
        and output_bytes * 16 > input_bytes
    )


def test_task_planning_on_large_cluster():
    def plan(workers, run_bytes, windows=1, epochs=10, runs=6):
        return Staffing.plan(
            BlockStore(None, workers, windows, workers << 22, np.float32),
            runs,
            run_bytes,
            epochs,
            8000,
        )

    assert plan(1 << 22, 3 << 20) == (1 << 16, 64, 1, 6)
    assert plan(40_000, 3 << 20) == (10_000, 4, 1, 6) and plan(2000, 3 << 20) == (
        2000,
        1,
        4,
        6,
    )
    assert plan(1 << 22, 630 << 20) == (1 << 16, 64, 6, 6)
    assert (
        plan(40_000, 3 << 20, windows=9).size == 1
        and plan(40_000, 3 << 20, windows=9, epochs=1).size == 4
    )


def test_lanes_allow_larger_worker_groups_without_increasing_per_core_load():
    def plan(workers, cores, runs=6):
        return Staffing.plan(
            BlockStore(None, workers, 1, 4 << 20, np.float32), runs, 3 << 20, 10, cores
        )

    assert plan(256, cores=8) == (4, 64, 2, 6) and plan(8, cores=6) == (1, 16, 6, 6)
    assert plan(16_000, cores=8000) == (4000, 4, 2, 6)
    assert plan(8, cores=8) == (8, 1, 1, 6) and plan(8, cores=6, runs=1) == (8, 1, 1, 1)


def test_lanes_avoid_straggler_tasks_in_final_wave():
    def plan(runs):
        return Staffing.plan(
            BlockStore(None, 8, 6, 4 << 30, np.float32), runs, 1 << 20, 10, 12
        )

    assert (
        plan(5) == (8, 1, 3, 5)
        and plan(6) == (8, 1, 3, 6)
        and plan(20) == (8, 1, 3, 20)
    )


def test_each_task_has_its_own_partition(spark):
    store = deal(spark, replace(RECIPE, workers=11), fold="fold")
    with closing(
        WorkerGroups(store, Staffing(11, 1, 2, 3), ParameterLayout(1, 1, np.float32, 3))
    ) as groups:
        assert groups.table.rdd.glom().map(len).collect() == [1] * 22
        run_stats = collect_sums(
            groups.run(partial(take_census, FOLD_RUNS, RECIPE)), 11
        )
    assert [run_stats[run_id].totals[0] for run_id in range(3)] == [2400, 2400, 3000]


def test_full_dataset_tasks_are_scheduled_before_fold_tasks(spark, monkeypatch):
    monkeypatch.setattr(
        "tabwright.learning.trainer.Staffing",
        Mock(**{"plan.return_value": Staffing(4, 1, 3, 3)}),
    )
    with Trainer.started(
        deal(spark, RECIPE, fold="fold"), WIDE_FEATURES, RECIPE, FOLD_RUNS
    ) as trainer:
        partition_lanes = trainer._crews.table.selectExpr(
            "spark_partition_id()", "lane"
        ).collect()
    assert sorted(partition_lanes) == list(enumerate([2] * 4 + [0] * 4 + [1] * 4))


def test_tree_aggregation_returns_correct_sums(spark, monkeypatch):
    def emit_partial_sums(batches):
        for source in (
            source for batch in batches for source in batch["id"].to_pylist()
        ):
            partial_sum = PartialSum(
                np.array([source]),
                np.array([source % 2, 3]),
                [np.full((2, 1), float(source))],
            )
            yield from to_pieces(7, source, partial_sum, firsts=(0, 1, 3))

    monkeypatch.setattr(partials, "FAN_IN", 4)
    ((run, (totals, rows, (values,))),) = collect_sums(
        spark.range(20).mapInArrow(emit_partial_sums, CHUNK_SCHEMA), 20
    ).items()
    assert (run, totals, rows.tolist(), values.ravel().tolist()) == (
        7,
        [190],
        [0, 1, 3],
        [90, 100, 190],
    )
