"""Test that full-batch training steps hold one block in memory at a time. All data is synthetic."""

import numpy as np

from tabwright.learning import warm_start
from tabwright.learning.model import Model
from tabwright.learning.network import Architecture, Network
from tabwright.learning.objectives import Huber
from tabwright.learning.partials import collect_sums
from tabwright.learning.recipes import Adam
from tabwright.operators.encoding import Encoder
from tabwright.operators.features import Features
from tabwright.operators.scaling import Scale, Scaler


def test_task_emits_one_partial_sum_regardless_of_block_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    calls = []
    df = spark.range(400 * cores).selectExpr(
        "id AS row_id", "sin(id) AS x", "cos(id) AS y"
    )
    network = Network.initial(
        Architecture((4, 1), (True, False)), 1, np.random.default_rng(0)
    )
    model = Model(Features(Scaler((Scale("x", 0.0, 1.0),)), Encoder(())), network)

    def train_and_collect_metrics():
        return warm_start.continue_training(model, df, "y", Huber(), Adam(), 1)[
            1
        ].collect()

    def collect_sums_spy(chunks_df, sources, size):
        calls.append((chunks_df.count(), sources))
        return collect_sums(chunks_df, sources, size)

    large_block_metrics = train_and_collect_metrics()
    monkeypatch.setattr(warm_start, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(warm_start, "collect_sums", collect_sums_spy)
    np.testing.assert_allclose(
        train_and_collect_metrics(), large_block_metrics, rtol=1e-12
    )
    assert len(calls) == 2 and all(
        num_sums <= cores and num_blocks > 8 * cores for num_sums, num_blocks in calls
    )
