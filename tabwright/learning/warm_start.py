"""Continue training a saved model with deterministic full-batch gradient steps."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabwright.learning.blocks import (
    BlockStore,
    broadcast_parameters,
    retain_freed_memory,
    row_bytes,
    deserialize_block,
)
from tabwright.learning.full_gradient import summed_gradient
from tabwright.learning.model import Model
from tabwright.learning.network import MAX_DENSE_INPUTS, Network
from tabwright.learning.objectives import Objective, MetricAccumulator
from tabwright.learning.partials import (
    PIECE_BYTES,
    CHUNK_SCHEMA,
    collect_sums,
    to_pieces,
)
from tabwright.learning.recipes import Adam
from tabwright.operators.bounded import create_small_df
from tabwright.session import unless_configured

BLOCK_BYTES = 8 << 20
# Minimum multiplications per task, to avoid over-partitioning small tables.
_MIN_TASK_PRODUCTS = 10**8
# Read each block file in its own task, with one block per Arrow batch.
_BLOCKWISE_READ_CONF = {
    "spark.sql.files.openCostInBytes": "1g",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}


def _compute_gradient(
    blocks: BlockStore, network: Network, objective: Objective
) -> tuple[MetricAccumulator, np.ndarray]:
    """Compute the metrics and summed gradient over all rows in one Spark job, with one partial sum per task."""
    architecture = network.architecture
    broadcast_weights = broadcast_parameters(
        blocks.table.sparkSession, [network.matrix]
    )
    chunk_starts = range(
        0, len(network.matrix), max(PIECE_BYTES // network.matrix[0].nbytes, 1)
    )

    def compute_partition_gradient(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        retain_freed_memory()
        block_rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        if first_block := next(block_rows, None):
            examples = (
                deserialize_block(block["examples"])
                for block in chain([first_block], block_rows)
            )
            partial_sum = summed_gradient(
                Network(architecture, broadcast_weights.value[0]), objective, examples
            )
            yield from to_pieces(0, first_block["worker"], partial_sum, chunk_starts)

    try:
        with unless_configured(blocks.table.sparkSession, _BLOCKWISE_READ_CONF):
            chunks_df = blocks.table.select("worker", "examples").mapInArrow(
                compute_partition_gradient, CHUNK_SCHEMA
            )
            total = collect_sums(chunks_df, blocks.workers, network.matrix.nbytes)[0]
    finally:
        broadcast_weights.destroy()
    return MetricAccumulator(*total.totals), total.values[0]


def continue_training(
    model: Model,
    df: DataFrame,
    label: str,
    objective: Objective,
    optimizer: Adam,
    steps: int,
    key: str = "row_id",
    rows: int | None = None,
) -> tuple[Model, DataFrame]:
    """Take ``steps`` Adam steps on the exact full-batch gradient, in double precision.

    The scaler, encoder and normalisation statistics are frozen, and dropout is disabled. Returns the
    updated model and a DataFrame with the loss, objective score and gradient norm for each ``step_no``,
    starting at 0. No steps are taken if the input is empty.
    """
    spark = df.sparkSession
    architecture = model.network.architecture
    rows = df.count() if rows is None else rows
    num_multiplications = (
        rows
        * architecture.widths[0]
        * (min(model.network.inputs, MAX_DENSE_INPUTS) + architecture.tail_rows)
    )
    num_tasks = min(
        num_multiplications // _MIN_TASK_PRODUCTS + 2,
        spark.sparkContext.defaultParallelism,
    )
    num_blocks = num_tasks * max(
        math.ceil(rows * row_bytes(model.features) / BLOCK_BYTES / num_tasks), 1
    )
    blocks = BlockStore.deal(
        df,
        model.features,
        label,
        key=key,
        rows=rows,
        workers=num_blocks,
        element_type="DOUBLE",
    )
    state = np.zeros((3, *model.network.matrix.shape))
    state[0] = model.network.matrix
    history = []
    for step in range(steps + 1 if rows else 0):
        metrics, gradient_sum = _compute_gradient(
            blocks, Network(architecture, state[0]), objective
        )
        gradient = architecture.learned(gradient_sum / metrics.weight)
        history.append(
            (
                step,
                metrics.mean_loss,
                objective.score(metrics),
                np.linalg.norm(gradient),
            )
        )
        if step < steps:
            optimizer.update(*map(architecture.learned, state), gradient, step + 1)
    columns = {
        "step_no": "INT",
        "loss": "DOUBLE",
        objective.score_name: "DOUBLE",
        "gradient_norm": "DOUBLE",
    }
    return Model(
        model.features, Network(architecture, state[0].copy())
    ), create_small_df(spark, history, columns)
