"""Assignment of training workers to Spark tasks, and co-partitioning of model parameters with data blocks.

Each task runs a fixed group of workers (a crew) sequentially and pre-aggregates their results, so shuffle volume
scales with the number of tasks rather than the number of workers. If there are more cores than groups, or more
networks than fit in a task, the networks (runs) are sharded into lanes. Neither choice affects results.

Blocks are partitioned by task once and persisted to executor disk; a lost partition is recomputed from the stored
table. Each job shuffles only the parameter rows, using the same partitioning. Spark unions co-partitioned inputs
partition by partition, so each task receives its parameters first and then streams its blocks. Rows read by very
many tasks are replicated through a fan-out tree, so no single task has to write all the copies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, count, groupby, repeat, takewhile
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from tabwright.functions import sqltext
from tabwright.learning.blocks import (
    BlockStore,
    Examples,
    retain_freed_memory,
    read_windows,
)
from tabwright.learning.partials import (
    TREE_ARITY,
    CHUNK_SCHEMA,
    PartialSum,
    add,
    to_pieces,
    tree_sum,
)
from tabwright.learning.state import ParameterLayout

# Worker groups grow until their block bytes reach this multiple of the bytes they send, unless cores would go idle.
DATA_TO_TRAFFIC_RATIO = 8
# Memory budget for one task's partial sums. A task always gets at least one network, even if it exceeds the budget.
TASK_BYTES = 2 << 30
# Maximum number of copies a task makes of each parameter row it reads.
FAN_OUT = 64
_KEY_CANDIDATES_PER_TASK = 32
_PARAMETER_COLUMNS = {"run": "BIGINT", "row": "BIGINT", "values": "BINARY"}
_BLOCK_COLUMNS = {
    "lane": "INT",
    "worker": "BIGINT",
    "window": "BIGINT",
    "examples": "BINARY",
}

DataPasses = Iterator[Iterable[Examples]]
MatricesByRun = dict[int, np.ndarray]
PartialsByRun = dict[int, PartialSum]
# Called with the worker id, its runs, one pass over its windows per epoch, and each run's parameter matrices.
WorkerFn = Callable[[int, range, DataPasses, MatricesByRun], PartialsByRun]


class Staffing(NamedTuple):
    """A task allocation plan: ``crews`` groups of up to ``size`` workers, with ``runs`` sharded across ``lanes``."""

    crews: int
    size: int
    lanes: int
    runs: int

    @classmethod
    def plan(
        cls, blocks: BlockStore, runs: int, run_bytes: int, epochs: int, cores: int
    ) -> Staffing:
        """Plan tasks for jobs of up to ``epochs`` epochs, after which each worker sends ``run_bytes`` per run.

        There may be fewer groups than cores if extra lanes keep the per-core load from rising. With fewer workers than
        cores, the lane count minimizes the maximum per-core load, since a small final wave of tasks leaves many cores idle.
        """

        def plan_for_depth(depth: int) -> Staffing:
            group_size = TREE_ARITY ** (depth - 1)
            runs_per_task = max(TASK_BYTES // (depth * run_bytes), 1)
            num_groups = math.ceil(blocks.workers / group_size)
            min_lanes = min(
                max(math.ceil(cores / num_groups), math.ceil(runs / runs_per_task)),
                runs,
            )
            lane_counts = range(
                min_lanes, (runs if blocks.workers < cores else min_lanes) + 1
            )
            return min(
                (
                    cls(num_groups, group_size, num_lanes, runs)
                    for num_lanes in lane_counts
                ),
                key=replicas_per_core,
            )

        def replicas_per_core(staffing: Staffing) -> int:
            replicas_per_task = min(staffing.size, blocks.workers) * math.ceil(
                runs / staffing.lanes
            )
            return math.ceil(staffing.tasks / cores) * replicas_per_task

        best_plan, depth, rereads_blocks = (
            plan_for_depth(1),
            1,
            blocks.windows > 1 and epochs > 1,
        )
        while (
            not rereads_blocks
            and best_plan.crews > 1
            and best_plan.size * blocks.size
            < DATA_TO_TRAFFIC_RATIO * runs * run_bytes * blocks.workers
            and depth * run_bytes <= TASK_BYTES
        ):
            candidate = plan_for_depth(depth + 1)
            if candidate.size * cores > blocks.workers and replicas_per_core(
                candidate
            ) > replicas_per_core(best_plan):
                break
            best_plan, depth = candidate, depth + 1
        return best_plan

    @property
    def tasks(self) -> int:
        return self.crews * self.lanes

    def longest_first(self, long_runs: Sequence[int]) -> list[int]:
        """Return lane ids sorted by descending run count, breaking ties in favor of lanes with more ``long_runs``."""
        runs_by_lane = [
            range(lane, self.runs, self.lanes) for lane in range(self.lanes)
        ]
        return [
            runs.start
            for runs in sorted(
                runs_by_lane,
                key=lambda runs: (-len(runs), -len({*runs} & {*long_runs})),
            )
        ]


def _find_partition_keys(spark: SparkSession, tasks: int) -> list[int]:
    """Find one key per hash partition, so that tasks do not collide in one partition and leave another empty."""
    partition_ids = (
        spark.range(0, _KEY_CANDIDATES_PER_TASK * tasks, numPartitions=1)
        .selectExpr(f"pmod(hash(id), {tasks})")
        .toArrow()
    )
    return np.unique(partition_ids[0].to_numpy(), return_index=True)[1].tolist()


def _null_column_exprs(columns: dict[str, str]) -> list[str]:
    return [f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in columns.items()]


def fan_out_parameters(parameters: DataFrame, tasks: int) -> DataFrame:
    """Replicate parameter rows until each lists at most :data:`FAN_OUT` of the ``tasks`` in ``readers``.

    The replicas are repartitioned across all tasks after each step, adding about 1 / :data:`FAN_OUT` to total shuffle volume.
    """
    slice_sizes = takewhile(
        lambda slice_size: slice_size < tasks, (FAN_OUT**level for level in count(1))
    )
    for slice_size in sorted(slice_sizes, reverse=True):
        slices_expr = f"explode(transform(sequence(1, size(readers), {slice_size}), start -> slice(readers, start, {slice_size})))"
        replicated_df = parameters.filter("size(readers) > 0").withColumn(
            "readers", expr(slices_expr)
        )
        parameters = replicated_df.repartition(tasks, "run", "row", "readers")
    return parameters


def _read_task_inputs(
    batches: Iterator[pa.RecordBatch], layout: ParameterLayout
) -> tuple[MatricesByRun, Iterator[dict]]:
    """Return each run's parameter matrices, with unsent rows zero-filled, and an iterator over the blocks that follow."""
    matrices = {}
    for batch in batches:
        parameter_batch = batch.slice(0, batch["examples"].null_count)
        if len(parameter_batch):
            for run, rows, values in layout.read(parameter_batch):
                if run not in matrices:
                    matrices[run] = np.zeros(
                        (len(values), layout.rows, layout.width), layout.dtype
                    )
                matrices[run][:, rows] = values
        if len(parameter_batch) < len(batch):
            block_batches = chain([batch.slice(len(parameter_batch))], batches)
            return matrices, (
                block
                for block_batch in block_batches
                for block in block_batch.to_pylist()
            )
    return matrices, iter(())


def _merge_partials_by_run(sums: PartialsByRun, more: PartialsByRun) -> PartialsByRun:
    return sums | {
        run: add(sums[run], partial_sum) if run in sums else partial_sum
        for run, partial_sum in more.items()
    }


def _iter_passes(blocks: Iterator[dict], windows: int) -> DataPasses:
    if windows == 1:
        return repeat(list(read_windows(blocks)))
    return (
        read_windows(pass_blocks)
        for _, pass_blocks in groupby(blocks, itemgetter("pass"))
    )


class WorkerGroups:
    """Blocks partitioned by task and persisted until :meth:`close`. ``table`` adds ``task`` and ``lane`` columns.

    ``long_runs`` train on more rows than the other runs. Spark launches tasks in partition order, so the longest tasks
    are assigned the first partitions to avoid stragglers at the end of a job.
    """

    def __init__(
        self,
        blocks: BlockStore,
        staffing: Staffing,
        layout: ParameterLayout,
        long_runs: Sequence[int] = (),
    ):
        self.blocks = blocks
        self.staffing = staffing
        self.layout = layout
        partition_keys, lanes = _find_partition_keys(
            blocks.table.sparkSession, staffing.tasks
        ), range(staffing.lanes)
        partition_keys = dict(
            zip(
                staffing.longest_first(long_runs),
                np.reshape(partition_keys, (len(lanes), -1)),
            )
        )
        lane_key_exprs = (
            sqltext.array(map(str, partition_keys[lane]), "BIGINT") for lane in lanes
        )
        self._tasks = f"{sqltext.array(lane_key_exprs, 'ARRAY<BIGINT>')}[lane]"
        replicated_df = blocks.table.selectExpr(
            "*", f"explode(sequence(0, {lanes[-1]})) AS lane"
        )
        keyed_df = replicated_df.selectExpr(
            "*", f"{self._tasks}[worker DIV {staffing.size}] AS task"
        )
        self.table = keyed_df.repartition(staffing.tasks, "task").sortWithinPartitions(
            "task", "window", "part"
        )
        self.table.persist(StorageLevel.DISK_ONLY)
        self._first_pass = self._pass(0)

    def _pass(self, number: int) -> DataFrame:
        return self.table.selectExpr(
            "task",
            *_null_column_exprs(_PARAMETER_COLUMNS),
            *_BLOCK_COLUMNS,
            f"{number} AS pass",
        )

    def close(self) -> None:
        self.table.unpersist()

    def with_readers(self, parameters: DataFrame, on_demand_rows: range) -> DataFrame:
        """Add a ``readers`` column listing the tasks that read each ``row`` of a ``run``.

        Rows in ``on_demand_rows`` are sent only to tasks with a block in which the matching one-hot feature is active.
        """
        with_lane_df = parameters.withColumn("lane", col("run") % self.staffing.lanes)
        readers_expr = self._tasks
        if on_demand_rows:
            grouped_requests = self.table.selectExpr(
                "task", "lane", "explode(indicators) AS row"
            ).groupBy("lane", "row")
            requesting_tasks_df = grouped_requests.agg(
                collect_set("task").alias("asking")
            ).hint("merge")
            with_lane_df = with_lane_df.join(
                requesting_tasks_df, ["lane", "row"], "left"
            )
            readers_expr = f"if(row BETWEEN {on_demand_rows[0]} AND {on_demand_rows[-1]}, asking, {readers_expr})"
        return with_lane_df.selectExpr(
            *parameters.columns, f"{readers_expr} AS readers"
        )

    def stream(self, parameters: DataFrame | None = None, epochs: int = 1) -> DataFrame:
        """Build each task's input: the ``parameters`` rows that list it in ``readers``, followed by its blocks.

        A single window is sent once and kept in memory. Multiple windows do not fit, so they are re-read every epoch.
        """
        input_dfs = [
            self._first_pass,
            *map(self._pass, range(1, epochs if self.blocks.windows > 1 else 1)),
        ]
        if parameters is not None:
            columns = (
                "explode(readers) AS task",
                *_PARAMETER_COLUMNS,
                *_null_column_exprs(_BLOCK_COLUMNS),
                "0 AS pass",
            )
            keyed_df = fan_out_parameters(parameters, self.staffing.tasks).selectExpr(
                *columns
            )
            input_dfs.insert(0, keyed_df.repartition(self.staffing.tasks, "task"))
        return reduce(DataFrame.union, input_dfs)

    def run(
        self,
        worker_fn: WorkerFn,
        parameters: DataFrame | None = None,
        epochs: int = 1,
        firsts: Sequence[int] = (0,),
    ) -> DataFrame:
        """Run ``worker_fn`` for every worker and return each group's partial sums, chunked at the offsets in ``firsts``."""
        staffing = self.staffing
        windows = self.blocks.windows
        layout = self.layout
        has_parameters = parameters is not None

        def run_worker_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            retain_freed_memory()
            matrices, blocks = _read_task_inputs(batches, layout)
            for (lane, group_id), group_blocks in groupby(
                blocks, lambda block: (block["lane"], block["worker"] // staffing.size)
            ):
                if has_parameters and not matrices:
                    raise RuntimeError(
                        "blocks came without parameters; leave spark.sql.unionOutputPartitioning on"
                    )
                runs, workers = range(lane, staffing.runs, staffing.lanes), groupby(
                    group_blocks, itemgetter("worker")
                )
                partial_sums = (
                    (
                        worker_id,
                        worker_fn(
                            worker_id,
                            runs,
                            _iter_passes(worker_blocks, windows),
                            matrices,
                        ),
                    )
                    for worker_id, worker_blocks in workers
                )
                for run, total in tree_sum(
                    partial_sums, staffing.size, _merge_partials_by_run
                ).items():
                    yield from to_pieces(run, group_id, total, firsts)

        return self.stream(parameters, epochs).mapInArrow(
            run_worker_groups, CHUNK_SCHEMA
        )
