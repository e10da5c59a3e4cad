"""Hard negative mining for contrastive training: find rows with another label that score nearly as high as a positive.

The search is exact. Anchors and candidates are hash-partitioned by id into blocks of bounded size, and each task
scores an anchor block against a candidate block. Partitioning ignores labels and vectors, so frequent values cause
no skew. Each block emits only its top-k rows, and nothing is collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    desc,
    expr,
    lit,
    row_number,
    struct,
)

from tabwright.llm.columns import named
from tabwright.llm.four_russians import (
    GROUP_SIZE,
    pack_planes,
    scores,
    build_subset_sum_tables,
    unpack_planes,
)
from tabwright.workspace import materialize

# Sized so that a tile's lookup tables and scores fit in the CPU cache.
_TILE_ANCHORS = 128
_TILE_CANDIDATES = 512
# Minimum number of pairs to score per task, to avoid over-partitioning small tables.
_MIN_TASK_PAIRS = 1 << 20
_MAX_TASKS = 100_000
_INT64_MAX = 2**63 - 1


class _PackedEmbeddings(NamedTuple):
    """A materialized table of ``id``, ``label``, ``bits`` and ``is_anchor``, with the shape of ``bits``."""

    rows: DataFrame
    planes: int
    groups: int
    row_count: int
    anchor_count: int


class _TopKByBand:
    """Tracks the top ``count`` candidates in each score band. Candidates must be offered in ascending id order.

    ``lows`` and ``highs`` have one row per band and one column per anchor. Once a band is full, its lower bound is
    raised to just above its lowest retained score, so nearly all later candidates fail the first comparison. Bounds
    are stored in the score dtype, whose minimum and maximum no score reaches.
    """

    def __init__(
        self, lows: np.ndarray, highs: np.ndarray, count: int, score_type: type
    ):
        limits = np.iinfo(score_type)
        self._lows, self._highs = np.clip([lows, highs], limits.min, limits.max).astype(
            score_type
        )
        self._count = count
        self._entries = [np.zeros((3, 0), np.int64)]
        self._unranked = 0

    def offer(
        self, candidates: np.ndarray, tile_scores: np.ndarray, eligible: np.ndarray
    ) -> None:
        for band, (low, high) in enumerate(zip(self._lows, self._highs)):
            rows, anchors = np.divmod(
                np.flatnonzero((tile_scores >= low) & (tile_scores <= high) & eligible),
                len(low),
            )
            self._entries.append(
                np.stack(
                    [
                        band * len(low) + anchors,
                        candidates[rows],
                        tile_scores[rows, anchors],
                    ]
                )
            )
            self._unranked += len(rows)
        if self._unranked > self._lows.size * self._count:
            self.ranked()

    def ranked(self) -> tuple[np.ndarray, ...]:
        """Prune to the top-k entries per band and anchor, and return their bands, anchors, candidates and scores."""
        entries = np.concatenate(self._entries, axis=1)
        entries = entries[:, np.lexsort((-entries[2], entries[0]))]
        ranks = np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0])
        keys, _, kth_scores = entries[:, ranks == self._count - 1]
        self._lows.flat[keys] = kth_scores + 1
        self._entries, self._unranked = [entries[:, ranks < self._count]], 0
        keys, candidates, top_scores = self._entries[0]
        return *np.divmod(keys, self._lows.shape[1]), candidates, top_scores


def _places(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def _pad_to_matrix(lists: pa.ListArray, width: int, fill_value: int) -> np.ndarray:
    """Convert variable-length lists to matrix rows, right-padded with ``fill_value``."""
    values = lists.flatten().to_numpy()
    matrix = np.full((len(lists), width), fill_value, values.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return matrix


def _compute_block_top_k(
    anchors: pa.Table,
    candidates: pa.Table,
    shape: tuple[int, int],
    same_label: bool,
    count: int,
) -> Iterator[pa.Table]:
    """Yield the top ``count`` candidates per anchor and band for one pair of blocks. Runs on the executors."""
    anchors, candidates = anchors.sort_by("label"), candidates.sort_by("id")
    buffers = (b"".join(table["bits"].to_pylist()) for table in (anchors, candidates))
    anchor_bits, candidate_bits = (
        np.frombuffer(data, np.uint8).reshape(-1, *shape) for data in buffers
    )
    anchor_labels, labels = (
        _places(table["label"], anchors["label"].unique())
        for table in (anchors, candidates)
    )
    self_indices = _places(anchors["id"], candidates["id"].combine_chunks())
    num_bands = pc.max(pc.list_value_length(anchors["lows"])).as_py() or 0
    lows, highs = (
        _pad_to_matrix(anchors[col].combine_chunks(), num_bands, fill).T
        for col, fill in (("lows", 1), ("highs", 0))
    )
    for anchor_offset in range(0, len(anchors), _TILE_ANCHORS):
        tile = slice(anchor_offset, anchor_offset + _TILE_ANCHORS)
        tables = build_subset_sum_tables(unpack_planes(anchor_bits[tile]), shape[0])
        top_k = _TopKByBand(lows[:, tile], highs[:, tile], count, tables.score_type)
        relevant = (
            np.flatnonzero(np.isin(labels, anchor_labels[tile]))
            if same_label
            else np.arange(len(labels))
        )
        for start in range(0, len(relevant), _TILE_CANDIDATES):
            indices = relevant[start : start + _TILE_CANDIDATES]
            label_matches = labels[indices, None] == anchor_labels[tile]
            eligible = (
                label_matches & (indices[:, None] != self_indices[tile])
                if same_label
                else ~label_matches
            )
            top_k.offer(indices, scores(tables, candidate_bits[indices]), eligible)
        band, anchor, candidate, score = top_k.ranked()
        ids = {
            "anchor_id": anchors["id"].take(anchor + anchor_offset),
            "id": candidates["id"].take(candidate),
        }
        yield pa.table({**ids, "band": band, "score": score})


@dataclass(frozen=True)
class HardNegativeMiner:
    """Finds the top ``positives`` for each anchor, and the hardest ``negatives`` for each positive.

    Each component ``x`` is quantized to ``floor(scale * x)``, and the score is the exact inner product. Rows are
    ranked by descending score, with ties broken by the smaller id. Positives are the other rows with the anchor's
    label. A negative has a different label and scores between ``min_percent`` and ``max_percent`` of its positive's
    score; the upper bound excludes rows that are probably mislabelled. A positive with a score below 0 therefore has
    no negatives.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Short or empty vectors are
    zero-padded. Rows are deduplicated by id, keeping the one with the smallest label. Other columns are ignored, and
    a table without anchors returns no rows. Scores that could overflow 64 bits raise an error.
    ``block_rows`` and ``block_anchors`` bound per-task memory and do not affect the result.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: float = 256.0
    id_column: str = "vec_id"
    vector: str = "embedding"
    label: str = "label"
    block_rows: int = 1 << 17
    block_anchors: int = 1 << 14

    def __post_init__(self):
        if (
            min(self.positives, self.negatives, self.block_rows, self.block_anchors) < 1
            or self.scale <= 0
        ):
            raise ValueError("counts, block sizes and the scale must be positive")
        if not 0 <= self.min_percent < self.max_percent <= 100:
            raise ValueError("the band must lie between 0 and 100 percent")

    def _pack(
        self, embeddings: DataFrame, anchor_condition: Column
    ) -> _PackedEmbeddings:
        valid_df = embeddings.select(
            named(self.id_column).alias("id"),
            named(self.label).alias("label"),
            named(self.vector).cast("array<double>").alias("vector"),
            coalesce(anchor_condition, lit(False)).alias("is_anchor"),
        ).filter(
            "id IS NOT NULL AND label IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
        )
        stats = valid_df.selectExpr(
            "max(size(vector))", "max(greatest(array_max(vector), -array_min(vector)))"
        ).first()
        dimensions = stats[0] or 1
        max_abs = stats[1] or 0
        scale = self.scale
        if max_abs * scale >= 2.0**62:
            raise OverflowError(
                f"a component of {max_abs} does not fit 64 bits; choose a smaller scale"
            )
        num_planes = math.floor(max_abs * scale).bit_length() + 1
        num_groups = math.ceil(dimensions / GROUP_SIZE)

        @arrow_udf("binary")
        def encode_bit_planes(vectors: pa.Array) -> pa.Array:
            quantized = np.floor(
                scale * _pad_to_matrix(vectors, num_groups * GROUP_SIZE, 0)
            ).astype(np.int64)
            return pa.array(
                [row.tobytes() for row in pack_planes(quantized, num_planes)],
                pa.binary(),
            )

        encoded = valid_df.select(
            "id",
            struct(
                "label", encode_bit_planes("vector").alias("bits"), "is_anchor"
            ).alias("row"),
        )
        rows = materialize(
            encoded.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"),
            "bit-planes",
        )
        return _PackedEmbeddings(
            rows,
            num_planes,
            num_groups,
            *rows.selectExpr("count(*)", "count_if(is_anchor)").first(),
        )

    def _search(
        self,
        packed: _PackedEmbeddings,
        anchors: DataFrame,
        same_label: bool,
        count: int,
    ) -> DataFrame:
        """Return the ``id``, ``score`` and ``rank`` of the top ``count`` rows per ``anchor_id`` and ``band``.

        Each anchor's ``lows`` and ``highs`` hold the inclusive bounds of its score bands.
        """
        parallelism = anchors.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            packed.row_count * packed.anchor_count // _MIN_TASK_PAIRS + 1, parallelism
        )
        grid_cols = max(math.ceil(packed.anchor_count / self.block_anchors), 1)
        grid_rows = max(
            math.ceil(packed.row_count / self.block_rows),
            math.ceil(num_tasks / grid_cols),
        )
        row_start = f"pmod(xxhash64(id), {grid_rows}) * {grid_cols}"
        col_index = f"pmod(xxhash64(id), {grid_cols})"
        candidates = packed.rows.selectExpr(
            "*",
            f"explode(sequence({row_start}, {row_start} + {grid_cols - 1})) AS cell",
        )
        queries = anchors.selectExpr(
            "*",
            f"explode(sequence({col_index}, {grid_rows * grid_cols - 1}, {grid_cols})) AS cell",
        )
        output_schema = anchors.selectExpr(
            "id AS anchor_id", "id", "bigint(NULL) AS band", "bigint(NULL) AS score"
        ).schema
        shape = packed.planes, packed.groups

        def compute_cell_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cell = pa.Table.from_batches(batches)
            blocks = cell.filter(cell["lows"].is_valid()), cell.filter(
                cell["lows"].is_null()
            )
            for top_k in _compute_block_top_k(*blocks, shape, same_label, count):
                yield from top_k.to_batches()

        num_partitions = min(grid_rows * grid_cols, _MAX_TASKS)
        cells = candidates.unionByName(queries, allowMissingColumns=True)
        partitioned = cells.withColumn(
            "task", expr(f"int(cell % {num_partitions})")
        ).repartitionById(num_partitions, "task")
        rank_window = Window.partitionBy("anchor_id", "band").orderBy(
            desc("score"), "id"
        )
        top_k_per_cell = partitioned.groupBy("task", "cell").applyInArrow(
            compute_cell_top_k, output_schema
        )
        return top_k_per_cell.withColumn("rank", row_number().over(rank_window)).filter(
            F.col("rank") <= count
        )

    def mine(self, embeddings: DataFrame, anchor_condition: Column) -> DataFrame:
        """Return training triplets for the rows matching ``anchor_condition``, each searched against all rows.

        The output columns are ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
        ``positive_score`` and ``negative_score``.
        """
        packed = self._pack(embeddings, anchor_condition)
        anchors = packed.rows.filter("is_anchor")
        unbounded_anchors = anchors.selectExpr(
            "*", f"array(-{_INT64_MAX}L) AS lows", f"array({_INT64_MAX}L) AS highs"
        )
        by_anchor = self._search(
            packed, unbounded_anchors, True, self.positives
        ).groupBy("anchor_id")
        positives = by_anchor.agg(
            expr("sort_array(collect_list(struct(rank, id, score))) AS positives")
        )
        positives = materialize(positives, "positives").hint("merge")

        def compute_bounds(rounding: str, percent: int) -> Column:
            scaled_score = f"CAST(p.score AS DECIMAL(19)) * {percent:d} * 0.01BD"
            return expr(
                f"transform(positives, p -> bigint({rounding}({scaled_score})))"
            )

        bands = positives.select(
            F.col("anchor_id").alias("id"),
            compute_bounds("ceil", self.min_percent).alias("lows"),
            compute_bounds("floor", self.max_percent).alias("highs"),
        )
        negatives = self._search(
            packed, anchors.join(bands, "id"), False, self.negatives
        )
        return negatives.join(positives, "anchor_id").selectExpr(
            "anchor_id",
            "positives[band].id AS positive_id",
            "rank",
            "id AS negative_id",
            "positives[band].score AS positive_score",
            "score AS negative_score",
        )
