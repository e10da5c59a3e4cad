"""Tests for hard negative mining against a brute-force all-pairs reference, using synthetic embeddings."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tabwright.llm.four_russians import (
    pack_planes,
    scores,
    build_subset_sum_tables,
    unpack_planes,
)
from tabwright.llm.hard_negatives import HardNegativeMiner
from tests.llm.support import collect_multiset, table, with_conflicting_columns
from tests.support import get_physical_plan

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
MINER = HardNegativeMiner()


def reference_triplets(rows, is_anchor, miner=MINER):
    quantized = {
        vec_id: ([math.floor(miner.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = Counter()
    for anchor in filter(is_anchor, quantized):
        anchor_vector, anchor_label = quantized[anchor]
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor_vector, v)), vec_id, label)
            for vec_id, (v, label) in quantized.items()
        )
        positives = [
            (vec_id, -score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor
        ]
        negatives = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive, pos_score in positives[: miner.positives]:
            in_band = [
                (vec_id, s)
                for vec_id, s in negatives
                if miner.min_percent * pos_score
                <= 100 * s
                <= miner.max_percent * pos_score
            ]
            for rank, (negative, score) in enumerate(in_band[: miner.negatives], 1):
                triplets[anchor, positive, rank, negative, pos_score, score] += 1
    return triplets


def random_rows(count, dimensions, labels, seed=0):
    rng = random.Random(seed)
    return [
        (i - 20, [rng.gauss(0, 0.3) for _ in range(dimensions)], rng.randrange(labels))
        for i in range(count)
    ]


@pytest.mark.parametrize("planes", [1, 2, 9, 14, 28])
@pytest.mark.parametrize("dimensions", [1, 8, 13, 64])
def test_lookup_tables_give_exact_dot_products(planes, dimensions):
    low, high = -(1 << planes - 1), 1 << planes - 1
    vectors = np.random.default_rng(planes).integers(low, high, (50, dimensions))
    vectors[0], vectors[1] = low, high - 1
    packed = pack_planes(vectors, planes)
    assert packed.shape == (50, planes, math.ceil(dimensions / 8))
    np.testing.assert_array_equal(unpack_planes(packed)[:, :dimensions], vectors)
    tables = build_subset_sum_tables(unpack_planes(packed[:7]), planes)
    np.testing.assert_array_equal(scores(tables, packed), vectors @ vectors[:7].T)


@pytest.mark.parametrize("planes", [1, 2, 16, 17, 18])
@pytest.mark.parametrize(
    "magnitude", [2**14 - 1, 2**14, 2**15 - 2, 2**15 - 1, 2**15, 2**31 - 2, 2**31]
)
def test_lookup_tables_are_exact_at_integer_dtype_boundaries(magnitude, planes):
    components = np.diff(np.linspace(0, magnitude, 25).astype(np.int64))
    anchors = np.array([components, -components, components * (-1) ** np.arange(24)])
    bound = 1 << planes - 1
    candidates = np.array(
        [[-bound] * 24, [bound - 1] * 24, [-1] * 24, [-bound, bound - 1] * 12]
    )
    actual = scores(
        build_subset_sum_tables(anchors, planes), pack_planes(candidates, planes)
    )
    np.testing.assert_array_equal(actual, candidates @ anchors.T)
    assert (
        np.iinfo(actual.dtype).min < actual.min()
        and actual.max() < np.iinfo(actual.dtype).max
    )


@pytest.mark.parametrize("blocks", [{}, {"block_rows": 250, "block_anchors": 40}])
def test_mining_matches_reference_regardless_of_block_size(spark, blocks):
    rows = random_rows(900, 13, labels=7)
    triplets_df = replace(MINER, **blocks).mine(
        table(spark, rows, EMBEDDING_SCHEMA), expr("vec_id % 6 = 0")
    )
    expected = reference_triplets(rows, lambda vec_id: vec_id % 6 == 0)
    assert collect_multiset(triplets_df) == expected and len(expected) == 150 * 5 * 10
    assert not any(
        join in get_physical_plan(triplets_df)
        for join in ("Cartesian", "NestedLoop", "Broadcast")
    )


def test_ties_break_by_smallest_id_on_skewed_data(spark, either_plan):
    rng = random.Random(3)
    rows = [
        (vec_id, [float(rng.randint(-2, 3)) for _ in range(3)], vec_id % 4)
        for vec_id in range(1500)
    ]
    rows = [
        (vec_id, [1.0, 1.0, 0.0], 9) if vec_id % 3 == 0 else (vec_id, vector, label)
        for vec_id, vector, label in rows
    ]
    miner = HardNegativeMiner(
        positives=3,
        negatives=4,
        min_percent=50,
        max_percent=75,
        scale=1,
        block_rows=700,
    )
    triplets_df = miner.mine(
        table(spark, rng.sample(rows, len(rows)), EMBEDDING_SCHEMA),
        expr("vec_id % 50 = 0"),
    )
    assert collect_multiset(triplets_df) == reference_triplets(
        rows, lambda vec_id: vec_id % 50 == 0, miner
    )


def test_score_band_bounds_are_inclusive(spark):
    rows = [
        (0, [1.0], 0),
        (1, [100.0], 0),
        *((score, [float(score)], 1) for score in (29, 30, 90, 91)),
    ]
    triplets_df = HardNegativeMiner(scale=1).mine(
        table(spark, rows, EMBEDDING_SCHEMA), expr("vec_id = 0")
    )
    assert sorted(triplets_df.collect()) == [
        (0, 1, 1, 90, 100, 90),
        (0, 1, 2, 30, 100, 30),
    ]


def test_handles_edge_case_rows_duplicates_and_conflicting_columns(spark):
    rows = random_rows(60, 5, labels=3)
    rows += [
        (100, None, 1),
        (101, [0.5] * 5, None),
        (None, [0.5] * 5, 1),
        (102, [0.5, None], 1),
        (103, [math.nan], 1),
    ]
    rows += [
        (104, [-math.inf], 2),
        (105, [], 0),
        (106, [0.0] * 5, 1),
        (107, [0.4] * 19, 2),
        (108, [9e3, -4e3], 0),
    ]
    rows += [(109, [0.3] * 5, 77), *rows[:10], *[rows[3]] * 50]
    triplets_df = replace(MINER, block_rows=8).mine(
        with_conflicting_columns(table(spark, rows, EMBEDDING_SCHEMA)), lit(True)
    )
    assert collect_multiset(triplets_df) == reference_triplets(rows, lambda _: True)


def test_supports_string_ids_and_labels(spark):
    rows = [
        (f"doc {vec_id}", vector, f"topic {label}")
        for vec_id, vector, label in random_rows(80, 4, labels=30)
    ]
    miner = HardNegativeMiner(id_column="name", vector="v", label="topic")
    triplets_df = miner.mine(
        table(spark, rows, "name STRING, v ARRAY<DOUBLE>, topic STRING"), lit(True)
    )
    assert collect_multiset(triplets_df) == reference_triplets(rows, lambda _: True)


@pytest.mark.parametrize(
    ("rows", "anchors"),
    [([], "true"), ([(1, [], 1)], "true"), (random_rows(9, 2, 2), "NULL")],
)
def test_returns_no_rows_without_anchors_or_candidates(spark, rows, anchors):
    assert (
        MINER.mine(table(spark, rows, EMBEDDING_SCHEMA), expr(anchors)).collect() == []
    )


def test_rejects_int64_score_overflow_and_empty_band(spark):
    with pytest.raises(OverflowError, match="smaller scale"):
        MINER.mine(table(spark, [(0, [1e30], 0)], EMBEDDING_SCHEMA), lit(True))
    with pytest.raises(OverflowError, match="smaller scale"):
        build_subset_sum_tables(np.full((1, 8), 2**40), planes=42)
    with pytest.raises(ValueError, match="band"):
        HardNegativeMiner(min_percent=90, max_percent=30)
