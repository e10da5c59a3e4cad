"""Tests for source mix targets and resampling against hand-computed cases and a reference implementation."""

import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tabwright.llm.columns import null_to_empty, word_count
from tabwright.llm.mixing import (
    mix,
    plan_mix,
    compute_source_sizes,
    with_cyclic_weights,
    with_weights,
)
from tabwright.llm.queries import source_mix, build_source_mix_plan
from tabwright.llm.tables import read_corpus
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_multiset,
    documents,
    table,
    with_conflicting_columns,
    split_words,
)

SOURCE_SCHEMA = "source STRING, source_size BIGINT, weight DOUBLE"


@pytest.mark.parametrize(
    ("sizes", "weights", "share", "targets"),
    [
        ((100, 100), (3, 1), 1.0, (150, 50)),
        # The second source exceeds its cap only after the first source's excess is redistributed.
        ((10, 100, 890), (5, 2, 1), 1.0, (30, 300, 670)),
        ((0, 50, 50), (5, None, 1), 1.0, (0, 0, 100)),
        ((10, 20), (1, 1), 9.0, (30, 60)),
        ((0, 0), (1, 1), 1.0, (0, 0)),
    ],
)
def test_plan_mix_computes_targets_and_rates(spark, sizes, weights, share, targets):
    plan_rows = (
        plan_mix(table(spark, zip("abc", sizes, weights), SOURCE_SCHEMA), share)
        .orderBy("source")
        .collect()
    )
    assert [row.target for row in plan_rows] == pytest.approx(targets)
    assert [row.rate * row.source_size for row in plan_rows] == pytest.approx(targets)


@pytest.mark.parametrize("weight", [-1.0, float("nan")])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError):
        plan_mix(table(spark, [("a", 1, weight)], SOURCE_SCHEMA))


def test_cyclic_weights_are_assigned_in_code_point_order(spark):
    sources = ["", "Z", "a", "ｚ", "𝒳", None]
    sizes_df = compute_source_sizes(
        table(spark, zip(reversed(sources)), "source STRING"), lit(None).cast("int")
    )
    weighted_df = with_cyclic_weights(sizes_df, (5, 2, 1))
    assert collect_multiset(weighted_df) == Counter(
        zip(sources, [0] * 6, [5, 2, 1] * 2)
    )


def test_explicit_weights_are_summed_and_joined_by_source(spark):
    sizes_df = table(
        spark,
        [("a", 1), (None, 2), ("unlisted", 3)],
        "source STRING, source_size BIGINT",
    )
    weights_df = table(
        spark,
        [("a", 1.0), ("a", 0.5), (None, 4.0), ("absent", 9.0)],
        "name STRING, share DOUBLE",
    )
    assert collect_multiset(with_weights(sizes_df, weights_df)) == {
        ("a", 1, 1.5): 1,
        (None, 2, 4.0): 1,
        ("unlisted", 3, None): 1,
    }


def test_copy_counts_match_sampling_rates_regardless_of_partitioning(
    spark, either_plan
):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "nullif(string(id % 4), '3') AS source"
    )
    plan_df = table(
        spark, [("0", 0.25), ("1", 2.0), (None, 2.5)], "source STRING, rate DOUBLE"
    )
    copy_counts = collect_multiset(mix(docs_df, plan_df))
    assert (
        copy_counts
        == collect_multiset(mix(docs_df.repartition(3), plan_df))
        != collect_multiset(mix(docs_df, plan_df, seed=1))
    )
    for source, expected_counts, rate in (
        ("0", {1}, 0.25),
        ("1", {2}, 2.0),
        (None, {2, 3}, 2.5),
        ("2", set(), 0),
    ):
        actual_counts = [
            count for (_, name), count in copy_counts.items() if name == source
        ]
        assert set(actual_counts) == expected_counts and sum(
            actual_counts
        ) / 10_000 == pytest.approx(rate, abs=0.02)


def reference_targets(sizes, weights, budget):
    targets = {}
    while remaining_sources := sizes.keys() - targets.keys():
        per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        capped = {
            source: 3 * sizes[source]
            for source in remaining_sources
            if per_weight * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {
            source: per_weight * weights[source] for source in remaining_sources
        }
    return targets


@pytest.mark.parametrize("share", [0.3, 1.0, 2.5])
def test_mix_matches_reference_on_random_corpus(spark, share):
    rng, sizes = random.Random(share), Counter()
    rows = [
        (i - 500, str(int(rng.paretovariate(0.8)) % 25), rng.randint(1, 300))
        for i in range(1500)
    ]
    for _, source, size in rows:
        sizes[source] += size
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = reference_targets(sizes, weights, share * sizes.total())
    expected = Counter()
    for row in rows:
        base_copies, fraction = divmod(targets[row[1]] / sizes[row[1]], 1)
        id_hash = xxhash.xxh64_intdigest(
            row[0].to_bytes(8, "little", signed=True),
            xxhash.xxh64_intdigest(b"mix 42", 42),
        )
        expected[row] = int(base_copies) + (id_hash / 2**64 < fraction)
    docs_df = table(spark, rows, "doc_id BIGINT, source STRING, size BIGINT")
    plan_df = plan_mix(
        with_cyclic_weights(compute_source_sizes(docs_df, col("size")), (5, 2, 1)),
        share,
    )
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(targets)
    assert collect_multiset(mix(docs_df, plan_df)) == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "en", "a"),
        (1, "a b", "en", "a"),
        (None, None, None, "a"),
        (2, "w " * 100_000, None, None),
    ]
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)).withColumn(
        "copy", lit("mine")
    )
    plan_df = build_source_mix_plan(docs_df, word_count(null_to_empty("text")))
    assert collect_multiset(plan_df.select("source", "target")) == {
        ("a", 12): 1,
        (None, 99_992): 1,
    }
    tripled = {
        row: 3 * count
        for row, count in collect_multiset(docs_df.where("source = 'a'")).items()
    }
    assert collect_multiset(mix(docs_df, plan_df).where("source = 'a'")) == tripled
    assert collect_multiset(
        mix(docs_df, plan_df, numbered=True).where("source = 'a'").select("copy")
    ) == {(0,): 3, (1,): 3, (2,): 3}
    empty_df = documents(spark, [])
    assert mix(empty_df, build_source_mix_plan(empty_df, lit(1))).isEmpty()


def test_source_mix_is_within_tolerance_of_targets(spark, medium_dir):
    texts = dict(
        read_corpus(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    report = source_mix(spark, medium_dir).toPandas()
    assert dict(zip(report.doc_id, report["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    assert (report.taken <= 3 * report["size"]).all()
    assert report.groupby("source").target.first().sum() == pytest.approx(
        report["size"].sum()
    )
    for _, group in report.groupby("source"):
        max_stddev = ((group["size"] ** 2).sum() / 4) ** 0.5
        assert abs(group.taken.sum() - group.target.iloc[0]) < 4 * max_stddev
