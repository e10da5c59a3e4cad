"""Tests for periodic run detection on synthetic text, against a brute-force search of every period and offset."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tabwright.llm.basic_factors import dictionary, find_runs
from tabwright.llm.periodic import PeriodicRunDetector, most_repeated_run
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan


def reference_runs(items, min_length=24, min_repeats=3):
    codes = np.unique(items, return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(items) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        ).tolist()
        for start, stop in zip(boundaries[::2], boundaries[1::2]):
            if stop + period - start >= max(min_length, min_repeats * period):
                min_period_by_span.setdefault((start, stop + period - start), period)
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_retained_words(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped_positions]


def find_runs_as_tuples(items, *thresholds):
    return list(map(tuple, find_runs(np.array(items, np.int64), *thresholds).tolist()))


def random_nested_repeats(rng, depth):
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 4))
    pattern = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in random_nested_repeats(rng, depth - 1)
    ]
    return (pattern * 6)[: rng.randint(len(pattern), 5 * len(pattern))] + rng.choices(
        range(4), k=rng.randint(0, 2)
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 1), max_size=80), st.integers(1, 9), st.integers(3, 4))
def test_find_runs_matches_reference_on_short_sequences(items, min_length, min_repeats):
    assert find_runs_as_tuples(items, min_length, min_repeats) == reference_runs(
        items, min_length, min_repeats
    )


def test_find_runs_matches_reference_on_nested_repeats():
    for seed in range(300):
        items = random_nested_repeats(random.Random(seed), depth=1 + seed % 4)
        assert find_runs_as_tuples(items, 1) == reference_runs(items, 1)


def test_find_runs_matches_reference_on_fibonacci_word():
    previous, word = [0], [0, 1]
    while len(word) < 4000:
        previous, word = word, word + previous
    assert (
        find_runs_as_tuples(word, 1) == reference_runs(word, 1)
        and len(find_runs_as_tuples(word, 1)) > 500
    )


@pytest.mark.parametrize("period", [1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 32, 33])
def test_run_requires_three_full_periods_at_any_offset(period):
    for offset in range(2 * period + 1):
        prefix = list(range(100, 100 + offset))
        run = list(range(period)) * 3
        assert (
            find_runs_as_tuples(prefix + run, 1) == [(offset, 3 * period, period)]
            and find_runs_as_tuples(prefix + run[:-1], 1) == []
        )


def test_candidate_periods_exclude_multiples_for_single_long_run():
    assert {
        period
        for level in dictionary(np.arange(100_000) % 5)
        for period in level.periods.tolist()
    } == {5}


def test_annotate_matches_reference(spark, either_plan):
    rng = random.Random(5)

    def render_text(symbols):
        return "".join(
            ["ha", "Ha", "hä \U0001f600", "x\x00"][symbol]
            + rng.choice(" \t\n\x0b\x0c\r")
            for symbol in symbols
        )

    texts = [render_text(random_nested_repeats(rng, 3)) for _ in range(40)] + [
        None,
        "",
        " \n ",
        "la " * 23,
        "la " * 23,
        "  la" * 24,
    ]
    annotated_df = PeriodicRunDetector().annotate(documents(spark, texts))
    assert (
        "Exchange" not in get_physical_plan(annotated_df)
        and get_physical_plan(annotated_df.filter("size(runs) > 0")).count("Python")
        == 1
    )
    for row, text in zip(annotated_df.orderBy("doc_id").collect(), texts, strict=True):
        runs = reference_runs(split_words(text))
        assert row.runs == runs and split_words(
            row.collapsed
        ) == reference_retained_words(split_words(text), runs)
        assert runs or row.collapsed == text


def test_collapse_preserves_whitespace_around_run(spark):
    docs_df = documents(
        spark, ["Title\n\n  " + "buy now! " * 20 + "\nThe end.\n", None]
    )
    collapsed_df = PeriodicRunDetector().collapse(docs_df)
    assert collapsed_df.columns == docs_df.columns
    assert [row.text for row in collapsed_df.orderBy("doc_id").collect()] == [
        "Title\n\n  buy now! \nThe end.\n",
        None,
    ]


def test_scans_long_text_without_truncation(spark):
    text = f"{random_text(1, 300_000)} | {(random_text(2, 40_000) + ' ') * 3}| {'no ' * 200_000}"
    rows = (
        PeriodicRunDetector()
        .annotate(documents(spark, ["short", text, "no " * 30]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.runs for row in rows] == [
        [],
        [(300_001, 120_000, 40_000), (420_002, 200_000, 1)],
        [(0, 30, 1)],
    ]
    assert (
        rows[1].collapsed
        == f"{random_text(1, 300_000)} | {random_text(2, 40_000)} | no "
    )


def test_most_repeated_run_breaks_ties_by_earliest_start(spark):
    docs_df = documents(spark, ["a b c " * 9 + "d e " * 12 + "f g h " * 12, "plain"])
    result_df = (
        PeriodicRunDetector()
        .annotate(docs_df)
        .orderBy("doc_id")
        .select(most_repeated_run(col("runs")))
    )
    assert [row[0] for row in result_df.collect()] == [(27, 24, 2), None]


def test_handles_null_ids_duplicates_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, "la " * 30)] * 2)
    ).selectExpr("*", "1 AS found", "2 AS runs")
    rows = PeriodicRunDetector().annotate(docs_df).collect()
    assert [(row.doc_id, row.found, row.runs, row.collapsed) for row in rows] == [
        (None, 1, [(0, 30, 1)], "la ")
    ] * 2
    assert all(rows[0][name] == "mine" for name in CONFLICTING_COLUMNS)
    assert (
        PeriodicRunDetector().annotate(docs_df.limit(0)).collect()
        == PeriodicRunDetector().collapse(docs_df.limit(0)).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least 3 times"):
        PeriodicRunDetector(min_repeats=2)
