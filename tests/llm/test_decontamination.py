"""Tests for greedy string tiling against a cubic-time reference, and for detection of injected benchmark items."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabwright.llm import seeds
from tabwright.llm.decontamination import Decontaminator
from tabwright.llm.queries import contamination_verdicts
from tabwright.llm.seeds import SeedIndex, normalize_words
from tabwright.llm.tables import read_corpus
from tabwright.llm.tiling import RollingHash, greedy_tiles
from tests.llm.support import (
    collect_multiset,
    documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
CODE_SEQUENCES = st.lists(st.integers(1, 3), max_size=25)


def reference_tiles(pattern, text, min_match):
    pattern = list(pattern)
    text = list(text)
    tiles = []
    for length in range(len(pattern), min_match - 1, -1):
        for pattern_start in range(len(pattern) - length + 1):
            for text_start in range(len(text) - length + 1):
                if (
                    pattern[pattern_start : pattern_start + length]
                    == text[text_start : text_start + length]
                ):
                    tiles.append((pattern_start, text_start, length))
                    (
                        pattern[pattern_start : pattern_start + length],
                        text[text_start : text_start + length],
                    ) = [-1] * length, [-2] * length
    return tiles


def make_hashed(codes):
    return RollingHash(np.array(codes, np.uint32))


@given(CODE_SEQUENCES, CODE_SEQUENCES, st.integers(1, 4))
def test_greedy_tiles_match_reference(pattern, text, min_match):
    assert greedy_tiles(
        make_hashed(pattern), make_hashed(text), min_match
    ) == reference_tiles(pattern, text, min_match)


def test_hash_collisions_do_not_create_false_tiles():
    # A Thue-Morse sequence and its complement collide under every polynomial hash modulo 2 ** 64.
    sequence, complement = (
        [1 + (i.bit_count() + flip) % 2 for i in range(2048)] for flip in (0, 1)
    )
    assert make_hashed(sequence).windows(2048) == make_hashed(complement).windows(2048)
    assert greedy_tiles(make_hashed(sequence), make_hashed(complement), 1024) == [
        (0, 1024, 1024),
        (1024, 0, 1024),
    ]


@given(st.lists(CODE_SEQUENCES, max_size=4), CODE_SEQUENCES)
def test_seed_index_has_no_false_negatives(items, text):
    def to_text(codes):
        return " ".join(map(str, codes))

    coverages = [
        sum(tile[2] for tile in reference_tiles(item, text, 3)) / max(len(item), 1)
        for item in items
    ]
    matches = SeedIndex(list(enumerate(map(to_text, items))), 3, 0.5).matches(
        normalize_words(to_text(text))
    )
    assert [match[:2] for match in matches] == [
        (i, coverage) for i, coverage in enumerate(coverages) if coverage >= 0.5
    ]


def test_pruning_frequent_seeds_has_no_false_negatives():
    rng = random.Random(8)
    for _ in range(30):
        text, *items = (
            rng.choices("123", [5, 2, 1], k=rng.randint(1, 30)) for _ in range(40)
        )
        covered_lengths = [
            sum(tile[2] for tile in reference_tiles(item, text, 3)) for item in items
        ]
        expected = [
            i
            for i, item in enumerate(items)
            if covered_lengths[i] >= max(len(item) / 2, min(len(item), 8))
        ]
        index = SeedIndex(list(enumerate(map(" ".join, items))), 3, 0.5, 8)
        assert [match.item_id for match in index.matches(text)] == expected


def test_phrase_shared_by_all_items_yields_no_candidates(monkeypatch):
    phrase = "which of the following is true"
    tiling_calls = []
    index = SeedIndex(
        [(i, f"{phrase} {random_text(i, 12)}") for i in range(5000)], 4, 0.5, 8
    )
    assert (
        len(index._shared_places(RollingHash(index._encode(normalize_words(phrase)))))
        == 0
    )
    monkeypatch.setattr(
        seeds,
        "greedy_tiles",
        lambda *args: tiling_calls.append(args) or greedy_tiles(*args),
    )
    doc_words = [*phrase.split(), "gap", *random_text(77, 12).split()[-4:]]
    assert [match[:2] for match in index.matches(doc_words)] == [(77, 10 / 18)] and len(
        tiling_calls
    ) == 1


def test_short_items_require_full_match(spark):
    benchmark = table(
        spark,
        [(1, "What is the capital of France?"), (2, "Define ordinal collapse")],
        BENCHMARK_SCHEMA,
    )
    texts = [
        "what is the capital gain on a house sale",
        "So what is the capital of France",
    ]
    texts += ["1. Define ordinal collapse.", "define ordinal numbers"]
    matches = Decontaminator().matches(documents(spark, texts), benchmark)
    assert collect_multiset(matches.select("doc_id", "item_id", "coverage")) == {
        (1, 1, 1.0): 1,
        (2, 2, 1.0): 1,
    }


@pytest.mark.parametrize("block_chars", [1 << 20, 300])
def test_flags_injected_items_and_keeps_clean_documents(
    spark, block_chars, either_plan
):
    sentences = [random_text(i, 8) for i in range(5)]
    item = ". ".join(sentences)
    second_item = random_text("second", 20)
    edited_item = " ".join(
        "other" if i % 10 == 9 else word for i, word in enumerate(item.split())
    )
    items = [
        (1, item),
        (1, item),
        (2, second_item),
        (3, second_item),
        (None, "天地玄黄宇宙洪荒"),
        (4, None),
        (5, "too short"),
    ]
    texts = {
        0: f"{random_text('a', 100_000)} {item.upper()}",
        1: " filler, ".join(random.Random(1).sample(sentences, 5)),
        2: edited_item,
        3: second_item,
        4: "曰天地玄黄，宇宙洪荒。",
        5: f"{sentences[0]} " * 1000,
        6: None,
        7: "",
        8: "too short",
    }
    rows = [
        *texts.items(),
        (3, second_item),
        (3, "clean"),
        (None, item),
        (None, "clean"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = table(spark, items, BENCHMARK_SCHEMA)
    decontaminator = Decontaminator(block_chars=block_chars)
    assert collect_multiset(
        decontaminator.verdicts(docs, benchmark)
        .filter("contaminated")
        .drop("contaminated")
    ) == {
        (0, 1, 1, 1.0): 1,
        (1, 1, 1, 1.0): 1,
        (2, 1, 1, 0.9): 1,
        (3, 2, 2, 1.0): 2,
        (4, 1, None, 1.0): 1,
        (None, 1, 1, 1.0): 1,
    }
    assert collect_multiset(decontaminator.keep(docs, benchmark)) == collect_multiset(
        docs.filter("doc_id > 4 OR text = 'clean'")
    )


def test_tiles_report_match_offsets(spark):
    docs = documents(spark, ["x e f g h i y a b c d"])
    benchmark = table(spark, [(7, "a b c d e f g h i")], BENCHMARK_SCHEMA)
    assert Decontaminator().matches(docs, benchmark).collect() == [
        (0, 7, 1.0, [(4, 1, 5), (0, 7, 4)])
    ]
    assert Decontaminator().keep(docs, benchmark.limit(0)).count() == 1
    assert Decontaminator().verdicts(docs.limit(0), benchmark).isEmpty()


@pytest.mark.parametrize("result", ["matches", "verdicts", "keep"])
def test_plan_has_one_scan_one_udf_and_no_shuffle(spark, small_dir, result):
    docs, benchmark = (
        read_corpus(spark, small_dir, name) for name in ("documents", "benchmark")
    )
    plan = get_physical_plan(getattr(Decontaminator(), result)(docs, benchmark))
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    assert ("source" in plan) == (result == "keep")


def test_job_flags_documents_containing_benchmark_items(spark, medium_dir):
    docs, items = (
        read_corpus(spark, medium_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected_ids = {
        doc.doc_id for doc in docs if any(item.text in doc.text for item in items)
    }
    verdicts = contamination_verdicts(spark, medium_dir).collect()
    flagged_ids = {row.doc_id for row in verdicts if row.contaminated}
    assert len(verdicts) == len(docs)
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids - expected_ids) <= len(docs) // 200
    )
