"""Test lossless round trips of offsets and token IDs."""

import math
import string
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabwright.llm import elias_fano, tokenizing
from tabwright.llm.queries import TOKENIZER, token_file_listing
from tabwright.llm.tables import read_corpus
from tabwright.llm.token_files import read_token_files, write_token_files
from tabwright.llm.tokenizing import (
    WordEncoder,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from tests.llm import support
from tests.llm.support import documents, random_text, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "\u2003",
    "\u0301",
    "e",
    "Σ",
    "İ",
    "'s",
    "^",
    "7",
    "𝒳",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module")
def word_encoder():
    return WordEncoder(read_tokenizer_json(resolve_tokenizer_path(TOKENIZER)), 1)


def reference_token_ids(tokenizer, text, end_id=1):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def encode_texts(encoder, texts):
    encoded = encoder.encode([text.encode() for text in texts])
    return [np.frombuffer(ids, f"<u{encoder.id_bytes}").tolist() for ids in encoded]


@given(
    st.lists(st.integers(0, 5) | st.integers(0, 2**40), min_size=1, max_size=40),
    st.integers(1, 30),
    st.data(),
)
def test_elias_fano_round_trips_any_offset_range(gaps, repeats, data):
    values = list(accumulate(gaps * repeats))
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    assert encoded.select(0, len(encoded)).tolist() == values
    assert encoded.select(start, stop).tolist() == values[start:stop]


def test_elias_fano_has_near_optimal_size_and_rejects_unsorted_input():
    values = np.random.default_rng(0).geometric(1 / 1000, 10_000).cumsum()
    assert (
        8 * len(elias_fano.encode(values)) / len(values)
        < math.log2(values[-1] / len(values)) + 2.3
    )
    with pytest.raises(ValueError):
        elias_fano.encode([2, 1])


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_encoder_matches_tokenizer(tokenizer, word_encoder, texts):
    assert encode_texts(word_encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_word_encoder_matches_tokenizer_on_unicode_and_punctuation(
    tokenizer, word_encoder
):
    texts = [f"{c} J{c} {c}{c}s x{c}." for c in map(chr, range(0x600))]
    texts += [
        f"It{punct}{suffix} <|endoftext{punct}{suffix}"
        for punct in string.punctuation
        for suffix in "s>.'"
    ]
    assert encode_texts(word_encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(
    tokenizer, word_encoder, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORD_BYTES", 100)
    for text in (random_text(1, 2000), random_text(2, 50), random_text(1, 2000)):
        assert encode_texts(word_encoder, [text]) == [
            reference_token_ids(tokenizer, text)
        ]


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError):
        WordEncoder(read_tokenizer_json(resolve_tokenizer_path("byte_bpe_50k.json")), 1)


def test_word_encoder_rejects_tokenizer_with_added_tokens(tokenizer):
    extended = Tokenizer.from_str(tokenizer.to_str())
    extended.add_tokens(["tabwright"])
    with pytest.raises(ValueError):
        WordEncoder(extended.to_str(), 1)


@pytest.mark.parametrize(("by_words", "end_id"), [(True, 1), (False, 70_000)])
def test_token_files_store_all_ids_in_document_order(
    spark, tmp_path, tokenizer, by_words, end_id, either_plan
):
    rows = [(97 * i % 300 - 100, random_text(i, i % 9)) for i in range(300)]
    rows += [
        (None, "last"),
        (5, None),
        (5, "twice"),
        (5, "twice"),
        (2**62, random_text(0, 20_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    output_dir = str(tmp_path)
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(TOKENIZER),
        end_id,
        by_words=by_words,
        segment_tokens=500,
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    expected = Counter(
        (doc_id, *reference_token_ids(tokenizer, text, end_id)) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in actual)
        == expected
    )
    assert (
        read_token_files(spark, output_dir, 55, 170).orderBy("start").collect()
        == actual[55:170]
    )


def test_duplicate_rows_are_encoded_across_multiple_tasks(spark, tmp_path):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "7L AS doc_id", "'a' AS text"
    )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            duplicates_df, str(tmp_path), resolve_tokenizer_path(TOKENIZER), 1
        )
    assert spark.read.parquet(f"{tmp_path}/parts").count() >= 4
    assert sorted(
        row.start for row in read_token_files(spark, str(tmp_path)).collect()
    ) == list(range(0, 8000, 2))


def test_empty_input_overwrites_existing_files(spark, tmp_path):
    for texts in (["earlier"], []):
        write_token_files(
            documents(spark, texts), str(tmp_path), resolve_tokenizer_path(TOKENIZER), 1
        )
        assert read_token_files(spark, str(tmp_path)).count() == len(texts)


def test_token_file_listing_matches_tokenizer(spark, small_dir, tokenizer):
    expected, start = [], 0
    for doc in read_corpus(spark, small_dir, "documents").orderBy("doc_id").collect():
        ids = np.array(reference_token_ids(tokenizer, doc.text), "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert token_file_listing(spark, small_dir).orderBy("doc_id").collect() == expected
