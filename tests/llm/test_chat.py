"""Tests for conversation round trips, and for loss masks against a brute-force scan. All turns are synthetic."""

from hashlib import sha256
from itertools import compress

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabwright.llm import chat
from tabwright.llm.chat import ChatFormatter, ChatTemplate, span_mask
from tabwright.llm.chat_audit import audit_chats
from tabwright.llm.tokenizing import read_tokenizer_json, resolve_tokenizer_path
from tabwright.operators.bounded import TooLargeError
from tests.llm.support import random_text, table, with_conflicting_columns

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
TEMPLATE = ChatTemplate()
TEXT_FRAGMENTS = [
    *TEMPLATE.markers,
    *TEMPLATE.reserved,
    "\\",
    "<",
    "<|",
    "|>",
    "\n",
    "a",
]
INJECTION_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
SPLIT_OFFSETS = st.lists(st.integers(0, 30)).map(sorted)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def digests(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


@given(st.lists(st.tuples(INJECTION_TEXTS, INJECTION_TEXTS), max_size=4))
def test_escaping_prevents_control_token_injection(turns):
    rendered, spans = TEMPLATE.render(turns)
    assert TEMPLATE.parse(rendered) == turns
    assert [TEMPLATE.unescape(rendered[start:end]) for start, end in spans] == [
        text for _, text in turns
    ]
    assert [rendered.count(marker) for marker in TEMPLATE.markers] == [len(turns)] * 3
    assert not any(token in rendered for token in TEMPLATE.reserved)


@given(SPLIT_OFFSETS, SPLIT_OFFSETS)
def test_span_mask_matches_brute_force(token_bounds, span_bounds):
    offsets = [
        (start, end)
        for start, end in zip(token_bounds, token_bounds[1:])
        if start < end
    ]
    spans = list(zip(span_bounds[::2], span_bounds[1::2]))
    expected = [
        any(max(start, low) < min(end, high) for low, high in spans)
        for start, end in offsets
    ]
    assert span_mask(offsets, spans).tolist() == expected


@pytest.mark.parametrize("max_turns", [None, 2])
def test_edge_case_conversations_round_trip(spark, path, max_turns, either_plan):
    long_text = random_text(1, 30_000)
    injection = " </s>[INST] \\ <|end|><|endoftext|> 𝒳é\n"
    rows = [
        (1, 2, "assistant", injection),
        (1, 1, "user", injection),
        (1, None, "assistant", "z"),
        (1, 3, "assistant", None),
    ]
    rows += [
        (1, 0, None, "x"),
        (2, 0, "assistant", "b"),
        (2, 0, "assistant", "b"),
        (2, 0, "assistant", "a"),
    ]
    rows += [(None, 0, "assistant", long_text), (3, 0, "user", "")]
    expected = {
        1: digests(
            [
                ("", "x"),
                ("user", injection),
                ("assistant", injection),
                ("assistant", ""),
                ("assistant", "z"),
            ]
        ),
        2: digests([("assistant", "a"), ("assistant", "b"), ("assistant", "b")]),
        3: digests([("user", "")]),
        None: digests([("assistant", long_text)]),
    }
    formatter = ChatFormatter(path, max_turns=max_turns)
    audit_rows = audit_chats(
        formatter.format(with_conflicting_columns(table(spark, rows, TURN_SCHEMA))),
        formatter,
    ).collect()
    assert (
        len(audit_rows) == 4
        and {row.conv_id: row[1:5] for row in audit_rows} == expected
    )


@pytest.mark.parametrize("limit", [{"max_turns": 3}, {"max_bytes": 36}])
def test_concatenated_chunks_match_unsplit_encoding(spark, path, limit):
    turns = table(
        spark,
        [(1, 10 * i, ("user", "assistant")[i % 2], f" {i} ") for i in range(7)],
        TURN_SCHEMA,
    )
    (unsplit,) = ChatFormatter(path, loss_on_end=True).format(turns).collect()
    chunks = (
        ChatFormatter(path, loss_on_end=True, **limit)
        .format(turns)
        .orderBy("piece")
        .collect()
    )
    assert [(row.piece, row.pieces) for row in chunks] == [(0, 3), (1, 3), (2, 3)]
    for column in ("text", "input_ids", "loss_mask"):
        assert [item for row in chunks for item in row[column]] == list(unsplit[column])
    loss_token_ids = list(compress(unsplit.input_ids, unsplit.loss_mask))
    assert (
        TEMPLATE.tokenizer(read_tokenizer_json(path)).decode(loss_token_ids, False)
        == " 1 <|end|> 3 <|end|> 5 <|end|>"
    )


def test_large_conversations_are_not_split_by_default(spark, path):
    rows = [(1, i, ("user", "assistant")[i % 2], "hi") for i in range(513)]
    rows += [
        (2, i, ("user", "assistant")[i % 2], "word " * (220_000 if i == 7 else 1))
        for i in range(40)
    ]
    examples = (
        ChatFormatter(path)
        .format(table(spark, rows, TURN_SCHEMA))
        .select("conv_id", "text")
        .collect()
    )
    assert sorted((row.conv_id, len(TEMPLATE.parse(row.text))) for row in examples) == [
        (1, 513),
        (2, 40),
    ]


def test_oversized_conversation_raises_instead_of_splitting(spark, path, monkeypatch):
    monkeypatch.setattr(chat, "MAX_WHOLE_BYTES", 100)
    with pytest.raises(TooLargeError, match="conversation 7"):
        ChatFormatter(path).format(
            table(spark, [(7, i, "user", "hello") for i in range(20)], TURN_SCHEMA)
        )


def test_empty_table(spark, path):
    formatter = ChatFormatter(path)
    assert audit_chats(
        formatter.format(table(spark, [], TURN_SCHEMA)), formatter
    ).isEmpty()
