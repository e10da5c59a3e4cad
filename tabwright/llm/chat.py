"""Format conversations as training examples: rendered text, token ids and a loss mask.

Each conversation is rendered in full and encoded once, so its tokens match those the model sees at inference time.
The loss mask is built by searching the tokens' character offsets for the span of each turn.
"""

from __future__ import annotations

import functools
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
)
from tokenizers import Tokenizer

from tabwright.llm.columns import named, null_to_empty
from tabwright.llm.joins import adaptive_left_join
from tabwright.llm.tasks import WorkerCache, batch_by_size
from tabwright.llm.tokenizing import load_tokenizer, read_tokenizer_json
from tabwright.operators.bounded import TooLargeError
from tabwright.operators.ranking import with_row_index
from tabwright.workspace import materialize

MAX_WHOLE_BYTES = 8 << 20
_MAX_UNSPLIT_TURNS = 1 << 18
_CHARS_PER_BATCH = 1 << 20
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_EXAMPLE_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("input_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
    ]
)

Turn = tuple[str, str]
Span = tuple[int, int]


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``. Each marker is one token.

    Roles and texts are escaped so they cannot inject a marker or one of the ``reserved`` strings of other templates:
    a backslash is inserted after the first character of each occurrence, and existing backslashes are doubled.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        if any(
            len(token) < 2 or "\\" in token for token in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    @functools.cached_property
    def _unsafe(self) -> re.Pattern:
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in (*self.markers, *self.reserved)
        )
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        return self._unsafe.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[Span]]:
        """Return the rendered conversation and the character span of each turn's text within it."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.text_start
            body = self.escape(text)
            parts += [header, body, self.turn_end]
            spans.append((offset + len(header), offset + len(header) + len(body)))
            offset = spans[-1][1] + len(self.turn_end)
        return "".join(parts), spans

    def parse(self, rendered: str) -> list[Turn]:
        """Parse a rendered conversation back into turns. This is the inverse of :meth:`render`."""
        turns = (
            turn.removeprefix(self.turn_start)
            for turn in rendered.split(self.turn_end)[:-1]
        )
        return [
            tuple(map(self.unescape, turn.split(self.text_start))) for turn in turns
        ]

    def tokenizer(self, tokenizer_json: str) -> Tokenizer:
        """Load the tokenizer and register the markers as special tokens. New markers get the next free ids."""
        tokenizer = load_tokenizer(tokenizer_json)
        tokenizer.add_special_tokens(list(self.markers))
        return tokenizer


def span_mask(offsets: Sequence[Span], spans: Sequence[Span]) -> np.ndarray:
    """Return a mask of the tokens that overlap any span. Both inputs are sorted, so a span takes two binary searches."""
    mask = np.zeros(len(offsets), bool)
    for start, end in spans:
        first = bisect_right(offsets, start, key=itemgetter(1))
        stop = bisect_left(offsets, end, key=itemgetter(0))
        mask[first:stop] |= start < end
    return mask


@dataclass(frozen=True)
class _FormatTask:
    """A ``mapInArrow`` callable that renders and tokenizes conversations and builds their loss masks."""

    template: ChatTemplate
    tokenizer: WorkerCache[Tokenizer]
    loss_roles: tuple[str, ...]
    loss_on_end: bool

    def _example(self, turns: Sequence[Turn]) -> tuple:
        text, spans = self.template.render(turns)
        suffix_length = len(self.template.turn_end) if self.loss_on_end else 0
        loss_spans = [
            (start, end + suffix_length)
            for (role, _), (start, end) in zip(turns, spans)
            if role in self.loss_roles
        ]
        encoded = self.tokenizer.get().encode(text, add_special_tokens=False)
        return text, encoded.ids, span_mask(encoded.offsets, loss_spans)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("turns")
            chats = (
                [(turn["role"], turn["text"]) for turn in chat.as_py()]
                for chat in batch["turns"]
            )
            for examples in batch_by_size(
                map(self._example, chats),
                _CHARS_PER_BATCH,
                lambda example: len(example[0]),
            ):
                columns = [
                    *metadata[: len(examples)].columns,
                    *pa.array(examples, _EXAMPLE_TYPE).flatten(),
                ]
                yield pa.record_batch(
                    columns, metadata.column_names + _EXAMPLE_TYPE.names
                )
                metadata = metadata[len(examples) :]


@dataclass(frozen=True)
class ChatFormatter:
    """Formats a table of turns. The loss mask covers the texts of ``loss_roles``, and their end markers if ``loss_on_end``.

    Turns are sorted by number, nulls last, with ties broken by role and text. A null role or text is treated as empty,
    duplicate rows are kept as repeated turns, and rows with a null id form one conversation. Other columns are ignored,
    and empty input gives empty output.

    By default each conversation is one example, and one larger than :data:`MAX_WHOLE_BYTES` raises an error because no
    task could encode it. If ``max_turns`` or ``max_bytes`` is set, conversations over the limit are split into chunks
    at turn boundaries. The number of turns per chunk is fixed at as many as would fit if every turn were as large as
    the largest. Concatenating the chunks' texts, ids and masks gives those of the full conversation, but a chunk does
    not include earlier turns as context.
    """

    tokenizer_path: str
    template: ChatTemplate = ChatTemplate()
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False
    max_turns: int | None = None
    max_bytes: int | None = None

    def _pieces(self, turns: DataFrame) -> DataFrame:
        """Add each turn's chunk index (``piece``) and its conversation's chunk count (``pieces``)."""
        max_turns = self.max_turns or _MAX_UNSPLIT_TURNS
        max_bytes = self.max_bytes or MAX_WHOLE_BYTES
        turn_bytes = octet_length("turn.role") + octet_length("turn.text")
        turns_within_limit = greatest(
            floor(try_divide(lit(max_bytes), F.max(turn_bytes))), lit(1)
        )
        sizes_df = turns.groupBy("id").agg(
            count("*").alias("count"),
            F.sum(turn_bytes).alias("bytes"),
            least(turns_within_limit, lit(max_turns)).alias("per_piece"),
        )
        is_oversized = (col("count") > max_turns) | (col("bytes") > max_bytes)
        oversized_df = materialize(sizes_df.filter(is_oversized), "long-chats")
        unsplit_exprs = ("id", "turn", "0 AS piece", "1 AS pieces")
        if oversized_df.isEmpty():
            return turns.selectExpr(*unsplit_exprs)
        if not (self.max_turns or self.max_bytes):
            raise TooLargeError(
                f"no task can hold conversation {oversized_df.first().id}; set max_bytes to have it cut"
            )
        joined_df = adaptive_left_join(
            turns.withColumn("origin", spark_partition_id()),
            oversized_df,
            "id",
            spread=col("turn"),
        )
        sort_columns = [
            "id",
            "turn.unnumbered",
            "turn.number",
            "turn.role",
            "turn.text",
            "origin",
        ]
        ranked_df = with_row_index(
            joined_df.filter("count IS NOT NULL"), sort_columns, "rank"
        )
        first_ranks_df = materialize(
            ranked_df.groupBy("id").agg(F.min("rank").alias("first")), "first-turns"
        )
        split_df = adaptive_left_join(
            ranked_df, first_ranks_df, "id", spread=col("rank")
        ).selectExpr(
            "id",
            "turn",
            "int((rank - first) DIV per_piece)",
            "int(ceil(count / per_piece))",
        )
        return (
            joined_df.filter("count IS NULL").selectExpr(*unsplit_exprs).union(split_df)
        )

    def format(
        self,
        turns: DataFrame,
        id_column: str = "conv_id",
        number: str = "turn",
        role: str = "role",
        text: str = "text",
    ) -> DataFrame:
        """Return one row per conversation chunk: id, ``piece`` (0-based), ``pieces``, ``text``, ``input_ids``, ``loss_mask``."""
        tokenizer_json = read_tokenizer_json(self.tokenizer_path)
        special_tokens = [
            token["content"]
            for token in json.loads(tokenizer_json).get("added_tokens", ())
            if token["special"]
        ]
        template = replace(
            self.template, reserved=(*self.template.reserved, *special_tokens)
        )
        tokenizer = WorkerCache(turns.sparkSession, tokenizer_json, template.tokenizer)
        task = _FormatTask(template, tokenizer, self.loss_roles, self.loss_on_end)
        turn_struct = struct(
            named(number).isNull().alias("unnumbered"),
            named(number).alias("number"),
            null_to_empty(role).alias("role"),
            null_to_empty(text).alias("text"),
        )
        chunked_df = self._pieces(
            turns.select(named(id_column).alias("id"), turn_struct.alias("turn"))
        )
        chats_df = chunked_df.groupBy("id", "piece", "pieces").agg(
            sort_array(collect_list("turn")).alias("turns")
        )
        columns_ddl = "piece INT, pieces INT, text STRING, input_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>"
        formatted_df = chats_df.mapInArrow(
            task, f"id {dict(chats_df.dtypes)['id']}, {columns_ddl}"
        )
        return formatted_df.withColumnRenamed("id", id_column)
