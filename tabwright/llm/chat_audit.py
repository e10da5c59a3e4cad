"""Audit formatted conversations to verify that turns are unchanged and the loss mask covers the right text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from tabwright.llm.chat import ChatFormatter
from tabwright.llm.tasks import WorkerCache, batch_by_size
from tabwright.llm.tokenizing import read_tokenizer_json
from tabwright.workspace import materialize

_CHARS_PER_BATCH = 1 << 20
_CHUNK_SCHEMA = pa.schema(
    dict.fromkeys(
        ("conv_id", "piece", "pieces", "n_turns", "formatted_chars"), pa.int64()
    )
    | dict.fromkeys(("turns", "loss"), pa.string())
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def _arrow_schema_to_ddl(schema: pa.Schema) -> str:
    return ", ".join(
        f"{field.name} {'BIGINT' if field.type == pa.int64() else 'STRING'}"
        for field in schema
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation incrementally. Hashing is order-dependent, so its chunks must arrive sorted."""
    for conv_id, chunks in groupby(
        (row.as_py() for row in _iter_rows(batches)), itemgetter("conv_id")
    ):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for chunk in chunks:
            turns_hash.update(chunk["turns"].encode())
            loss_hash.update(chunk["loss"].encode())
            n_turns = n_turns + chunk["n_turns"]
            loss_chars = loss_chars + len(chunk["loss"])
            formatted_chars += chunk["formatted_chars"]
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        yield pa.record_batch([[value] for value in values], schema=_DIGEST_SCHEMA)


def audit_chats(formatted_df: DataFrame, formatter: ChatFormatter) -> DataFrame:
    """Compute counts and SHA-256 digests per integer ``conv_id``, using only the output of ``formatter``.

    Turns are parsed from the text and hashed as role, newline, text, newline. The text selected by the loss mask
    is decoded from its token ids and unescaped, so it matches the input only if the tokenizer is lossless.
    A null id is treated as a regular conversation, and an all-false mask yields the digest of the empty string.
    Chunked conversations are reassembled, extra columns are ignored, and empty input produces empty output.
    """
    template = formatter.template
    tokenizer = WorkerCache(
        formatted_df.sparkSession,
        read_tokenizer_json(formatter.tokenizer_path),
        template.tokenizer,
    )

    def parse_row(row: pa.StructScalar) -> dict:
        text = row["text"].as_py()
        loss_ids = row["input_ids"].values.filter(row["loss_mask"].values)
        turns = template.parse(text)
        return {
            **{name: row[name].as_py() for name in ("conv_id", "piece", "pieces")},
            "n_turns": len(turns),
            "formatted_chars": len(text),
            "turns": "".join(f"{role}\n{content}\n" for role, content in turns),
            "loss": template.unescape(
                tokenizer.get().decode(
                    loss_ids.to_numpy().tolist(), skip_special_tokens=False
                )
            ),
        }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_size(
            map(parse_row, _iter_rows(batches)),
            _CHARS_PER_BATCH,
            itemgetter("formatted_chars"),
        ):
            yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)

    chunks = formatted_df.mapInArrow(
        parse_batches, _arrow_schema_to_ddl(_CHUNK_SCHEMA)
    ).selectExpr(
        "* EXCEPT (turns, loss)",
        "sha2(turns, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "if(pieces > 1, turns, NULL) AS turns",
        "if(pieces > 1, loss, NULL) AS loss",
    )
    chunks = materialize(chunks, "chat-digests")
    sorted_chunks = (
        chunks.filter("pieces > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
    )
    return (
        chunks.filter("pieces = 1")
        .select(_DIGEST_SCHEMA.names)
        .union(
            sorted_chunks.mapInArrow(_hash_chunks, _arrow_schema_to_ddl(_DIGEST_SCHEMA))
        )
    )
