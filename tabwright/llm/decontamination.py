"""Detect benchmark items in training documents, even when their passages have been reordered or edited.

The benchmark is broadcast and hash-joined to the documents on seed n-grams, so documents are not shuffled and
frequent phrases cause no skew. Tiling runs only on pairs whose shared seeds can reach the coverage threshold.

A benchmark that exceeds the size limit is split into blocks, and the documents are scanned once per block.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    col,
    collect_set,
    explode,
    expr,
    inline,
)

from tabwright.llm.columns import null_to_empty, pack_row, row_key, unpack_row
from tabwright.llm.joins import adaptive_left_join
from tabwright.llm.seeds import Item, SeedIndex, normalize_words, build_seed_indexes
from tabwright.llm.tasks import WorkerCache, batch_by_size
from tabwright.workspace import materialize

# Per-item overhead added to the text length, which bounds the number of short items in a block.
_CHARS_PER_ITEM = 32
_TILES_TYPE = "ARRAY<STRUCT<item_word: INT, text_word: INT, words: INT>>"
_MATCHES_TYPE = (
    f"ARRAY<STRUCT<item_id: BIGINT, coverage: DOUBLE, tiles: {_TILES_TYPE}>>"
)
_TILE_ARROW_TYPE = pa.struct(
    [("item_word", pa.int32()), ("text_word", pa.int32()), ("words", pa.int32())]
)
_MATCH_ARROW_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("coverage", pa.float64()),
        ("tiles", pa.list_(_TILE_ARROW_TYPE)),
    ]
)


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[Item]]:
    """Yield the distinct items in one or more blocks. Only a single-item block can exceed ``block_chars``."""
    items = (
        benchmark.toDF("item_id", "text")
        .select(col("item_id").cast("bigint"), null_to_empty("text"))
        .distinct()
    )
    blocks = batch_by_size(
        map(tuple, items.toLocalIterator()),
        block_chars,
        lambda item: len(item[1]) + _CHARS_PER_ITEM,
    )
    yield next(blocks, [])
    yield from blocks


def _find_matches(index_cache: WorkerCache[list[SeedIndex]]) -> Column:
    """Return an array column of the matches between ``text`` and one benchmark block."""

    @arrow_udf(_MATCHES_TYPE)
    def match_texts(texts: pa.Array) -> pa.Array:
        indexes = index_cache.get()
        tokenized_texts = (normalize_words(text.as_py()) for text in texts)
        return pa.array(
            [
                [match for index in indexes for match in index.matches(words)]
                for words in tokenized_texts
            ],
            pa.list_(_MATCH_ARROW_TYPE),
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into later filters and evaluate it twice.
    return match_texts.asNondeterministic()("text")


@dataclass(frozen=True)
class Decontaminator:
    """Flags a document as contaminated if tiles of at least ``min_match`` words cover ``min_coverage`` of an item.

    Half of a short question may be just a common phrase, so the tiles must also cover ``min_words`` words, and
    shorter items must match in full. Items under ``min_item_words`` are too short to be evidence and never match.

    ``benchmark`` has two columns: an integer id and a text. The documents are fully scanned once per ``block_chars``
    of benchmark text. Null and empty texts never match. Duplicate items count once, and a null item id is reported
    as null. Duplicate documents and those with null or duplicate ids are each evaluated on their own text. With an
    empty benchmark every document is clean, and empty input produces empty output.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    id_column: str = "doc_id"
    text: str = "text"
    block_chars: int = 32 << 20
    min_words: int = 8
    min_item_words: int = 3

    def __post_init__(self):
        if (
            min(self.min_match, self.min_item_words) < 1
            or not 0 < self.min_coverage <= 1
        ):
            raise ValueError(
                "lengths must be positive, and min_coverage above 0 and at most 1"
            )

    def _with_matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Pack each row and add its ``matches``. Those of all but the last block are materialized and joined back."""
        packed_df = pack_row(
            docs, key=row_key(self.id_column, self.text), text=null_to_empty(self.text)
        )
        thresholds = (
            self.min_match,
            self.min_item_words,
            self.min_coverage,
            self.min_words,
        )

        def build_indexes(items: list[Item]) -> list[SeedIndex]:
            return build_seed_indexes(items, *thresholds)

        index_caches = (
            WorkerCache(docs.sparkSession, block, build_indexes)
            for block in _blocks(benchmark, self.block_chars)
        )
        index_cache, match_dfs = next(index_caches), []
        for next_cache in index_caches:
            block_matches = packed_df.select(
                "key", explode(_find_matches(index_cache)).alias("match")
            )
            match_dfs.append(materialize(block_matches, "matches"))
            index_cache.release()
            index_cache = next_cache
        packed_df = packed_df.withColumn("matches", _find_matches(index_cache)).drop(
            "text"
        )
        if not match_dfs:
            return packed_df
        previous_matches = (
            functools.reduce(DataFrame.union, match_dfs)
            .groupBy("key")
            .agg(collect_set("match").alias("earlier"))
        )
        joined_df = adaptive_left_join(
            packed_df, materialize(previous_matches, "matches"), "key"
        )
        return joined_df.withColumn(
            "matches", expr("if(earlier IS NULL, matches, concat(earlier, matches))")
        )

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document-item match with both ids, the ``coverage`` and the ``tiles`` (in words)."""
        return self._with_matches(docs, benchmark).select(
            col("key.id").alias(self.id_column), inline("matches")
        )

    def verdicts(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's id, ``contaminated``, ``n_items`` and best-covered item (lowest id on ties) or nulls."""
        matches_df = self._with_matches(docs, benchmark).withColumn(
            "coverage", array_max("matches.coverage")
        )
        return matches_df.select(
            col("key.id").alias(self.id_column),
            expr("size(matches) > 0 AS contaminated"),
            expr("bigint(size(array_distinct(matches.item_id))) AS n_items"),
            expr(
                "array_min(filter(matches, match -> match.coverage = coverage).item_id) AS item_id"
            ),
            "coverage",
        )

    def keep(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the uncontaminated rows, preserving all input columns regardless of their names."""
        return unpack_row(
            self._with_matches(docs, benchmark).filter("size(matches) = 0")
        )
