"""Detect and collapse periodic runs in text: spans in which the same word sequence repeats consecutively.

Such runs occur in both scraped spam and degenerate model output. Each text is processed within its input partition,
so there is no shuffle, and short texts are batched to share one dictionary of basic factors.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, coalesce, col, get, when

from tabwright.llm.basic_factors import MIN_REPEATS, find_runs
from tabwright.llm.columns import named, null_to_empty, pack_row, unpack_row

RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "STRUCT<runs: ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed: BINARY>"
_MAX_BATCH_BYTES = 1 << 19


def _encode_words(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer word IDs and each text's offset. Texts never share an ID, so a run cannot span two texts."""
    tokens = pc.ascii_split_whitespace(texts.view(pa.string()))
    is_nonempty = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_nonempty).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy()
    return text_indices * len(
        words.dictionary
    ) + words.indices.to_numpy(), np.searchsorted(
        text_indices, np.arange(len(texts) + 1)
    )


def _collapse_repeats(text: bytes, runs: np.ndarray) -> bytes:
    """Remove the words after each run's first period, along with their leading whitespace."""
    chars = np.frombuffer(text + b" ", np.uint8)
    is_whitespace = (chars == 32) | ((chars >= 9) & (chars <= 13))
    word_ends = np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1
    segments, offset = [], 0
    for repeat_start, repeat_end in sorted(
        (start + period, start + length) for start, length, period in runs.tolist()
    ):
        segments.append(text[offset : word_ends[repeat_start - 1]])
        offset = max(offset, word_ends[repeat_end - 1])
    return b"".join([*segments, text[offset:]])


def _detect_runs(
    texts: pa.BinaryArray, min_words: int, min_repeats: int
) -> pa.StructArray:
    """Return each text's runs and its collapsed form, which is null if the text has no runs."""
    word_ids, text_offsets = _encode_words(texts)
    runs = find_runs(word_ids, min_words, min_repeats)
    run_offsets = np.searchsorted(runs[:, 0], text_offsets)
    runs[:, 0] -= np.repeat(text_offsets[:-1], np.diff(run_offsets))
    collapsed = [None] * len(texts)
    for i in np.flatnonzero(np.diff(run_offsets)):
        collapsed[i] = _collapse_repeats(
            texts[i].as_py(), runs[run_offsets[i] : run_offsets[i + 1]]
        )
    runs_per_text = pa.ListArray.from_arrays(
        run_offsets.astype(np.int32),
        pa.StructArray.from_arrays(list(runs.T), RUN_FIELDS),
    )
    return pa.StructArray.from_arrays(
        [runs_per_text, pa.array(collapsed, pa.binary())], ["runs", "collapsed"]
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repeats, or null if there is none. Comparison is exact; ties go to the earliest."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)


@dataclass(frozen=True)
class PeriodicRunDetector:
    """Detect runs of at least ``min_words`` words whose smallest period repeats at least ``min_repeats`` times.

    The whole text is split on ASCII whitespace and words are compared exactly. Runs are maximal, extending as far as
    the period holds, and all are reported, including overlapping and nested ones. A text of ``n`` words needs
    ``O(n log n)`` memory in the worst case. Null, empty and blank texts have no runs and are left unchanged. Rows are
    processed independently, so duplicate rows get identical results, nulls in other columns have no effect, and
    empty input produces empty output.
    """

    min_words: int = 24
    min_repeats: int = MIN_REPEATS
    text: str = "text"

    def __post_init__(self):
        if self.min_repeats < MIN_REPEATS:
            raise ValueError(f"a run must repeat at least {MIN_REPEATS} times")

    def _found(self) -> Column:
        min_words = self.min_words
        min_repeats = self.min_repeats

        def periodic_runs(texts: pa.Array) -> pa.Array:
            texts = texts.cast(pa.binary())
            batch_ids = (
                np.cumsum(pc.binary_length(texts).to_numpy()) // _MAX_BATCH_BYTES
            )
            batch_ranges = pairwise(
                [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
            )
            return pa.concat_arrays(
                [
                    _detect_runs(texts[start:stop], min_words, min_repeats)
                    for start, stop in batch_ranges
                ]
            )

        # Mark the UDF nondeterministic so the optimizer does not inline it into downstream filters and run it twice.
        return arrow_udf(periodic_runs, _RESULT_SCHEMA).asNondeterministic()(
            null_to_empty(self.text).cast("binary")
        )

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Add ``runs`` and ``collapsed`` columns, replacing any existing columns with those names.

        Each run has a ``start``, ``length`` and ``period``, measured in words. Runs are sorted by start and period.
        ``collapsed`` is the text without the words after each run's first period. Other whitespace is preserved.
        """
        packed_df = pack_row(docs, found=self._found())
        collapsed = coalesce(
            col("found.collapsed").cast("string"), col("row")[self.text]
        )
        return unpack_row(
            packed_df.withColumns({"runs": col("found.runs"), "collapsed": collapsed}),
            "runs",
            "collapsed",
        )

    def collapse(self, docs: DataFrame) -> DataFrame:
        """Replace each text with its collapsed form, preserving all rows and columns."""
        return docs.withColumn(
            self.text,
            coalesce(self._found()["collapsed"].cast("string"), named(self.text)),
        )
