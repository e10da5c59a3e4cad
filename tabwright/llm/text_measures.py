"""Text metrics for quality filtering. All are per-row column expressions, so they require no shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tabwright.llm.columns import WORD_PATTERN, bind_once, words

CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
}
REPEAT_WINDOW = 5


def _count_characters(text: Column, character_class: str) -> Column:
    """Count matches by removing them and comparing lengths, since ``regexp_count`` allocates an object per match."""
    return length(text) - length(regexp_replace(text, character_class, ""))


def _repeated_window_starts(windows: Column) -> Column:
    """Return the ascending start offsets of duplicate windows. ``windows`` must be sorted so duplicates are adjacent."""

    def is_duplicate(window: Column, index: Column) -> Column:
        return (window.text == get(windows, index - 1).text) | (
            window.text == get(windows, index + 1).text
        )

    return sort_array(F.filter(windows, is_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words in repeated windows. The sort is skipped in the common case where all hashes are distinct."""

    def get_window(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WINDOW)]

    num_windows = size(tokens) - REPEAT_WINDOW + 1
    starts = sequence(lit(0), num_windows - 1)
    hashes = transform(starts, lambda start: xxhash64(*get_window(start)))
    windows = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_window(start)).alias("text"), start.alias("start")
        ),
    )
    exact_count = bind_once(
        bind_once(sort_array(windows), _repeated_window_starts), _count_covered_words
    )
    return (
        when(num_windows < 2, 0)
        .when(size(array_distinct(hashes)) == num_windows, 0)
        .otherwise(exact_count)
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts over the full text, which must be non-null. Runs in O(n log n) for n words.

    The fields are ``n_words``; ``word_chars`` (code points in words); ``n_symbols``, ``n_capitals`` and ``n_digits``;
    ``n_lines`` (lines containing a word); ``n_dup_lines`` (duplicates among those lines); ``n_repeat_words`` (words
    in a five-word window that occurs more than once); and ``n_stutters`` (words equal to the previous word).
    """

    def build_metrics(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            **{
                name: _count_characters(text, pattern)
                for name, pattern in CHARACTER_CLASSES.items()
            },
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_stutters": size(
                F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
            ),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        words(text),
        lambda tokens: bind_once(
            non_blank_lines, lambda lines: build_metrics(tokens, lines)
        ),
    )
