"""Text and row expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
    xxhash64,
)

from tabwright.functions import sqltext

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def named(column: str) -> Column:
    """Reference a column by its literal name, which may contain dots or spaces."""
    return col(sqltext.name(column))


def null_to_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(named(column).cast("string"), lit(""))


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return size(words(text)).cast("bigint")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a composite key that also distinguishes rows with null or duplicate ids. It sorts by id, nulls last."""
    digest = xxhash64(*map(named, content_columns))
    return struct(
        named(id_column).isNull().alias("no_id"),
        named(id_column).alias("id"),
        digest.alias("digest"),
    )


def row_digest(df: DataFrame) -> Column:
    """Hash all columns for use as a deterministic tie-breaker. Nested types are cast to string first."""
    return xxhash64(
        *(
            named(name).cast("string") if "<" in dtype else named(name)
            for name, dtype in df.dtypes
        )
    )


def pack_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that their names cannot collide with ``temp_columns``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, which replace any input columns of the same name."""
    replaced_names = {name.lower() for name in extra_columns}
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *(col("row").getField(name).alias(name) for name in input_columns),
        *extra_columns,
    )
