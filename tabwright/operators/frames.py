"""DataFrame helpers for selecting, casting, combining, profiling and previewing columns and rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, desc, expr, row_number
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from tabwright.functions import sqltext

ORIGINS = ("train", "test")


def select_named(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns by name, including names that contain dots or start with a digit."""
    return df.selectExpr(*map(sqltext.name, columns))


def _columns_of_type(df: DataFrame, *types: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the columns scaled as numeric features (numeric and boolean), in schema order."""
    return _columns_of_type(df, NumericType, BooleanType)


def text_columns(df: DataFrame) -> list[str]:
    """Return the columns encoded as categorical features (strings), in schema order."""
    return _columns_of_type(df, StringType)


def select_numeric(df: DataFrame) -> DataFrame:
    """Select only the numeric and boolean columns."""
    return select_named(df, numeric_columns(df))


def select_by_position(df: DataFrame, positions: slice | Sequence[int]) -> DataFrame:
    """Select columns by slice or index; negative indices count from the end."""
    columns = df.columns
    selected = (
        columns[positions]
        if isinstance(positions, slice)
        else [columns[index] for index in positions]
    )
    return select_named(df, selected)


def feature_label_split(
    df: DataFrame, label: str, key: str = "row_id"
) -> tuple[DataFrame, DataFrame]:
    """Return separate feature and label DataFrames. Both keep ``key`` for joining, since rows are unordered."""
    return df.drop(label), select_named(df, [key, label])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given SQL types."""
    return df.withColumns(
        {
            col: expr(f"CAST({sqltext.name(col)} AS {dtype})")
            for col, dtype in types.items()
        }
    )


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Apply SQL expressions like ``withColumns``: replace existing columns in place and append new ones."""
    if expressions.keys().isdisjoint(df.columns):
        return df.selectExpr(
            "*", *(f"{sql} AS {sqltext.name(col)}" for col, sql in expressions.items())
        )
    return df.withColumns({col: expr(sql) for col, sql in expressions.items()})


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, the only missing value that aggregates skip."""
    float_cols = _columns_of_type(df, FloatType, DoubleType)
    return replace_columns(
        df, {col: sqltext.finite(sqltext.name(col)) for col in float_cols}
    )


def fill_missing(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace null and NaN with ``value``. After standardisation, filling with 0 imputes the mean."""
    return df.fillna(value, [sqltext.name(col) for col in cols])


def assemble_features(
    df: DataFrame, cols: Sequence[str], output: str = "features"
) -> DataFrame:
    """Add a float array column containing the given columns in order."""
    return df.withColumn(
        output,
        expr(sqltext.array((f"float({sqltext.name(c)})" for c in cols), "FLOAT")),
    )


def union_with_origin(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union two DataFrames by column name so they share one encoding; ``origin`` records each row's source.

    Missing columns are filled with null. A column that is a string in either input is a string in the result.
    """
    string_cols = {*text_columns(train), *text_columns(test)}
    tagged_dfs = []
    for origin, df in zip(ORIGINS, (train, test)):
        casts = {col: "STRING" for col in numeric_columns(df) if col in string_cols}
        tagged_dfs.append(
            (cast_columns(df, casts) if casts else df).selectExpr(
                f"'{origin}' AS origin", "*"
            )
        )
    return tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True)


def split_by_origin(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`union_with_origin` back into training and test rows."""
    train, test = (
        df.filter(f"origin = '{origin}'").drop("origin") for origin in ORIGINS
    )
    return train, test


def attach_predictions(df: DataFrame, predictions: DataFrame, key: str) -> DataFrame:
    """Left join predictions on a unique key. Rows without a prediction get null."""
    return df.join(predictions, key, "left")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Skip the shuffle if it has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key)
    )


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_by``. Null keys compare equal.

    ``order_by`` must be non-null and unique. Partial aggregation removes each task's duplicates before
    the shuffle, so a heavily duplicated key does not cause skew.
    """
    order_col = sqltext.name(order_by)
    value_cols = [
        sqltext.name(col) for col in df.columns if col not in keys and col != order_by
    ]
    agg_exprs = [
        f"min({order_col}) AS {order_col}",
        *(f"min_by({col}, {order_col}) AS {col}" for col in value_cols),
    ]
    return select_named(
        df.groupBy(*map(sqltext.name, keys)).agg(*map(expr, agg_exprs)), df.columns
    )


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Return the ``row_count`` of each non-null value, most frequent first."""
    quoted_col = sqltext.name(col)
    counts = (
        df.filter(f"{quoted_col} IS NOT NULL")
        .groupBy(quoted_col)
        .agg(expr("count(*) AS row_count"))
    )
    return counts.orderBy(desc("row_count"), quoted_col)


def table_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its index, kind and missing-value count, plus the table's shape."""
    string_cols = text_columns(df)
    float_cols = _columns_of_type(df, FloatType, DoubleType)
    profile_exprs = []
    for index, col in enumerate(df.columns):
        value_expr = (
            sqltext.finite(sqltext.name(col))
            if col in float_cols
            else sqltext.name(col)
        )
        kind = "text" if col in string_cols else "numeric"
        profile_exprs.append(
            f"struct({sqltext.text(col)} AS column_name, {index} AS column_no, '{kind}' AS column_kind, "
            f"count(*) AS row_count, {len(df.columns)} AS column_count, "
            f"count(*) - count({value_expr}) AS missing_count)"
        )
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS columns").selectExpr(
        "inline(columns)"
    )


def slice_rows(
    df: DataFrame,
    start: int | None,
    stop: int | None,
    order_by: Sequence[str],
    total: int | None = None,
) -> DataFrame:
    """Preview rows ``[start:stop]`` in the given order, with their 0-based ``row_index``.

    Bounds follow Python slice semantics. A negative bound or open ``stop`` needs the row count, which is
    computed unless ``total`` is given. Each task keeps only the top rows needed to cover the slice,
    sorting from the nearer end of the table; to paginate through the middle, use ``ranking.with_row_index``.
    """
    if total is None and (stop is None or stop < 0 or (start or 0) < 0):
        total = df.count()
    start, stop = (
        (start or 0, stop) if total is None else slice(start, stop).indices(total)[:2]
    )
    if total is None or stop <= total - start:
        order = [asc(col) for col in order_by]
        limit = stop
        index_expr = "_place - 1"
    else:
        order = [desc(col) for col in order_by]
        limit = total - start
        index_expr = f"{total} - _place"
    top_df = (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("_place", row_number().over(Window.orderBy(*order)))
    )
    indexed_df = top_df.selectExpr(
        f"bigint({index_expr}) AS row_index", "* EXCEPT (_place)"
    )
    return indexed_df.filter(f"row_index >= {start} AND row_index < {stop}").orderBy(
        "row_index"
    )


def head_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows, with their ``row_index``."""
    return slice_rows(df, 0, n, order_by)


def tail_rows(
    df: DataFrame, n: int, order_by: Sequence[str], total: int | None = None
) -> DataFrame:
    """Return the last ``n`` rows in ascending order, with their ``row_index``."""
    return slice_rows(df, -n, None if n else 0, order_by, total)
