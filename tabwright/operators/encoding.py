"""One-hot encoding of the categorical levels observed in the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull

from tabwright.functions import sqltext
from tabwright.operators.bounded import (
    TooLargeError,
    collect_bounded,
    join_lookup,
    create_small_df,
)
from tabwright.operators.frames import numeric_columns, replace_columns, text_columns
from tabwright.operators.ranking import with_row_index

# Each level becomes one network input, so an encoder with more levels would be unusable.
MAX_LEVELS = 1_000_000
MAX_FIELD_BYTES = 128 << 20
# Spark's planning time is superlinear in the number of columns: seconds for a thousand, minutes at this limit.
MAX_NAMED_LEVELS = 20_000
# Fields with up to this many levels use an inline map lookup; larger ones use a join.
MAX_INLINE_LEVELS = 64
_JOIN_BYTES_PER_LEVEL = 64

ENCODER_COLUMNS = {"feature_index": "INT", "field": "STRING", "category": "STRING"}
NULL_CATEGORY_NAME = "nan"

Level = tuple[str, str | None]


def observed_categories(
    df: DataFrame,
    cols: Sequence[str],
    with_missing: bool = False,
    counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Find the distinct values of ``cols`` in one pass, as ``field``, ``field_no`` and a string ``category``.

    ``with_missing`` adds a null category to every field, whether or not it contains nulls. ``counts`` maps
    additional column names to SQL predicates; each column counts the level's rows that satisfy its predicate.
    """
    counts = counts or {"row_count": "true"}
    values = sqltext.array((f"string({sqltext.name(col)})" for col in cols), "STRING")
    flags = [f"{condition} AS {name}" for name, condition in counts.items()]
    rows = df.selectExpr(f"{values} AS texts", *flags)
    if with_missing:
        placeholder = df.sparkSession.range(0, 1, numPartitions=1)
        rows = rows.union(
            placeholder.selectExpr(
                f"array_repeat(string(NULL), {len(cols)})", *["false"] * len(counts)
            )
        )
    exploded = rows.selectExpr(*counts, "posexplode(texts) AS (field_no, category)")
    if not with_missing:
        exploded = exploded.filter("category IS NOT NULL")
    levels = exploded.groupBy("field_no", "category").agg(
        *(expr(f"count_if({name}) AS {name}") for name in counts)
    )
    return levels.selectExpr(
        f"{sqltext.array(map(sqltext.text, cols), 'STRING')}[field_no] AS field", "*"
    )


def _level_order(df: DataFrame, cols: Sequence[str]) -> list[Column | str]:
    """Return the sort keys for levels: fields in the given order, numbers by value, text by code point, nulls last."""
    numeric_cols = [col for col in numeric_columns(df) if col in cols]
    numeric_expr = f"if({sqltext.isin_expr('field', numeric_cols)}, category, NULL)"
    by_value = (
        [expr(f"try_cast({numeric_expr} AS {dtype})") for dtype in ("DOUBLE", "BIGINT")]
        if numeric_cols
        else []
    )
    return ["field_no", isnull("category"), *by_value, "category"]


def onehot_layout(
    df: DataFrame,
    cols: Sequence[str],
    first_index: int = 0,
    with_missing: bool = False,
    counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Assign a ``feature_index`` to each of the :func:`observed_categories`, with no limit on cardinality."""
    levels = with_row_index(
        observed_categories(df, cols, with_missing, counts), _level_order(df, cols)
    )
    return levels.selectExpr(
        f"int(row_index + {first_index:d}) AS feature_index",
        "* EXCEPT (row_index, field_no)",
    )


def _collect_levels(levels: DataFrame, order: Sequence[Column | str]) -> list[Level]:
    """Collect all levels in order, capping their count and each field's bytes before any text reaches the driver."""
    too_long_expr = f"sum(octet_length(category)) OVER (PARTITION BY field) > {MAX_FIELD_BYTES} AS too_long"
    flagged = (
        levels.limit(MAX_LEVELS + 1).selectExpr("*", too_long_expr).orderBy(*order)
    )
    bounded = flagged.selectExpr(
        "field", "if(too_long, NULL, category) AS category", "too_long"
    )
    rows = collect_bounded(bounded, MAX_LEVELS, "levels")
    if oversized_fields := {row.field for row in rows if row.too_long}:
        raise TooLargeError(
            f"the levels of {min(oversized_fields)} have more than {MAX_FIELD_BYTES:,} bytes"
        )
    return [(field, category) for field, category, _ in rows]


def index_column_name(field: str) -> str:
    """Return the name of the column that holds a field's feature index."""
    return f"{field}__index"


@dataclass(frozen=True)
class Encoder:
    """A fitted one-hot encoder with one indicator per ``(field, category)``, in the order of ``levels``.

    Values are matched to categories by their string representation, and null matches the null category.
    """

    levels: tuple[Level, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        cols: Sequence[str],
        drop_first: bool = False,
        with_missing: bool = False,
    ) -> Encoder:
        """Fit on all observed levels; ``drop_first`` drops the smallest level of each field."""
        levels = _collect_levels(
            observed_categories(df, cols, with_missing), _level_order(df, cols)
        )
        if drop_first:
            levels = [
                level
                for previous, level in zip(levels, levels[1:])
                if previous[0] == level[0]
            ]
        return cls(tuple(levels))

    @classmethod
    def from_table(cls, table: DataFrame) -> Encoder:
        """Load an encoder from a table produced by :meth:`to_table` or :func:`onehot_layout`."""
        return cls(
            tuple(_collect_levels(table.select(*ENCODER_COLUMNS), ["feature_index"]))
        )

    def to_table(self, spark: SparkSession, first_index: int = 0) -> DataFrame:
        """Serialize the encoder to a DataFrame with one row per indicator."""
        rows = ((index, *level) for index, level in enumerate(self.levels, first_index))
        return create_small_df(spark, rows, ENCODER_COLUMNS)

    @cached_property
    def places(self) -> dict[str, dict[str | None, int]]:
        """The 0-based index of each indicator, keyed by field and category."""
        indexes: dict[str, dict[str | None, int]] = {}
        for index, (field, category) in enumerate(self.levels):
            indexes.setdefault(field, {})[category] = index
        return indexes

    @property
    def names(self) -> list[str]:
        return [
            f"{field}_{NULL_CATEGORY_NAME if category is None else category}"
            for field, category in self.levels
        ]

    def locate(
        self, df: DataFrame, first_index: int = 0, fields: Sequence[str] = ()
    ) -> DataFrame:
        """Add a feature index column per field (see :func:`index_column_name`), null where no level matches.

        This is the sparse form of the encoding. ``fields`` lists fields that get a column even if the
        encoder has no levels for them.
        """
        index_exprs = {}
        for field in dict.fromkeys([*self.places, *fields]):
            indexes = {
                category: first_index + index
                for category, index in self.places.get(field, {}).items()
            }
            null_index = indexes.pop(None, "NULL")
            value = sqltext.name(field)
            index_col = index_column_name(field)
            if len(indexes) > MAX_INLINE_LEVELS:
                df = _join_feature_indexes(df.drop(index_col), field, indexes)
                lookup_expr = sqltext.name(index_col)
            elif indexes:
                pairs = ", ".join(
                    f"{sqltext.text(category)}, {index}"
                    for category, index in indexes.items()
                )
                lookup_expr = f"try_element_at(map({pairs}), string({value}))"
            else:
                lookup_expr = "NULL"
            index_exprs[index_col] = (
                f"int(if({value} IS NULL, {null_index}, {lookup_expr}))"
            )
        return replace_columns(df, index_exprs)

    def indicators_sql(self) -> str:
        """Build the SQL for all indicators as one float array, from the columns that :meth:`locate` adds.

        Each field's block is a slice of one constant array with a single 1, so the expression does not
        grow with the number of levels.
        """
        blocks, start = [sqltext.array((), "FLOAT")], 0
        for field, group in groupby(self.levels, key=itemgetter(0)):
            width = len(list(group))
            index_col = sqltext.name(index_column_name(field))
            template = f"concat(array_repeat(0F, {width}), array(1F), array_repeat(0F, {width}))"
            in_range = f"{index_col} BETWEEN {start} AND {start + width - 1}"
            blocks.append(
                f"slice({template}, if({in_range}, {start + width + 1} - {index_col}, 1), {width})"
            )
            start += width
        return f"concat({', '.join(blocks)})"

    def transform(self, df: DataFrame, cols: Sequence[str]) -> DataFrame:
        """Replace ``cols`` with named 0/1 columns appended to the DataFrame. Intended for low-cardinality fields.

        Spark column names are case-insensitive, so ``_`` is appended to any name that collides, ignoring case.
        """
        if len(self.levels) > MAX_NAMED_LEVELS:
            raise TooLargeError(
                f"more than {MAX_NAMED_LEVELS:,} indicator columns; use the sparse form, locate()"
            )
        columns = {col: sqltext.name(col) for col in df.columns if col not in cols}
        used_names = {col.lower() for col in columns}
        for (field, category), name in zip(self.levels, self.names):
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            columns[name] = (
                f"int(string({sqltext.name(field)}) <=> {sqltext.text(category)})"
            )
        return df.selectExpr(
            *(f"{sql} AS {sqltext.name(name)}" for name, sql in columns.items())
        )


def _join_feature_indexes(
    df: DataFrame, field: str, places: Mapping[str, int]
) -> DataFrame:
    lookup_df = create_small_df(
        df.sparkSession,
        places.items(),
        {"_category": "STRING", index_column_name(field): "INT"},
    )
    lookup_bytes = sum(
        len(category.encode()) + _JOIN_BYTES_PER_LEVEL for category in places
    )
    keyed = df.selectExpr("*", f"string({sqltext.name(field)}) AS _category")
    return join_lookup(keyed, lookup_df, "_category", lookup_bytes).drop("_category")


def onehot_drop_first(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One-hot encode ``cols`` as named indicator columns, dropping the smallest level of each."""
    return Encoder.fit(df, cols, drop_first=True).transform(df, cols)


def onehot_with_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One-hot encode ``cols`` (all text columns by default) as named indicator columns, including one for null."""
    cols = text_columns(df) if cols is None else cols
    return Encoder.fit(df, cols, with_missing=True).transform(df, cols)


def onehot_strict(
    df: DataFrame, cols: Sequence[str], encoder: Encoder | None = None
) -> DataFrame:
    """Add the sparse encoding of ``cols``, failing on any level unseen by the encoder."""
    checked_exprs = {}
    for col in cols:
        error_expr = f"raise_error(format_string('unseen level of %s: %s', {sqltext.text(col)}, {sqltext.name(col)}))"
        checked_exprs[index_column_name(col)] = (
            f"coalesce({sqltext.name(index_column_name(col))}, {error_expr})"
        )
    return replace_columns(
        (encoder or Encoder.fit(df, cols)).locate(df, fields=cols), checked_exprs
    )
