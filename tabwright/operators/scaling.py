"""Means and standard deviations that can be stored and merged, and a standard scaler fitted from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from tabwright.functions import sqltext
from tabwright.operators.bounded import collect_bounded, create_small_df
from tabwright.operators.frames import replace_columns

MAX_FEATURES = 100_000
_RECENTER_THRESHOLD = 1e6
# Squaring huge values would overflow, so such features are scaled down before aggregation, with small values set to 0.
_HUGE = 1e100
_NOT_SMALL = 1e60
_LARGE_UNIT = 2.0**600

MOMENT_COLUMNS = {
    "feature": "STRING",
    "feature_index": "INT",
    **dict.fromkeys(("row_count", "present_count"), "BIGINT"),
    **dict.fromkeys(("mean", "deviation", "lowest", "highest"), "DOUBLE"),
}
SCALER_COLUMNS = {
    "feature_index": "INT",
    "field": "STRING",
    "center": "DOUBLE",
    "spread": "DOUBLE",
    "fill": "DOUBLE",
}


def partial_moments(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute mergeable statistics per group and feature in one pass. Non-finite values count as missing.

    ``deviation`` is the population standard deviation. Without ``by``, every feature has a row
    even if the input is empty.
    """
    values = sqltext.array((f"double({sqltext.name(col)})" for col in cols), "DOUBLE")
    rows = df.selectExpr(*by, f"{values} AS numbers", "true AS is_row")
    if not by:
        placeholder = df.sparkSession.range(0, 1, numPartitions=1)
        rows = rows.union(
            placeholder.selectExpr(f"array_repeat(double(NULL), {len(cols)})", "false")
        )
    exploded_df = rows.selectExpr(
        *by, "is_row", "posexplode(numbers) AS (feature_index, value)"
    )
    exploded_df = exploded_df.withColumn("value", expr(sqltext.finite("value")))

    def overflow_safe_agg(agg_func: str) -> str:
        scaled_agg = (
            f"{agg_func}(if(abs(value) < {_NOT_SMALL}, 0, value / {_LARGE_UNIT}))"
        )
        return f"if(greatest(max(value), -min(value)) < {_HUGE}, {agg_func}(value), {scaled_agg} * {_LARGE_UNIT})"

    agg_exprs = (
        "count_if(is_row) AS row_count",
        "count(value) AS present_count",
        f"if(min(value) = max(value), min(value), {overflow_safe_agg('avg')}) AS mean",
        f"{overflow_safe_agg('stddev_pop')} AS deviation",
        "min(value) AS lowest",
        "max(value) AS highest",
    )
    feature = (
        f"{sqltext.array(map(sqltext.text, cols), 'STRING')}[feature_index] AS feature"
    )
    return (
        exploded_df.groupBy(*by, "feature_index")
        .agg(*map(expr, agg_exprs))
        .selectExpr(feature, "*")
    )


def table_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute :func:`partial_moments` for a whole table, staying numerically stable for values far from 0.

    Running sums lose precision when a feature's range is tiny relative to its magnitude. If the first pass
    finds such a feature, a second pass recomputes it after subtracting its minimum.
    """

    def collect_moments(input_df: DataFrame) -> list[Row]:
        return collect_bounded(
            partial_moments(input_df, cols).select(*MOMENT_COLUMNS),
            len(cols),
            "features",
        )

    moments = collect_moments(df)
    offsets = {
        m.feature: m.lowest
        for m in moments
        if m.lowest and 0 < m.highest - m.lowest < abs(m.lowest) / _RECENTER_THRESHOLD
    }
    if not offsets:
        return create_small_df(df.sparkSession, moments, MOMENT_COLUMNS)
    shifted_df = replace_columns(
        df, {c: f"{sqltext.name(c)} - {sqltext.number(x)}" for c, x in offsets.items()}
    )
    moments = [m.asDict() for m in collect_moments(shifted_df)]
    for m in moments:
        if m["feature"] in offsets:
            m.update(
                {
                    stat: m[stat] + offsets[m["feature"]]
                    for stat in ("mean", "lowest", "highest")
                }
            )
    return create_small_df(
        df.sparkSession, (m.values() for m in moments), MOMENT_COLUMNS
    )


def merge_moments(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge the statistics of disjoint sets of rows into those of their union (Chan et al., 1979)."""
    keys = ["feature", *by, "feature_index"]
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    scale = f"if(max(greatest(highest, -lowest)) {window} < {_HUGE}, 1, {_LARGE_UNIT}) AS unit"
    pooled_mean = f"try_divide(sum(mean / unit * present_count) {window}, sum(present_count) {window}) AS pooled"
    sum_of_squares = (
        "sum(present_count * (pow(deviation / unit, 2) + pow(mean / unit - pooled, 2)))"
    )
    agg_exprs = (
        "sum(row_count) AS row_count",
        "sum(present_count) AS present_count",
        "if(min(lowest) = max(highest), min(lowest), max(pooled * unit)) AS mean",
        f"sqrt(try_divide({sum_of_squares}, sum(present_count))) * max(unit) AS deviation",
        "min(lowest) AS lowest",
        "max(highest) AS highest",
    )
    return (
        partials.selectExpr("*", scale)
        .selectExpr("*", pooled_mean)
        .groupBy(*keys)
        .agg(*map(expr, agg_exprs))
    )


def with_stddev(moments: DataFrame, ddof: int) -> DataFrame:
    """Add ``std`` with divisor ``n - ddof``. It is exactly 0 for a constant feature and null if ``n <= ddof``."""
    std = f"if(lowest = highest, 0D, deviation * sqrt(present_count / (present_count - {ddof:d})))"
    return moments.selectExpr("*", f"if(present_count > {ddof:d}, {std}, NULL) AS std")


def column_moments(df: DataFrame, cols: Sequence[str], ddof: int = 0) -> DataFrame:
    """Compute counts, ``mean`` and ``std`` per feature, skipping missing values."""
    return with_stddev(table_moments(df, cols), ddof)


class Scale(NamedTuple):
    """Scaling for one feature: ``(value - center) / spread``, or ``fill`` if any operand is missing."""

    field: str
    center: float | None
    spread: float | None
    fill: float | None = None

    @property
    def sql(self) -> str:
        value = sqltext.finite(sqltext.name(self.field))
        scaled = (
            f"({value} - {sqltext.number(self.center)}) / {sqltext.number(self.spread)}"
        )
        return (
            scaled
            if self.fill is None
            else f"coalesce({scaled}, {sqltext.number(self.fill)})"
        )


@dataclass(frozen=True)
class Scaler:
    """A fitted standard scaler, applied as a projection."""

    scales: tuple[Scale, ...]

    @classmethod
    def fit_population(cls, df: DataFrame, cols: Sequence[str]) -> Scaler:
        """Fit using the population standard deviation. Constant columns are only centred; nulls stay null."""
        return cls.of_population(column_moments(df, cols, ddof=0))

    @classmethod
    def of_population(cls, moments: DataFrame) -> Scaler:
        """Build the same scaler as :meth:`fit_population` from precomputed statistics."""
        return cls(
            tuple(
                Scale(field, mean, 1.0 if std == 0 else std)
                for field, mean, std in _collect_statistics(moments)
            )
        )

    @classmethod
    def fit_sample(
        cls, df: DataFrame, cols: Sequence[str], fill: float | None = None
    ) -> Scaler:
        """Fit using the sample standard deviation. Missing values and zero-variance columns map to ``fill``."""
        statistics = _collect_statistics(column_moments(df, cols, ddof=1))
        return cls(
            tuple(
                Scale(field, mean, std or None, fill) for field, mean, std in statistics
            )
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Scaler:
        """Load a scaler from a table produced by :meth:`to_table`."""
        rows = collect_bounded(
            table.select(*SCALER_COLUMNS), MAX_FEATURES, "scaled features"
        )
        return cls(tuple(Scale(*scale) for _, *scale in sorted(rows)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the scaler as one row per feature."""
        return create_small_df(
            spark,
            ((index, *scale) for index, scale in enumerate(self.scales)),
            SCALER_COLUMNS,
        )

    @property
    def fields(self) -> list[str]:
        return [scale.field for scale in self.scales]

    def array_sql(self, element_type: str) -> str:
        """Return a SQL expression for an array of all scaled values."""
        return sqltext.large_array_expr(
            (f"CAST({scale.sql} AS {element_type})" for scale in self.scales),
            element_type,
        )

    def transform(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Scale the columns in place, or add the scaled values as new columns if ``prefix`` is given."""
        return replace_columns(
            df, {prefix + scale.field: scale.sql for scale in self.scales}
        )


def _collect_statistics(
    moments: DataFrame,
) -> list[tuple[str, float | None, float | None]]:
    rows = collect_bounded(
        moments.select("feature_index", "feature", "mean", "std"),
        MAX_FEATURES,
        "features",
    )
    return [tuple(statistics) for _, *statistics in sorted(rows)]


def zscore_population(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Standardise columns using the population standard deviation; a constant column becomes 0."""
    return Scaler.fit_population(df, cols).transform(df)


def zscore_sample(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Standardise columns using the sample standard deviation; a constant column becomes null."""
    return Scaler.fit_sample(df, cols).transform(df)
