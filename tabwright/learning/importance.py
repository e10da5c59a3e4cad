"""Permutation importance (Breiman, 2001): the increase in a regressor's error when a feature is permuted across rows.

A single shuffle pairs every row with a random donor row. All features are then evaluated in one pass: each row is
scored once unchanged and once per feature with the donor's value substituted. Those tasks emit only aggregated errors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, first, lead, struct

from tabwright.functions import sqltext
from tabwright.learning.model import Model, predict_value
from tabwright.operators.bounded import create_small_df
from tabwright.operators.splits import SEED, draw

RING_ROWS = 4096
_REPORT_COLUMNS = {"feature": "STRING", "row_count": "BIGINT"}
_REPORT_COLUMNS |= dict.fromkeys(("error", "shuffled_error", "increase"), "DOUBLE")
_BASELINE_INDEX = -1


def with_permuted_values(
    df: DataFrame, cols: Sequence[str], key: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Add a ``_donor`` struct column with the ``cols`` of another row. Every row is a donor exactly once.

    Rows are hashed by the unique ``key`` into buckets of about :data:`RING_ROWS` rows. Within a bucket, each row takes
    the next row's values, wrapping around at the end, so a row alone in its bucket is its own donor. The pairing is
    therefore independent of both the column values and the partitioning.
    """
    bucket_expr = f"pmod({draw(key, 'ring', seed)}, {df.count() // RING_ROWS + 1})"
    window = Window.partitionBy(expr(bucket_expr)).orderBy(
        expr(draw(key, "seat", seed))
    )
    donor_values = struct(*map(sqltext.name, cols))
    return df.withColumn(
        "_donor",
        coalesce(lead(donor_values).over(window), first(donor_values).over(window)),
    )


def permutation_importance(
    model: Model,
    df: DataFrame,
    label: str,
    metric: Callable[[str, str], Column],
    key: str = "row_id",
    seed: int = SEED,
) -> DataFrame:
    """Return the ``row_count``, baseline ``error``, ``shuffled_error`` and error ``increase`` for each ``feature``.

    ``metric`` aggregates the label and prediction columns, like the functions in ``functions.metrics``. All one-hot
    inputs of a categorical feature are permuted together, and nulls are permuted like any other value. An empty input
    returns an empty DataFrame.
    """
    feature_cols = list(
        dict.fromkeys([*model.features.scaler.fields, *model.features.encoder.places])
    )
    paired_df = with_permuted_values(df, feature_cols, key, seed)
    exploded_df = paired_df.withColumn(
        "_shuffled",
        expr(f"explode(sequence({_BASELINE_INDEX}, {len(feature_cols) - 1}))"),
    )
    indexed_cols = enumerate(map(sqltext.name, feature_cols))
    feature_exprs = (
        f"if(_shuffled = {idx}, _donor.{name}, {name}) AS {name}"
        for idx, name in indexed_cols
    )
    permuted_df = exploded_df.selectExpr(
        "_shuffled", f"{sqltext.name(label)} AS _label", *feature_exprs
    )
    scored_df = predict_value(model, permuted_df, "_output")
    metric_rows = (
        scored_df.groupBy("_shuffled")
        .agg(F.count("_output"), metric("_label", "_output"))
        .collect()
    )
    baseline_error = next(
        (error for idx, _, error in metric_rows if idx == _BASELINE_INDEX), None
    )
    rows = (
        (
            feature_cols[idx],
            count,
            baseline_error,
            shuffled_error,
            (
                None
                if None in (baseline_error, shuffled_error)
                else shuffled_error - baseline_error
            ),
        )
        for idx, count, shuffled_error in sorted(metric_rows)
        if idx != _BASELINE_INDEX
    )
    return create_small_df(df.sparkSession, rows, _REPORT_COLUMNS)
