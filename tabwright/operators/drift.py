"""Measure feature drift between new data and the data a scaler and encoder were fitted on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabwright.operators.encoding import observed_categories
from tabwright.operators.features import Features
from tabwright.operators.scaling import column_moments

DRIFT_COLUMNS = {
    **dict.fromkeys(("mean_shift", "spread_ratio"), "DOUBLE"),
    **dict.fromkeys(("observed_levels", "new_levels"), "BIGINT"),
    "unseen_share": "DOUBLE",
}


def compute_feature_drift(
    df: DataFrame,
    pipeline: Features,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Return one row per ``field`` with its ``row_count`` and the applicable :data:`DRIFT_COLUMNS`.

    Numeric columns known to the scaler report their mean shift and population standard deviation, both divided by
    the fitted spread. Categorical columns report their number of levels, how many of those are unseen by the encoder,
    and the fraction of rows with an unseen level. Missing values are excluded, and fields with no rows are omitted.
    Aggregation runs on the executors.
    """
    spark = df.sparkSession
    scales = pipeline.scaler.to_table(spark).selectExpr(
        "field AS feature", "center", "spread"
    )
    shift_exprs = (
        "(mean - center) / spread AS mean_shift",
        "std / spread AS spread_ratio",
    )
    shifts = (
        column_moments(df, numeric_cols)
        .join(scales, "feature")
        .selectExpr("feature AS field", "row_count", *shift_exprs)
    )
    levels = observed_categories(df, categorical_cols).join(
        pipeline.encoder.to_table(spark), ["field", "category"], "left"
    )
    coverage_exprs = (
        "sum(row_count) AS row_count",
        "count(*) AS observed_levels",
        "count_if(feature_index IS NULL) AS new_levels",
        "sum(if(feature_index IS NULL, row_count, 0)) / sum(row_count) AS unseen_share",
    )
    coverage = levels.groupBy("field").agg(*map(expr, coverage_exprs))
    return shifts.unionByName(coverage, allowMissingColumns=True).filter(
        "row_count > 0"
    )
