"""Feature encoding shared by the house train and test tables, and cross-validation fold assignment.

Numeric columns are standardised and string columns are one-hot encoded, so the jobs work on any
table with ``house_id``, ``sale_price`` and the floor area columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabwright.functions import sqltext
from tabwright.functions.scalars import sum_feature
from tabwright.operators.encoding import (
    NULL_CATEGORY_NAME,
    Encoder,
    index_column_name,
    onehot_layout,
    onehot_with_missing,
)
from tabwright.operators.features import Features
from tabwright.operators.frames import (
    fill_missing,
    nullify_non_finite,
    numeric_columns,
    text_columns,
    union_with_origin,
)
from tabwright.operators.ranking import with_row_index
from tabwright.operators.scaling import (
    Scaler,
    column_moments,
    merge_moments,
    partial_moments,
    with_stddev,
    zscore_sample,
)
from tabwright.operators.splits import kfold_contiguous
from tabwright.session import run_concurrently
from tabwright.sources.fitted import load_features, save_feature_names, save_features
from tabwright.sources.storage import child, resolve_output_folder, write_table
from tabwright.sources.tables import read_table

KEY_COLUMN = "house_id"
LABEL_COLUMN = "sale_price"
FLOOR_AREA_COLUMNS = ("total_bsmt_sf", "first_flr_sf", "second_flr_sf")

# Filling with 0 after standardisation is equivalent to mean imputation.
MISSING_FILL_VALUE = 0.0
VALID_PRICE_CONDITION = f"coalesce({sqltext.finite(LABEL_COLUMN)} > 0, false)"


def read_houses(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the training and test tables."""
    return read_table(spark, data_dir, "house_train"), read_table(
        spark, data_dir, "house_test"
    )


def with_total_area(
    houses: DataFrame, floor_areas: Sequence[str] = FLOOR_AREA_COLUMNS
) -> DataFrame:
    """Replace non-finite values with null and add ``total_sf``, which is null if any floor area is null."""
    return nullify_non_finite(houses).withColumn(
        "total_sf", sum_feature([sqltext.name(area) for area in floor_areas])
    )


def union_houses(
    train: DataFrame, test: DataFrame, floor_areas: Sequence[str] = FLOOR_AREA_COLUMNS
) -> DataFrame:
    """Union the training and test tables, adding ``origin`` and ``total_sf``."""
    return with_total_area(union_with_origin(train, test), floor_areas)


def feature_columns(houses: DataFrame) -> tuple[list[str], list[str]]:
    """Return the numeric and categorical feature column names, each in schema order."""
    features = houses.drop("origin", "fold", KEY_COLUMN, LABEL_COLUMN)
    return numeric_columns(features), text_columns(features)


def fit_features(houses: DataFrame) -> Features:
    """Fit a scaler with mean imputation and a one-hot encoder with a null indicator per categorical column."""
    numeric_cols, categorical_cols = feature_columns(houses)
    scaler, encoder = run_concurrently(
        houses.sparkSession,
        lambda: Scaler.fit_sample(houses, numeric_cols, MISSING_FILL_VALUE),
        lambda: Encoder.fit(houses, categorical_cols, with_missing=True),
    )
    return Features(scaler, encoder)


def assign_folds_to_priced_houses(houses: DataFrame, folds: int) -> DataFrame:
    """Filter to houses with a valid price and assign them to contiguous, equal-sized folds in source order."""
    return kfold_contiguous(houses.filter(VALID_PRICE_CONDITION), folds, KEY_COLUMN)


def house_union_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test houses into one feature table, including total floor area."""
    return union_houses(*read_houses(spark, data_dir)).drop(LABEL_COLUMN)


def house_column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of each numeric feature across both tables."""
    houses = union_houses(*read_houses(spark, data_dir))
    return column_moments(houses, feature_columns(houses)[0], ddof=1).selectExpr(
        "feature",
        "feature_index",
        "present_count",
        "row_count - present_count AS missing_count",
        "mean",
        "std",
    )


def house_onehot_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each one-hot indicator with the number of training and test rows in which it is set."""
    houses = union_houses(*read_houses(spark, data_dir))
    numeric_cols, categorical_cols = feature_columns(houses)
    count_filters = {"train_count": "origin = 'train'", "test_count": "origin = 'test'"}
    name_expr = f"concat(field, '_', coalesce(category, '{NULL_CATEGORY_NAME}')) AS indicator_name"
    layout = onehot_layout(
        houses,
        categorical_cols,
        len(numeric_cols),
        with_missing=True,
        counts=count_filters,
    )
    return layout.selectExpr(
        "feature_index", "field", "category", name_expr, *count_filters
    )


def house_feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature matrix to ``features/origin=train`` and ``features/origin=test``, and save feature names."""
    houses, output = union_houses(*read_houses(spark, data_dir)), resolve_output_folder(
        spark, output
    )
    pipeline = fit_features(houses)
    matrix = pipeline.dense(houses).select(
        "origin", KEY_COLUMN, "features", LABEL_COLUMN
    )
    return run_concurrently(
        spark,
        lambda: write_table(matrix, child(output, "features"), ["origin"]),
        lambda: save_feature_names(spark, pipeline, output),
    )[0]


def house_encoded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded features as human-readable columns, such as ``lot_area`` and ``fence_nan``."""
    houses = house_union_features(spark, data_dir)
    numeric_cols, categorical_cols = feature_columns(houses)
    return onehot_with_missing(
        fill_missing(
            zscore_sample(houses, numeric_cols), numeric_cols, MISSING_FILL_VALUE
        ),
        categorical_cols,
    )


def house_train_fitted_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the test houses with a saved ``scaler`` and ``encoder`` fitted on the training houses only."""
    (train, test), output = map(
        with_total_area, read_houses(spark, data_dir)
    ), resolve_output_folder(spark, output)
    save_features(spark, fit_features(train), output)
    pipeline = load_features(spark, output)
    unseen_flags = (
        f"int({sqltext.name(index_column_name(field))} IS NULL)"
        for field in pipeline.encoder.places
    )
    return pipeline.dense(test).selectExpr(
        KEY_COLUMN, "features", f"{' + '.join(['0', *unseen_flags])} AS unseen_levels"
    )


def house_contiguous_folds(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Assign houses with a valid price to equal-sized folds in source order; remainder rows get a null fold."""
    houses = assign_folds_to_priced_houses(
        read_table(spark, data_dir, "house_train"), folds
    )
    return with_row_index(houses.select(KEY_COLUMN, "fold"), [KEY_COLUMN]).select(
        KEY_COLUMN, "row_index", "fold"
    )


def house_fold_statistics(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Compute scaler statistics on each fold's training rows, alongside the validation means for comparison.

    Moments are aggregated once per fold, and each training set's statistics are merged from the other folds.
    """
    houses = assign_folds_to_priced_houses(
        with_total_area(read_table(spark, data_dir, "house_train")), folds
    )
    fold_moments = partial_moments(
        houses.filter("fold IS NOT NULL"), feature_columns(houses)[0], ["fold"]
    )
    split_moments = fold_moments.selectExpr(
        "*", f"explode(sequence(0, {folds - 1})) AS held_out"
    ).selectExpr(
        "* EXCEPT (fold, held_out)", "held_out AS fold", "fold = held_out AS own"
    )
    agg_exprs = (
        "max(present_count) FILTER (WHERE NOT own) AS train_count",
        "max(present_count) FILTER (WHERE own) AS valid_count",
        "max(mean) FILTER (WHERE NOT own) AS train_mean",
        "max(std) FILTER (WHERE NOT own) AS train_std",
        "max(mean) FILTER (WHERE own) AS valid_mean",
    )
    merged = with_stddev(merge_moments(split_moments, ["fold", "own"]), ddof=1)
    return merged.groupBy("fold", "feature").agg(*map(expr, agg_exprs))
