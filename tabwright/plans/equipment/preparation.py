"""Prepare valid sales for training the price network: scaler, encoder, feature matrix and hold-out split.

There are thousands of combinations, so each row stores its two one-hot indices instead of dense one-hot vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions import sqltext
from tabwright.operators.encoding import Encoder, index_column_name, onehot_layout
from tabwright.operators.features import Features
from tabwright.operators.scaling import Scaler, column_moments
from tabwright.operators.splits import SEED, random_split, stable_split
from tabwright.plans.equipment.declared import (
    CATEGORICAL_COLUMNS,
    COMBINATION_COLUMN,
    DECLARED_COLUMNS,
    MAIN_ATTR_COLUMN,
    Declared,
    read_declared_attributes,
    read_sales,
)
from tabwright.plans.equipment.validation import (
    NUMERIC_FEATURES,
    filter_valid,
    read_valid_sales,
    valid_sales,
    with_features,
    with_status,
)
from tabwright.session import run_concurrently
from tabwright.sources.fitted import load_features, save_features, save_scaler
from tabwright.sources.storage import (
    child,
    escape_glob,
    resolve_output_folder,
    write_table,
)
from tabwright.sources.tables import read_table

ON_UNKNOWN_MODES = ("refuse", "error", "zero")

_INDEX_COLUMNS = {
    "main_index": index_column_name(MAIN_ATTR_COLUMN),
    "combination_index": index_column_name(COMBINATION_COLUMN),
}


def fit_features(sales: DataFrame) -> Features:
    """Fit a pipeline on valid sales: standardized numeric features, then one-hot main attributes and combinations."""
    scaler, encoder = run_concurrently(
        sales.sparkSession,
        lambda: Scaler.fit_population(sales, NUMERIC_FEATURES),
        lambda: Encoder.fit(sales, CATEGORICAL_COLUMNS),
    )
    return Features(scaler, encoder)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate requests. Resent rows are exact copies, so they can be deduplicated map-side before the shuffle."""
    return requests.distinct()


def known_categories_predicate(encoder: Encoder) -> str:
    """Return a SQL predicate that is true if an indexed row's main attribute and combination are known to the encoder."""
    return " AND ".join(
        (
            f"{index_column_name(field)} IS NOT NULL"
            if field in encoder.places
            else "false"
        )
        for field in CATEGORICAL_COLUMNS
    )


def handle_unseen_categories(
    indexed_df: DataFrame, encoder: Encoder, on_unknown: str = "refuse"
) -> DataFrame:
    """Apply the ``on_unknown`` policy to valid rows whose main attribute or combination is unknown to the encoder.

    ``refuse`` sets their status to ``unseen``, ``error`` fails the job, and ``zero`` keeps them
    with an all-zero one-hot encoding for the unknown category.
    """
    if on_unknown not in ON_UNKNOWN_MODES:
        raise ValueError(f"on_unknown must be one of {ON_UNKNOWN_MODES}")
    if on_unknown == "zero":
        return indexed_df
    unseen_expr = (
        "'unseen'"
        if on_unknown == "refuse"
        else f"raise_error(concat('unseen combination: ', {COMBINATION_COLUMN}))"
    )
    return indexed_df.withColumn(
        "status",
        F.expr(
            f"if(status = 'ok' AND NOT ({known_categories_predicate(encoder)}), {unseen_expr}, status)"
        ),
    )


def equip_scaler_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the ``scaler``: the mean and population standard deviation of each numeric feature."""
    moments = column_moments(read_valid_sales(spark, data_dir), NUMERIC_FEATURES)
    save_scaler(
        spark, Scaler.of_population(moments), resolve_output_folder(spark, output)
    )
    spread_expr = "if(std = 0, 1D, std) AS spread"
    return moments.selectExpr(
        "feature",
        "feature_index",
        "row_count AS sale_count",
        "mean",
        "std",
        spread_expr,
    )


def equip_onehot_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the ``encoder``: the input vector index of each observed category."""
    sales = read_valid_sales(spark, data_dir)
    layout = onehot_layout(
        sales, CATEGORICAL_COLUMNS, len(NUMERIC_FEATURES), counts={"sale_count": "true"}
    )
    columns = ("field", "category", "feature_index", "sale_count")
    return write_table(
        layout.select(*columns), child(resolve_output_folder(spark, output), "encoder")
    )


def equip_feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sparse training matrix to ``features``, along with the fitted ``scaler`` and ``encoder``."""
    output, sales = resolve_output_folder(spark, output), read_valid_sales(
        spark, data_dir
    )
    pipeline = fit_features(sales)
    matrix = pipeline.encoder.locate(
        sales, pipeline.numbers, CATEGORICAL_COLUMNS
    ).selectExpr(
        "row_id",
        f"{pipeline.scaler.array_sql('FLOAT')} AS scaled",
        *(f"{index_column} AS {name}" for name, index_column in _INDEX_COLUMNS.items()),
        f"{pipeline.width} AS input_width",
        "log_price",
    )
    return run_concurrently(
        spark,
        lambda: write_table(matrix, child(output, "features")),
        lambda: save_features(spark, pipeline, output),
    )[0]


def save_encoding(sales: DataFrame, declared: Declared, folder: str) -> None:
    """Fit the feature pipeline on the valid sales and save the artifacts that :func:`encode_requests` needs."""
    spark = sales.sparkSession
    run_concurrently(
        spark,
        lambda: save_features(
            spark, fit_features(valid_sales(sales, declared)), folder
        ),
        lambda: write_table(
            declared.to_table(spark).coalesce(1), child(folder, "declared")
        ),
    )


def encode_requests(
    requests: DataFrame, folder: str, strict: bool = False
) -> DataFrame:
    """Encode requests using only the saved artifacts. With ``strict``, an unseen category fails the job."""
    spark = requests.sparkSession
    declared_df = spark.read.schema(sqltext.to_ddl(DECLARED_COLUMNS)).parquet(
        escape_glob(child(folder, "declared"))
    )
    pipeline, declared = run_concurrently(
        spark,
        lambda: load_features(spark, folder),
        lambda: Declared.from_table(declared_df),
    )
    validated_df = with_features(with_status(deduplicate_requests(requests), declared))
    indexed_df = pipeline.encoder.locate(
        validated_df, pipeline.numbers, CATEGORICAL_COLUMNS
    )
    scaled_expr = (
        pipeline.scaler.array_sql("FLOAT")
        if pipeline.encoder.levels
        else "CAST(NULL AS ARRAY<FLOAT>)"
    )
    feature_exprs = {"scaled": scaled_expr, **_INDEX_COLUMNS}
    return handle_unseen_categories(
        indexed_df, pipeline.encoder, "error" if strict else "refuse"
    ).selectExpr(
        "request_id",
        "status",
        *(
            f"if(status IN ('ok', 'unseen'), {expr}, NULL) AS {name}"
            for name, expr in feature_exprs.items()
        ),
    )


def equip_request_features(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Fit and save the feature pipeline on the sales, then encode the requests from the saved artifacts."""
    output = resolve_output_folder(spark, output)
    save_encoding(
        read_sales(spark, data_dir), read_declared_attributes(spark, data_dir), output
    )
    return encode_requests(
        read_table(spark, data_dir, "equip_requests"), output, strict
    )


def equip_random_split(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Hold out exactly 20% of the valid sales, writing ``split/subset=train`` and ``split/subset=valid``."""
    sales = filter_valid(
        read_sales(spark, data_dir), read_declared_attributes(spark, data_dir)
    )
    split = random_split(sales, seed=seed, held_out="valid")
    split_df = write_table(
        split.rows, child(resolve_output_folder(spark, output), "split"), ["subset"]
    )
    count_exprs = (
        f"{split.train_count}L AS train_rows",
        f"{split.held_out_count}L AS valid_rows",
    )
    return split_df.selectExpr("row_id", "serverid", "subset", *count_exprs)


def approx_equip_stable_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Hold out about 20% of the valid sales. Existing rows keep their subset when new sales arrive."""
    split_df = stable_split(
        read_valid_sales(spark, data_dir), seed=seed, held_out="valid"
    )
    return split_df.select("row_id", "serverid", "subset")
