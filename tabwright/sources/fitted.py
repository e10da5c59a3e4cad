"""Save and load fitted scalers and encoders as small Parquet tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tabwright.functions import sqltext
from tabwright.operators.bounded import create_small_df
from tabwright.operators.encoding import ENCODER_COLUMNS, Encoder
from tabwright.operators.features import Features
from tabwright.operators.scaling import SCALER_COLUMNS, Scaler
from tabwright.session import run_concurrently
from tabwright.sources.storage import child, escape_glob, write_table

FEATURE_TABLES = ("scaler", "encoder")


def save_scaler(spark: SparkSession, scaler: Scaler, folder: str) -> None:
    """Write the ``scaler`` table under ``folder``."""
    write_table(scaler.to_table(spark).coalesce(1), child(folder, "scaler"))


def save_features(spark: SparkSession, pipeline: Features, folder: str) -> None:
    """Write the ``scaler`` and ``encoder`` tables under ``folder``."""
    encoder_df = pipeline.encoder.to_table(spark, pipeline.numbers).coalesce(1)
    run_concurrently(
        spark,
        lambda: save_scaler(spark, pipeline.scaler, folder),
        lambda: write_table(encoder_df, child(folder, "encoder")),
    )


def load_features(spark: SparkSession, folder: str) -> Features:
    """Load the feature pipeline written by :func:`save_features`."""

    def read_saved_table(table: str, schema: dict[str, str]):
        return spark.read.schema(sqltext.to_ddl(schema)).parquet(
            escape_glob(child(folder, table))
        )

    scaler, encoder = run_concurrently(
        spark,
        lambda: Scaler.from_table(read_saved_table("scaler", SCALER_COLUMNS)),
        lambda: Encoder.from_table(read_saved_table("encoder", ENCODER_COLUMNS)),
    )
    return Features(scaler, encoder)


def save_feature_names(spark: SparkSession, pipeline: Features, folder: str) -> None:
    """Write the ``feature_names`` table, which maps each feature array index to its feature name."""
    names_df = create_small_df(
        spark, enumerate(pipeline.names), {"feature_index": "INT", "feature": "STRING"}
    )
    write_table(names_df.coalesce(1), child(folder, "feature_names"))
