"""A model combines a fitted feature pipeline and a network. This module handles inference, saving and loading."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, get

from tabwright.functions.scalars import argmax_class
from tabwright.learning.arrays import read_arrays, write_arrays
from tabwright.learning.blocks import (
    as_matrix,
    broadcast_parameters,
    retain_freed_memory,
    validate_parameter_size,
)
from tabwright.learning.network import Architecture, Network
from tabwright.operators.encoding import Encoder, Level
from tabwright.operators.features import Features
from tabwright.session import run_concurrently
from tabwright.sources.fitted import FEATURE_TABLES, load_features, save_features
from tabwright.sources.storage import VersionedFolder

MODEL_ARTIFACTS = ("weights", *FEATURE_TABLES)


@dataclass(frozen=True)
class Model:
    """A fitted feature pipeline and network for scoring raw rows. Nothing is refitted at inference time."""

    features: Features
    network: Network

    def __post_init__(self):
        if self.features.width != self.network.inputs:
            raise ValueError(
                f"{self.features.width} features do not fit a network of {self.network.inputs} inputs"
            )

    @property
    def element_type(self) -> str:
        """The Spark SQL type matching the network's floating-point precision."""
        return "FLOAT" if self.network.matrix.dtype == np.float32 else "DOUBLE"

    def ignoring_nulls(self) -> Model:
        """Return a copy with the weights of null categories zeroed, so that a null acts as an all-zero encoding."""
        levels = self.features.encoder.levels
        matrix = self.network.matrix.copy()
        matrix[
            [
                index
                for index, (_, category) in enumerate(levels, self.features.numbers)
                if category is None
            ]
        ] = 0
        return Model(self.features, Network(self.network.architecture, matrix))

    def with_levels(self, levels: Sequence[Level]) -> Model:
        """Return a copy with any unseen levels appended, each initialised to the mean weights of its field."""
        encoder = self.features.encoder
        matrix = self.network.matrix
        unseen = [
            (field, category)
            for field, category in levels
            if category not in encoder.places.get(field, ())
        ]
        one_hot_weights = matrix[self.features.numbers :]
        zero_weights = np.zeros_like(matrix[0])
        means = {
            field: one_hot_weights[list(idx.values())].mean(axis=0)
            for field, idx in encoder.places.items()
        }
        first_layer, tail = np.split(matrix, [self.network.inputs])
        extended_matrix = np.vstack(
            [
                first_layer,
                *(means.get(field, zero_weights) for field, _ in unseen),
                tail,
            ]
        )
        features = Features(self.features.scaler, Encoder((*encoder.levels, *unseen)))
        return Model(features, Network(self.network.architecture, extended_matrix))


RowFilter = str | Callable[[Model], str]


def _make_predict_udf(
    spark: SparkSession, networks: Sequence[Network]
) -> Callable[[Column | str], Column]:
    """Build a UDF that scores a struct of ``_numbers``, ``_places`` and ``choice`` (a network index, or -1 to skip)."""
    architecture = networks[0].architecture
    bc_params = broadcast_parameters(spark, [net.matrix for net in networks])

    def network_outputs(batch: pa.Array) -> pa.Array:
        retain_freed_memory()
        numeric = as_matrix(batch.field("_numbers"))
        indices = as_matrix(batch.field("_places"))
        choices = np.where(
            np.isnan(numeric).any(axis=1), -1, batch.field("choice").to_numpy()
        )
        valid = choices >= 0
        outputs = np.empty((valid.sum(), architecture.widths[-1]))
        for choice in np.unique(choices[valid]):
            mask = choices == choice
            outputs[mask[valid]] = Network(
                architecture, bc_params.value[choice]
            ).outputs(numeric[mask], indices[mask])
        offsets = (
            np.concatenate([[0], np.cumsum(valid)]).astype(np.int32) * outputs.shape[1]
        )
        return pa.ListArray.from_arrays(offsets, outputs.ravel(), mask=pa.array(~valid))

    # Mark the UDF nondeterministic so the optimiser does not inline it into downstream filters and evaluate it twice.
    return arrow_udf(network_outputs, "ARRAY<DOUBLE>").asNondeterministic()


def predict_outputs(
    models: Mapping[str, Model], df: DataFrame, among: RowFilter = "true"
) -> DataFrame:
    """Add an array column of network outputs per model, named by its key. Supports streaming DataFrames.

    The array is null where an input is missing or the SQL predicate ``among`` is not met. The predicate
    may depend on the model and may reference its encoder's index columns, which are kept in the result.

    Scaling and encoding run in Spark, and only the resulting features are sent to the UDF, in Arrow
    batches. All models are scored in a single pass with no shuffle.
    """
    validate_parameter_size(
        sum(model.network.matrix.nbytes for model in models.values())
    )
    output_cols, input_cols = {}, {}
    for output, model in models.items():
        predicate = among(model) if callable(among) else among
        encoding_key = (model.features, model.element_type, predicate)
        if encoding_key not in input_cols:
            input_cols[encoding_key] = f"_inputs_{len(input_cols)}"
            input_struct = expr(
                f"struct(_numbers, _places, if({predicate}, 0, -1) AS choice)"
            )
            df = model.features.sparse(df, model.element_type).withColumn(
                input_cols[encoding_key], input_struct
            )
        output_cols[output] = _make_predict_udf(df.sparkSession, [model.network])(
            input_cols[encoding_key]
        )
    return df.withColumns(output_cols).drop("_numbers", "_places", *input_cols.values())


def predict_with_selected_model(
    models: Sequence[Model], df: DataFrame, index_expr: str, output: str = "predicted"
) -> DataFrame:
    """Score each row with one of several regressors that differ only in their weights, such as per-fold models.

    ``index_expr`` is a SQL expression for the index into ``models``, or null to skip the row. Each row is encoded
    and scored once.
    """
    prediction = _make_predict_udf(
        df.sparkSession, [model.network for model in models]
    )(expr(f"struct(_numbers, _places, coalesce(int({index_expr}), -1) AS choice)"))
    encoded_df = models[0].features.sparse(df, models[0].element_type)
    return (
        encoded_df.withColumn(output, prediction)
        .withColumn(output, get(output, 0))
        .drop("_numbers", "_places")
    )


def predict_class(
    model: Model, df: DataFrame, output: str = "predicted", among: RowFilter = "true"
) -> DataFrame:
    """Add ``logits`` and the argmax class, breaking ties in favour of the lowest class."""
    return predict_outputs({"logits": model}, df, among).withColumn(
        output, argmax_class("logits")
    )


def predict_value(
    model: Model, df: DataFrame, output: str = "predicted", among: RowFilter = "true"
) -> DataFrame:
    """Add a regressor's raw prediction, without rounding or clamping."""
    return predict_outputs({output: model}, df, among).withColumn(
        output, get(output, 0)
    )


def get_model_versions(spark: SparkSession, folder: str) -> VersionedFolder:
    """Return a model folder's versions. A version is complete only if its weights, scaler and encoder all exist."""
    return VersionedFolder(spark, str(folder), MODEL_ARTIFACTS)


def save_weights(spark: SparkSession, network: Network, path: str) -> None:
    """Save a network's architecture and parameters, without the feature pipeline."""
    shape = {
        "widths": np.array(network.architecture.widths),
        "normalized": np.array(network.architecture.normalized),
    }
    write_arrays(spark, {**shape, "matrix": network.matrix}, path)


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Save a model as the folder's next version, so that artifacts from different saves are never mixed."""
    versions = get_model_versions(spark, folder)
    version = versions.next()
    run_concurrently(
        spark,
        lambda: save_weights(spark, model.network, versions.path(version, "weights")),
        lambda: save_features(spark, model.features, versions.path(version)),
    )


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load the latest complete model version from a folder."""
    versions = get_model_versions(spark, folder)
    version = versions.newest()
    if version is None:
        raise FileNotFoundError(f"{folder} holds no complete model")
    arrays, features = run_concurrently(
        spark,
        lambda: read_arrays(spark, versions.path(version, "weights")),
        lambda: load_features(spark, versions.path(version)),
    )
    architecture = Architecture(
        tuple(arrays["widths"].tolist()), tuple(arrays["normalized"].tolist())
    )
    return Model(features, Network(architecture, arrays["matrix"]))


def fit_or_load(
    spark: SparkSession, folder: str, fit: Callable[[], Model]
) -> tuple[Model, bool]:
    """Load the folder's model, first fitting and saving one if no complete version exists.

    Returns the model and whether it was fitted by this call. The model is always read back from the folder,
    so a first run and a restart produce the same predictions.
    """
    needs_fit = get_model_versions(spark, folder).newest() is None
    if needs_fit:
        save_model(spark, fit(), folder)
    return load_model(spark, folder), needs_fit
