"""The model registry: a table with one row per saved model, holding its scaler, encoder and layers.

An interrupted save leaves one of the three null. These incomplete entries are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.functions import sqltext
from tabwright.learning.blocks import as_matrix, validate_parameter_size
from tabwright.learning.model import RowFilter, Model, predict_outputs
from tabwright.learning.network import Layer, Network
from tabwright.operators.bounded import create_empty_df, create_small_df
from tabwright.operators.encoding import Encoder
from tabwright.operators.features import Features
from tabwright.operators.scaling import Scale, Scaler
from tabwright.sources.storage import child, escape_glob, write_table
from tabwright.sources.tables import MODEL_COLUMNS
from tabwright.workspace import materialize

# Models are compared in groups capped by total size and model count, with one pass over the data per group.
MAX_GROUP_BYTES = 256 << 20
MAX_GROUP_MODELS = 32

_ENTRY_BYTES_EXPR = """aggregate(layers, 0L, (bytes, layer) -> bytes + 8L * size(layer.bias) * (size(layer.weights[0]) + 5))
    + aggregate(encoder, 0L, (bytes, level) -> bytes + octet_length(concat_ws('', level.field, level.category)))"""


def get_complete_entries(registry: DataFrame, task: str) -> DataFrame:
    """Return the task's registry entries whose scaler, encoder and layers are all non-null."""
    return registry.where(f"task = {sqltext.text(task)}").dropna(
        subset=["scaler", "encoder", "layers"]
    )


def _get_entry_sizes(entries: DataFrame) -> DataFrame:
    return entries.selectExpr("model_id", _ENTRY_BYTES_EXPR).orderBy(desc("model_id"))


def _load_models(
    entries: DataFrame, sizes: Mapping[int, int], fill_value: float | None
) -> dict[int, Model]:
    """Load the models whose ids are in ``sizes``. ``fill_value`` is the input used for missing numeric features."""
    validate_parameter_size(sum(sizes.values()))
    rows = entries.where(col("model_id").isin(*sizes)).toArrow()
    models = {}
    for model_id, scales, levels, layers in zip(
        rows["model_id"], rows["scaler"], rows["encoder"], rows["layers"]
    ):
        scaler = Scaler(
            tuple(Scale(**scale, fill=fill_value) for scale in scales.as_py())
        )
        encoder = Encoder(
            tuple((level["field"], level["category"]) for level in levels.as_py())
        )
        models[model_id.as_py()] = Model(
            Features(scaler, encoder),
            Network.of_layers(list(map(_deserialize_layer, layers.values))),
        )
    return models


def _deserialize_layer(stored: pa.StructScalar) -> Layer:
    vectors = {
        name: stored[name].values.to_numpy()
        for name in Layer._fields[1:]
        if stored[name].is_valid
    }
    return Layer(as_matrix(stored["weights"].values).T, **vectors)


def _iter_model_groups(entries: DataFrame) -> Iterator[dict[int, int]]:
    sizes = {}
    for model_id, size in _get_entry_sizes(entries).toLocalIterator():
        if sizes and (
            len(sizes) == MAX_GROUP_MODELS
            or sum(sizes.values()) + size > MAX_GROUP_BYTES
        ):
            yield sizes
            sizes = {}
        sizes[model_id] = size
    if sizes:
        yield sizes


def compare_models(
    registry: DataFrame,
    task: str,
    summarize: Callable[[dict[int, Model]], DataFrame],
    columns: Mapping[str, str],
    fill_value: float | None = None,
) -> DataFrame:
    """Summarize every complete model of a task and return the results with the given ``columns``.

    ``summarize`` receives one group of models at a time, keyed by ``model_id``. Only that group is held in memory,
    so there is no limit on the number of models.
    """
    entries = get_complete_entries(registry, task)
    summaries = []
    for sizes in _iter_model_groups(entries):
        summaries[-1:] = map(materialize, summaries[-1:])
        summaries.append(
            summarize(_load_models(entries, sizes, fill_value)).toDF(*columns)
        )
    return (
        reduce(DataFrame.union, summaries)
        if summaries
        else create_empty_df(registry.sparkSession, columns)
    )


class RegistryEntry(NamedTuple):
    model_id: int
    model: Model


def get_latest_entry(
    registry: DataFrame, task: str, fill_value: float | None = None
) -> RegistryEntry | None:
    """Return the task's complete entry with the highest ``model_id``, or ``None`` if there is none."""
    entries = get_complete_entries(registry, task)
    sizes = dict(_get_entry_sizes(entries).take(1))
    return (
        RegistryEntry(*_load_models(entries, sizes, fill_value).popitem())
        if sizes
        else None
    )


def get_latest_model(
    registry: DataFrame, task: str, fill_value: float | None = None
) -> Model | None:
    """Return the model from :func:`get_latest_entry`, or ``None`` if there is none."""
    entry = get_latest_entry(registry, task, fill_value)
    return entry and entry.model


def to_registry_entry(
    spark: SparkSession, model: Model, model_id: int, task: str
) -> DataFrame:
    """Serialize a model to a registry row for use by the jobs that read the registry."""
    layers = Network(
        model.network.architecture, model.network.matrix.astype(np.float64)
    ).layers
    scaler = []
    for feature_idx, scale in enumerate(model.features.scaler.scales):
        if scale.center is None or scale.spread is None:
            # The registry cannot represent a constant-zero input; zeroing its weights is equivalent.
            layers[0].weights[feature_idx] = 0
        scaler.append(
            {
                "field": scale.field,
                "center": scale.center or 0.0,
                "spread": scale.spread or 1.0,
            }
        )
    row = {
        "model_id": model_id,
        "task": task,
        "scaler": scaler,
        "encoder": [
            {"field": field, "category": category}
            for field, category in model.features.encoder.levels
        ],
        "layers": [
            {**layer._asdict(), "weights": list(layer.weights.T)} for layer in layers
        ],
    }
    schema = to_arrow_schema(StructType.fromDDL(sqltext.to_ddl(MODEL_COLUMNS)))
    return spark.createDataFrame(pa.Table.from_pylist([row], schema))


def publish_model(
    spark: SparkSession, model: Model, task: str, registry_dir: str
) -> int:
    """Append a model to a Parquet registry directory and return its id, which is the current maximum plus 1.

    The model is written as a single row in a single new file, so the publish is atomic for scoring jobs.
    Concurrent publishers are not supported.
    """
    registry = spark.read.schema(sqltext.to_ddl(MODEL_COLUMNS)).parquet(
        escape_glob(registry_dir)
    )
    model_id = registry.selectExpr("coalesce(max(model_id), 0) + 1").first()[0]
    to_registry_entry(spark, model, model_id, task).coalesce(1).write.parquet(
        str(registry_dir), mode="append"
    )
    return model_id


def publish_to_registry_copy(
    registry: DataFrame, model: Model, task: str, output_dir: str
) -> int:
    """Copy a registry to the ``saved_models`` table in ``output_dir`` and publish the model to the copy."""
    registry_dir = child(output_dir, "saved_models.parquet")
    write_table(registry, registry_dir)
    return publish_model(registry.sparkSession, model, task, registry_dir)


def score_with_models(
    models: Mapping[int, Model], df: DataFrame, row_filter: RowFilter = "true"
) -> DataFrame:
    """Score ``df`` in a single pass, returning one row per input row and ``model_id`` with that model's ``outputs``."""
    scored_df = predict_outputs(
        {f"_outputs_{i}": model for i, model in enumerate(models.values())},
        df,
        row_filter,
    )
    struct_exprs = (
        f"struct({model_id}L AS model_id, _outputs_{i} AS outputs)"
        for i, model_id in enumerate(models)
    )
    return scored_df.selectExpr(
        *map(sqltext.name, df.columns), f"inline(array({', '.join(struct_exprs)}))"
    )


def fill_missing_summaries(
    models: Mapping[int, Model], summaries: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Add a summary row for each model that scored no rows, with 0 in ``count_columns`` and null elsewhere."""
    model_ids_df = create_small_df(
        summaries.sparkSession, zip(models), {"model_id": "BIGINT"}
    )
    return model_ids_df.join(summaries, "model_id", "left").fillna(
        0, list(count_columns)
    )
