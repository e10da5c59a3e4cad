"""The three preset recipes as ``pyspark.ml`` estimators, for use with ``Pipeline`` and the standard evaluators."""

from __future__ import annotations

from dataclasses import replace

from pyspark import ml
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasMaxIter, HasPredictionCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from tabwright.functions import sqltext
from tabwright.learning.fitting import (
    FitResult,
    fit_classifier,
    fit_regressor,
    fit_robust_regressor,
)
from tabwright.learning.model import (
    Model,
    load_model,
    save_model,
    predict_class,
    predict_value,
)
from tabwright.learning.recipes import (
    CLASSIFIER_RECIPE,
    REGRESSOR_RECIPE,
    ROBUST_REGRESSOR_RECIPE,
    Recipe,
)
from tabwright.operators.encoding import Encoder
from tabwright.operators.features import Features
from tabwright.operators.scaling import Scaler
from tabwright.operators.splits import random_split


class NetworkModel(
    ml.Model, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """A fitted model that appends the predicted class or value to raw input rows as a double column."""

    def __init__(self, model: Model | None = None):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predict = (
            predict_class
            if self.model.network.architecture.widths[-1] > 1
            else predict_value
        )
        prediction_expr = (
            f"double(_predicted) AS {sqltext.name(self.getPredictionCol())}"
        )
        return predict(self.model, dataset, "_predicted").selectExpr(
            *map(sqltext.name, dataset.columns), prediction_expr
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.sparkSession, self.instance.model, path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> NetworkModel:
        stage = super().load(path)
        stage.model = load_model(self.sparkSession, path)
        return stage


class _NetworkEstimator(
    ml.Estimator,
    HasLabelCol,
    HasPredictionCol,
    HasMaxIter,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Base estimator that fits a scaler, an encoder and a network. ``maxIter`` is the number of epochs."""

    preset: Recipe

    numericCols = Param(
        Params._dummy(),
        "numericCols",
        "columns to standardise",
        TypeConverters.toListString,
    )
    categoricalCols = Param(
        Params._dummy(),
        "categoricalCols",
        "columns to encode",
        TypeConverters.toListString,
    )
    keyCol = Param(
        Params._dummy(),
        "keyCol",
        "a column that is unique per row",
        TypeConverters.toString,
    )
    workers = Param(
        Params._dummy(),
        "workers",
        "copies that train side by side",
        TypeConverters.toInt,
    )
    rowsPerWorker = Param(
        Params._dummy(),
        "rowsPerWorker",
        "adds workers beyond this many rows",
        TypeConverters.toInt,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[], keyCol="row_id")
        self._setDefault(maxIter=self.preset.epochs, seed=self.preset.seed)
        self._setDefault(
            workers=self.preset.workers, rowsPerWorker=self.preset.rows_per_worker
        )
        self._set(**params)

    def _train(
        self, dataset: DataFrame, features: Features, recipe: Recipe, key: str
    ) -> FitResult:
        raise NotImplementedError

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        scaler = Scaler.fit_sample(
            dataset, self.getOrDefault(self.numericCols), fill=0.0
        )
        encoder = Encoder.fit(
            dataset, self.getOrDefault(self.categoricalCols), with_missing=True
        )
        worker_options = {
            "workers": self.getOrDefault(self.workers),
            "rows_per_worker": self.getOrDefault(self.rowsPerWorker),
        }
        recipe = replace(
            self.preset, epochs=self.getMaxIter(), seed=self.getSeed(), **worker_options
        )
        result = self._train(
            dataset, Features(scaler, encoder), recipe, self.getOrDefault(self.keyCol)
        )
        return self._copyValues(NetworkModel(result.model))


class NeuralClassifier(_NetworkEstimator):
    """A class-weighted binary classifier for labels 0 and 1."""

    preset = CLASSIFIER_RECIPE

    def _train(self, dataset, features, recipe, key):
        return fit_classifier(
            dataset, features, self.getLabelCol(), recipe=recipe, key=key
        )


class NeuralRegressor(_NetworkEstimator):
    """A squared-error regressor for positive labels."""

    preset = REGRESSOR_RECIPE

    def _train(self, dataset, features, recipe, key):
        return fit_regressor(
            dataset, features, self.getLabelCol(), recipe=recipe, key=key
        )


class RobustNeuralRegressor(_NetworkEstimator):
    """A Huber-loss regressor that holds out 20% of the rows as a validation set for learning rate scheduling."""

    preset = ROBUST_REGRESSOR_RECIPE

    def _train(self, dataset, features, recipe, key):
        split_df = random_split(dataset, seed=recipe.seed, key=key).rows
        return fit_robust_regressor(
            split_df,
            features,
            self.getLabelCol(),
            "subset = 'test'",
            recipe=recipe,
            key=key,
        )
