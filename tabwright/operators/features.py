"""A feature pipeline that combines a fitted scaler and encoder to turn rows into network inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabwright.functions import sqltext
from tabwright.operators.encoding import Encoder, index_column_name
from tabwright.operators.frames import replace_columns
from tabwright.operators.scaling import Scaler


@dataclass(frozen=True)
class Features:
    """Assembles scaled numeric features followed by one-hot indicators. Shared by training and inference."""

    scaler: Scaler
    encoder: Encoder

    @property
    def numbers(self) -> int:
        """The number of numeric features, which is also the index of the first indicator."""
        return len(self.scaler.scales)

    @property
    def width(self) -> int:
        return self.numbers + len(self.encoder.levels)

    @property
    def names(self) -> list[str]:
        return [*self.scaler.fields, *self.encoder.names]

    def dense(self, df: DataFrame, output: str = "features") -> DataFrame:
        """Add all features as one float array per row. The encoder's index columns are also kept."""
        vector_expr = (
            f"concat({self.scaler.array_sql('FLOAT')}, {self.encoder.indicators_sql()})"
        )
        return replace_columns(self.encoder.locate(df), {output: vector_expr})

    def sparse(self, df: DataFrame, element_type: str = "FLOAT") -> DataFrame:
        """Add ``_numbers``, the scaled values, and ``_places``, the indexes of the active indicators.

        ``_places`` has one entry per field, -1 if no indicator is set, so rows stay small regardless
        of cardinality. The encoder's index columns are also kept.
        """
        index_exprs = (
            f"coalesce({sqltext.name(index_column_name(field))}, -1)"
            for field in self.encoder.places
        )
        columns = {
            "_numbers": self.scaler.array_sql(element_type),
            "_places": sqltext.array(index_exprs, "INT"),
        }
        return replace_columns(self.encoder.locate(df, self.numbers), columns)


def transform_features(pipeline: Features, df: DataFrame) -> DataFrame:
    """Transform new rows using the fitted statistics and levels, without refitting."""
    return pipeline.dense(df)


def select_fit_rows(fit_on: str, full_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Select the rows to fit statistics and levels on. ``"train"`` prevents leakage from held-out rows."""
    if fit_on not in ("all", "train"):
        raise ValueError("fit_on must be 'all' or 'train'")
    return full_df if fit_on == "all" else train_df
