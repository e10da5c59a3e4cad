"""Training progress tracking, and checkpoints for resuming an interrupted run."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tabwright.learning.objectives import Objective, MetricAccumulator
from tabwright.learning.recipes import SchedulerState
from tabwright.learning.state import STATE_ROW_SCHEMA
from tabwright.operators.bounded import create_small_df
from tabwright.operators.features import Features
from tabwright.sources.fitted import FEATURE_TABLES, load_features, save_features
from tabwright.sources.storage import VersionedFolder, child, escape_glob, write_table


class EpochScore(NamedTuple):
    """One epoch's metrics on the ``train`` or ``valid`` split, and the learning rate after that epoch."""

    epoch: int
    phase: str
    row_count: int
    loss: float
    score: float
    mean_error: float
    learning_rate: float

    @classmethod
    def of(
        cls,
        epoch: int,
        phase: str,
        metrics: MetricAccumulator,
        objective: Objective,
        learning_rate: float,
    ) -> EpochScore:
        metric_values = (
            metrics.mean_loss,
            objective.score(metrics),
            float(metrics.error / metrics.rows),
        )
        return cls(epoch, phase, int(metrics.rows), *metric_values, learning_rate)


@dataclass
class TrainingProgress:
    """The state needed to resume a run, apart from its weights and optimiser moments."""

    schedule: SchedulerState
    epoch: int = 0
    history: list[EpochScore] = field(default_factory=list)


@dataclass(frozen=True)
class Checkpoints:
    """Checkpoint location and interval.

    A checkpoint is saved at the first model averaging step after each ``every`` epochs, and at the end of training.
    """

    folder: str
    every: int = 10

    def pin_features(self, spark: SparkSession, features: Features) -> Features:
        """Return the run's original feature pipeline, saving it on first use. A refit may not be bitwise identical."""
        versions = VersionedFolder(
            spark, child(self.folder, "features"), FEATURE_TABLES
        )
        if (latest_version := versions.newest()) is not None:
            return load_features(spark, versions.path(latest_version))
        save_features(spark, features, versions.path(versions.next()))
        return features

    def is_due(self, completed_epochs: range, last_epoch: int) -> bool:
        return any(
            epoch % self.every == 0 or epoch == last_epoch for epoch in completed_epochs
        )

    def save(
        self, fingerprint: str, runs: Sequence[TrainingProgress], state_df: DataFrame
    ) -> None:
        """Write the weights and optimiser moments, plus one row with JSON metadata in the ``notes`` column."""
        spark = state_df.sparkSession
        metadata = {
            "identity": fingerprint,
            "runs": [(run.schedule, run.epoch, run.history) for run in runs],
        }
        metadata_df = create_small_df(
            spark, [(json.dumps(metadata),)], {"notes": "STRING"}
        )
        versions = VersionedFolder(spark, str(self.folder))
        write_table(
            state_df.unionByName(metadata_df, allowMissingColumns=True),
            versions.path(versions.next()),
        )

    def restore(
        self, spark: SparkSession, fingerprint: str
    ) -> tuple[list[TrainingProgress], DataFrame] | None:
        """Load the latest complete checkpoint, if any. Its data and settings must match ``fingerprint``."""
        versions = VersionedFolder(spark, str(self.folder))
        latest = versions.newest()
        if latest is None:
            return None
        saved_df = spark.read.schema(f"{STATE_ROW_SCHEMA}, notes STRING").parquet(
            escape_glob(versions.path(latest))
        )
        metadata = json.loads(
            saved_df.selectExpr("coalesce(max(notes), '{}')").first()[0]
        )
        if metadata.get("identity") != fingerprint:
            raise ValueError(
                f"the checkpoints in {self.folder} belong to other rows or settings"
            )
        runs = [
            TrainingProgress(
                SchedulerState(*schedule),
                epoch,
                [EpochScore(*score) for score in history],
            )
            for schedule, epoch, history in metadata["runs"]
        ]
        return runs, saved_df.filter("notes IS NULL").drop("notes")
