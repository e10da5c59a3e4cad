"""Intermediate tables on storage shared by all executors.

Writing a table under ``spark.checkpoint.dir`` truncates its lineage, so losing an executor only reruns its
active tasks. Each application uses its own subdirectory, which can be cleaned up after the application ends.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tabwright-", ignore_cleanup_errors=True)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It may be left unset only in local mode."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file:{_get_local_temp_dir().name}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path on shared storage, without creating the directory."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_checkpoint_root(spark)}/tabwright-{app_id}/{purpose}-{uuid.uuid4().hex}"
    )


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class ScratchTable:
    """A DataFrame written to its own scratch directory as Parquet. ``rows`` reads it back."""

    def __init__(
        self, df: DataFrame, purpose: str, options: Mapping[str, str] | None = None
    ):
        self._folder = new_scratch_path(df.sparkSession, purpose)
        df.write.options(**(options or {})).parquet(self._folder)
        self.rows = df.sparkSession.read.schema(df.schema).parquet(self._folder)

    def discard(self) -> None:
        """Delete the table's directory, so that iterative jobs do not accumulate one per iteration."""
        filesystem, hadoop_path = resolve_hadoop_path(
            self.rows.sparkSession, self._folder
        )
        filesystem.delete(hadoop_path, True)


def materialize(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so that several jobs can reuse it without recomputation."""
    return ScratchTable(df, purpose).rows
