"""Manage output folders on any file system that Spark supports.

This module never deletes data. A rerun moves the previous output to a sibling ``_replaced`` folder, which
readers ignore, so a wrong path or a failed run can always be rolled back.
"""

from __future__ import annotations

import re
import time
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.operators.frames import select_named
from tabwright.workspace import resolve_hadoop_path, new_scratch_path

SUCCESS_MARKER = "_SUCCESS"
REPLACED_FOLDER = "_replaced"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def child(folder: str, *segments: str) -> str:
    """Join path segments onto ``folder``, skipping empty ones."""
    return "/".join([str(folder).rstrip("/"), *filter(None, segments)])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new path under the shared checkpoint folder."""
    return str(output) if output else new_scratch_path(spark, "output")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = filesystem.globStatus(hadoop_path)
    if statuses is None:
        return []
    return _java_array_to_strings(
        spark, getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    )


class PathStatus(NamedTuple):
    """Path metadata: whether it is a single file, its recursive size in bytes, and its modification time."""

    is_file: bool
    size: int
    modified: int


def get_path_status(spark: SparkSession, path: str) -> PathStatus:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    status = filesystem.getFileStatus(hadoop_path)
    return PathStatus(
        status.isFile(),
        filesystem.getContentSummary(hadoop_path).getLength(),
        status.getModificationTime(),
    )


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    """Convert a Java array to a list of strings, avoiding a Py4J round trip per element."""
    joined = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(java_array).mkString("\0")
    )
    return joined.split("\0") if joined else []


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan. The file list stays in the JVM."""
    spark = scan_df.sparkSession
    paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(scan_df._jdf.inputFiles())
        .toList()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("uri")


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to a path that does not exist yet."""
    (filesystem, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if not (
        filesystem.mkdirs(target_path.getParent())
        and filesystem.rename(source_path, target_path)
    ):
        raise OSError(f"could not move {source} to {target}")


def move_aside_existing_output(spark: SparkSession, path: str) -> None:
    """Move any existing output at ``path`` to ``_replaced``. Raise if the contents were not written by Spark."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return
    spark_output_paths = glob(
        spark, child(escape_glob(path), f"{{{SUCCESS_MARKER},_temporary,part-*,*=*}}")
    )
    if not spark_output_paths and len(filesystem.listStatus(hadoop_path)):
        raise FileExistsError(f"{path} exists and is not the output of an earlier run")
    parent = hadoop_path.getParent().toString() or "."
    move_folder(
        spark,
        path,
        child(parent, REPLACED_FOLDER, f"{hadoop_path.getName()}-{time.time_ns()}"),
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet to ``path``, replacing any previous output, and return a DataFrame that reads it back."""
    move_aside_existing_output(df.sparkSession, path)
    df.write.option(_SUCCESS_MARKER_SETTING, True).parquet(
        path, partitionBy=list(partition_by) or None
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
    return select_named(written_df, df.columns) if partition_by else written_df


def write_by_outcome(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows whose ``status`` is ``'ok'`` to ``outcome=accepted`` and all others to ``outcome=quarantined``.

    Both partitions are written in one pass and can be read as standalone tables. Returns all rows with their
    ``outcome``.
    """
    routed_df = df.selectExpr(
        "*", "if(status = 'ok', 'accepted', 'quarantined') AS outcome"
    )
    return write_table(routed_df, path, ["outcome", *partition_by])


def accepted(written_df: DataFrame) -> DataFrame:
    """Return the accepted rows written by :func:`write_by_outcome`. The quarantined partition is pruned."""
    return written_df.filter("outcome = 'accepted'").drop("outcome", "status")


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of numbered versions, each complete only once all its ``pieces`` have a ``_SUCCESS`` marker.

    A job that fails mid-write therefore leaves earlier versions intact, and partial writes are never read.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    pieces: tuple[str, ...] = ("",)

    def path(self, version: int, piece: str = "") -> str:
        return child(self.folder, f"version={version}", piece)

    def _numbers(self, *segments: str) -> set[int]:
        paths = glob(
            self.spark, child(escape_glob(self.folder), "version=[0-9]*", *segments)
        )
        return {
            int(
                re.findall(r"/version=(\d+)", path.removesuffix(child("", *segments)))[
                    -1
                ]
            )
            for path in paths
        }

    def complete(self) -> list[int]:
        """List the complete version numbers, oldest first."""
        return sorted(
            set.intersection(
                *(self._numbers(piece, SUCCESS_MARKER) for piece in self.pieces)
            )
        )

    def is_complete(self, version: int) -> bool:
        """Check whether a version is complete without listing the others."""
        markers = (
            escape_glob(child(self.path(version, piece), SUCCESS_MARKER))
            for piece in self.pieces
        )
        return all(glob(self.spark, marker) for marker in markers)

    def newest(self) -> int | None:
        return max(self.complete(), default=None)

    def next(self) -> int:
        """Return the next version number, higher than all existing versions including incomplete ones."""
        return max(self._numbers(), default=-1) + 1

    def add(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return a DataFrame that reads it back."""
        return write_table(df, self.path(self.next()))

    def read(
        self,
        schema: StructType | str,
        versions: Sequence[int] | None = None,
        piece: str = "",
        partitioned: bool = False,
    ) -> DataFrame:
        """Read the union of the given versions, defaulting to all complete versions."""
        paths = [
            escape_glob(self.path(v, piece))
            for v in (self.complete() if versions is None else versions)
        ]
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", partitioned
        )
        return (
            reader.parquet(*paths)
            if paths
            else self.spark.createDataFrame([], schema).limit(0)
        )
