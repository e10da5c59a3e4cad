"""Read raw input files as rows and verify their checksums.

A files DataFrame has the columns ``file_name``, ``dataset``, ``fetched_at`` and ``file_text``. Each file
is one row, so files are processed in parallel and each must be smaller than 2 GiB.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.functions import sqltext
from tabwright.operators.bounded import collect_bounded
from tabwright.operators.ranking import with_row_index
from tabwright.sources.storage import list_input_files

_SHA1_EXPR = "sha1(binary(file_text))"


def read_files(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read a file, folder or glob as one row per file, tagged with ``dataset``. File basenames must be unique."""
    scan_df = spark.read.format("binaryFile").load(str(path))
    # Spark's scan skips empty files, so recover them from its file listing.
    listing_df = list_input_files(scan_df)

    def file_name_expr(uri_col: str) -> str:
        return f"url_decode(replace(substring_index({uri_col}, '/', -1), '+', '%2B')) AS file_name"

    dataset_expr = f"{sqltext.text(dataset)} AS dataset"
    fetched_at_expr = "CAST(modificationTime AS TIMESTAMP_NTZ) AS fetched_at"
    non_empty_files_df = scan_df.selectExpr(
        file_name_expr("_metadata.file_path"),
        dataset_expr,
        fetched_at_expr,
        "string(content) AS file_text",
    )
    empty_files_df = listing_df.selectExpr(file_name_expr("uri")).join(
        non_empty_files_df.select("file_name"), "file_name", "left_anti"
    )
    return non_empty_files_df.union(
        empty_files_df.selectExpr("file_name", dataset_expr, "NULL", "''")
    )


def filter_by_datasets(files_df: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Return the files that belong to the given datasets."""
    return files_df.filter(col("dataset").isin(*datasets))


def audit_checksums(
    files_df: DataFrame, manifest_df: DataFrame, listed_too: bool = True
) -> DataFrame:
    """Compare each file's SHA-1 with the manifest's ``published_sha1``.

    ``status`` is ``ok``, ``mismatch`` or ``unlisted``. If ``listed_too`` is true, manifest entries with no matching
    file are included as ``missing``. Files are hashed before the join, so their contents are not shuffled.
    """
    hashed_df = files_df.selectExpr(
        "file_name",
        "dataset",
        f"{_SHA1_EXPR} AS actual_sha1",
        "bigint(octet_length(file_text)) AS byte_count",
    )
    joined_df = hashed_df.join(
        manifest_df.select("file_name", "published_sha1"),
        "file_name",
        "full" if listed_too else "left",
    )
    status_expr = """CASE WHEN actual_sha1 IS NULL THEN 'missing'
                     WHEN published_sha1 IS NULL THEN 'unlisted'
                     WHEN actual_sha1 = published_sha1 THEN 'ok'
                     ELSE 'mismatch' END AS status"""
    return joined_df.selectExpr(
        "file_name",
        "dataset",
        status_expr,
        "published_sha1",
        "actual_sha1",
        "byte_count",
    )


def list_verified_files(files_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``byte_count`` of each file whose SHA-1 matches the manifest."""
    return (
        audit_checksums(files_df, manifest_df, listed_too=False)
        .filter("status = 'ok'")
        .select("file_name", "byte_count")
    )


def filter_verified_files(files_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return the full rows of the files whose SHA-1 matches the manifest.

    The CSV readers take the output of :func:`list_verified_files` instead, to avoid shuffling file contents.
    """
    return files_df.join(
        list_verified_files(files_df, manifest_df), "file_name", "left_semi"
    )


def require_checksum(spark: SparkSession, path: str, sha1: str) -> None:
    """Raise unless the single file at ``path`` has the given SHA-1."""
    actual = collect_bounded(
        read_files(spark, path, dataset="").selectExpr(_SHA1_EXPR), 1, f"file at {path}"
    )
    if actual != [(sha1.lower(),)]:
        raise ValueError(
            f"{path} does not have the published SHA-1 {sha1}; fetch it again"
        )


def with_file_position(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 0-based row index to a text file scan, ordered by file path and then by position in the file."""
    keyed_df = scan_df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _split",
        "monotonically_increasing_id() AS _record",
    )
    indexed_df = with_row_index(keyed_df, ["_file", "_split", "_record"], output_col)
    return indexed_df.selectExpr(*map(sqltext.name, [output_col, *scan_df.columns]))
