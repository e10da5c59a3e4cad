"""Checksum auditing and parsing of delivered files.

Each ``audit_`` and ``ingest_`` function takes a DataFrame of files, either the download cache or a
directory read with ``sources.files.read_files``. Valid and quarantined records are written in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.sources.csv_files import infer_csv_types, parse_csv_files
from tabwright.sources.files import (
    audit_checksums,
    filter_by_datasets,
    list_verified_files,
)
from tabwright.sources.json_files import parse_json_files
from tabwright.sources.storage import (
    child,
    resolve_output_folder,
    write_by_outcome,
    write_table,
)
from tabwright.sources.tables import (
    PRICED_HOUSE_COLUMNS,
    READING_COLUMNS,
    SALE_COLUMNS,
    read_table,
)

HOUSE_DATASETS = ("house_train", "house_test")


def read_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cached_files")


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_manifest")


def audit_files(files: DataFrame, manifest: DataFrame, output: str) -> DataFrame:
    """Write checksum results for all cached and manifest files to ``audit``, and missing or changed ones to ``refetch``."""
    audit = write_table(
        audit_checksums(files, manifest).drop("dataset"), child(output, "audit")
    )
    refetch = audit.filter("status IN ('missing', 'mismatch')").select(
        "file_name", "status", "published_sha1"
    )
    write_table(refetch, child(output, "refetch"))
    return audit


def ingest_readings(files: DataFrame, output: str) -> DataFrame:
    """Parse the measurement files into ``readings``. Quarantined records keep their raw text."""
    records = parse_csv_files(
        filter_by_datasets(files, ["signal"]), READING_COLUMNS, quoted=False
    )
    return write_by_outcome(records.drop("dataset"), child(output, "readings"))


def ingest_listed_houses(
    files: DataFrame, listing: DataFrame, output: str
) -> DataFrame:
    """Parse the house files in ``listing`` into ``houses``, partitioned by dataset."""
    records = parse_csv_files(files, PRICED_HOUSE_COLUMNS, listing=listing)
    return write_by_outcome(records, child(output, "houses"), ["dataset"])


def ingest_houses(files: DataFrame, manifest: DataFrame, output: str) -> DataFrame:
    """Parse the house files that pass checksum verification into ``houses``."""
    files = filter_by_datasets(files, HOUSE_DATASETS)
    return ingest_listed_houses(files, list_verified_files(files, manifest), output)


def ingest_sales(files: DataFrame, output: str) -> DataFrame:
    """Parse the equipment files into ``sales``. A malformed file is quarantined in its entirety."""
    return write_by_outcome(
        parse_json_files(filter_by_datasets(files, ["equip"]), SALE_COLUMNS),
        child(output, "sales"),
    )


def file_checksum_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Verify every cached file against its published checksum to find those that must be downloaded again."""
    return audit_files(
        read_cache(spark, data_dir),
        read_manifest(spark, data_dir),
        resolve_output_folder(spark, output),
    )


def signal_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the cached measurement files as typed rows, each with its source location and status."""
    return ingest_readings(
        read_cache(spark, data_dir), resolve_output_folder(spark, output)
    ).drop("line", "outcome")


def house_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the verified house files as typed rows, each with its source location and status."""
    files = read_cache(spark, data_dir)
    manifest = read_manifest(spark, data_dir)
    return ingest_houses(files, manifest, resolve_output_folder(spark, output)).drop(
        "line", "outcome"
    )


def equip_json_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the cached equipment files as typed rows, quarantining malformed files."""
    return ingest_sales(
        read_cache(spark, data_dir), resolve_output_folder(spark, output)
    ).drop("file_text", "outcome")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all verified files. The type determines whether it is scaled or encoded."""
    files = filter_by_datasets(read_cache(spark, data_dir), ["signal", *HOUSE_DATASETS])
    return infer_csv_types(
        files, list_verified_files(files, read_manifest(spark, data_dir))
    )
