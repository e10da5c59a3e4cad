"""Incrementally merge ingested files into stored tables and statistics.

Each store is a versioned folder (``sources.storage.VersionedFolder``). An update adds one version, which
becomes visible only once it is complete, so a job that fails midway leaves the store unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabwright.functions import sqltext
from tabwright.operators.bounded import create_empty_df
from tabwright.operators.scaling import (
    MOMENT_COLUMNS,
    merge_moments,
    table_moments,
    with_stddev,
)
from tabwright.plans.deliveries.ingest import ingest_readings, ingest_sales, read_cache
from tabwright.plans.equipment.declared import (
    Declared,
    read_declared_attributes,
    read_sales,
)
from tabwright.plans.equipment.validation import NUMERIC_FEATURES, valid_sales
from tabwright.plans.signals.readings import (
    DEDUP_KEY,
    LABEL_COLUMN,
    read_readings,
    refine,
)
from tabwright.session import run_concurrently
from tabwright.sources.storage import (
    VersionedFolder,
    accepted,
    child,
    resolve_output_folder,
    write_table,
)
from tabwright.workspace import materialize


def _insert_new_readings(store: VersionedFolder, readings: DataFrame) -> DataFrame:
    """Append readings whose key is not yet stored and return the full table. Input keys must be unique."""
    if versions := store.complete():
        stored_keys = store.read(readings.schema, versions).selectExpr(
            *(f"{column} AS stored_{column}" for column in DEDUP_KEY)
        )
        join_condition = expr(
            " AND ".join(f"{column} <=> stored_{column}" for column in DEDUP_KEY)
        )
        readings = readings.join(stored_keys, join_condition, "left_anti")
    store.add(readings)
    return store.read(readings.schema)


def init_refined_table(readings: DataFrame, folder: str) -> DataFrame:
    """Initialize the refined table from raw readings, using ``row_id`` as ``source_no``."""
    refined_df = refine(readings).selectExpr(
        "false AS inserted",
        "'' AS file_name",
        "row_id AS source_no",
        *DEDUP_KEY,
        LABEL_COLUMN,
    )
    return _insert_new_readings(
        VersionedFolder(readings.sparkSession, folder), refined_df
    )


def merge_into_refined(ingested_df: DataFrame, folder: str) -> DataFrame:
    """Insert the first ingested record for each deduplication key that is not yet in the refined table.

    The merge is insert-only and idempotent: stored rows are never rewritten, and repeating it adds no rows.
    """
    first_records = ingested_df.groupBy(*DEDUP_KEY).agg(
        expr(f"min(struct(file_name, record_no, {LABEL_COLUMN})) AS first")
    )
    deduplicated_df = first_records.selectExpr(
        "true AS inserted",
        "first.file_name",
        "first.record_no AS source_no",
        *DEDUP_KEY,
        f"first.{LABEL_COLUMN}",
    )
    return _insert_new_readings(
        VersionedFolder(ingested_df.sparkSession, folder), deduplicated_df
    )


def signal_refined_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the refined readings to ``refined_table`` and merge the cached measurement files into it."""
    output = resolve_output_folder(spark, output)
    ingested_df, _ = run_concurrently(
        spark,
        lambda: accepted(ingest_readings(read_cache(spark, data_dir), output)),
        lambda: init_refined_table(
            read_readings(spark, data_dir), child(output, "refined_table")
        ),
    )
    return merge_into_refined(ingested_df, child(output, "refined_table"))


def _open_statistics_store(spark: SparkSession, folder: str) -> VersionedFolder:
    return VersionedFolder(spark, str(folder), ("moments", "files"))


def _write_statistics_version(
    store: VersionedFolder, moments: DataFrame, file_names: DataFrame
) -> DataFrame:
    version = store.next()
    write_table(file_names, store.path(version, "files"))
    return write_table(moments, store.path(version, "moments"))


def write_statistics(sales: DataFrame, declared: Declared, folder: str) -> DataFrame:
    """Compute mergeable statistics of the valid sales and write them as the folder's latest version."""
    spark = sales.sparkSession
    moments = table_moments(valid_sales(sales, declared), NUMERIC_FEATURES)
    return _write_statistics_version(
        _open_statistics_store(spark, folder),
        moments,
        create_empty_df(spark, {"file_name": "STRING"}),
    )


def update_statistics(
    ingested_df: DataFrame, declared: Declared, folder: str
) -> DataFrame:
    """Merge ingested sales into the folder's latest statistics without reading historical sales.

    Sales are not deduplicated, but each version records every ``file_name`` it includes, so reprocessing a file
    (for example on a retry) is a no-op.
    """
    store = _open_statistics_store(ingested_df.sparkSession, folder)
    latest_version = store.complete()[-1:]
    processed_files = store.read("file_name STRING", latest_version, "files")
    current_moments = store.read(
        sqltext.to_ddl(MOMENT_COLUMNS), latest_version, "moments"
    )
    new_files = materialize(
        ingested_df.select("file_name")
        .distinct()
        .join(processed_files, "file_name", "left_anti"),
        "new-files",
    )
    if latest_version and new_files.isEmpty():
        return current_moments
    new_moments = table_moments(
        valid_sales(ingested_df.join(new_files, "file_name", "left_semi"), declared),
        NUMERIC_FEATURES,
    )
    return _write_statistics_version(
        store,
        merge_moments(current_moments.unionByName(new_moments)),
        processed_files.union(new_files),
    )


def equip_scaler_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the scaling ``statistics`` of the sales and update them with the cached equipment files."""
    output, declared = resolve_output_folder(spark, output), read_declared_attributes(
        spark, data_dir
    )
    ingested_df, initial_stats = run_concurrently(
        spark,
        lambda: accepted(ingest_sales(read_cache(spark, data_dir), output)),
        lambda: write_statistics(
            read_sales(spark, data_dir), declared, child(output, "statistics")
        ),
    )
    updated_stats = with_stddev(
        update_statistics(ingested_df, declared, child(output, "statistics")), ddof=0
    )
    comparison_df = updated_stats.join(
        initial_stats.selectExpr("feature", "row_count AS old_count"), "feature"
    )
    return comparison_df.selectExpr(
        "feature", "old_count", "row_count - old_count AS new_count", "mean", "std"
    )
