"""Incremental, exactly-once loading of house files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tabwright.functions import sqltext
from tabwright.operators.bounded import MAX_BROADCAST_BYTES
from tabwright.plans.deliveries.ingest import (
    HOUSE_DATASETS,
    ingest_listed_houses,
    read_cache,
    read_manifest,
)
from tabwright.sources.files import audit_checksums, filter_by_datasets
from tabwright.sources.storage import (
    VersionedFolder,
    accepted,
    child,
    resolve_output_folder,
    write_table,
)
from tabwright.sources.tables import PRICED_HOUSE_COLUMNS
from tabwright.workspace import materialize

_RECORD_SCHEMA = sqltext.to_ddl(
    {
        "file_name": "STRING",
        "record_no": "BIGINT",
        "dataset": "STRING",
        "status": "STRING",
    }
    | PRICED_HOUSE_COLUMNS
    | {"line": "STRING", "outcome": "STRING"}
)
_LEDGER_SCHEMA = "file_name STRING, dataset STRING, status STRING, actual_sha1 STRING, load_no BIGINT"
_JOIN_BYTES_PER_NAME = 32


def _exclude_loaded_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Filter out already loaded files by name to avoid recomputing their checksums.

    If the pending names are too large to broadcast, keep all files: hashing their contents is cheaper than a shuffle.
    """
    loaded = ledger.filter("status = 'loaded'")
    pending = materialize(
        files.select("file_name").join(loaded, "file_name", "left_anti"), "pending"
    )
    num_bytes = pending.selectExpr(
        f"coalesce(sum(octet_length(file_name) + {_JOIN_BYTES_PER_NAME}), 0)"
    ).first()[0]
    return (
        files.join(broadcast(pending), "file_name", "left_semi")
        if num_bytes <= MAX_BROADCAST_BYTES
        else files
    )


class HouseStore:
    """Storage for loaded house records and a ledger of their source files.

    A load writes its records and then its ledger entries, and is committed only when both are complete. If it
    fails between the two writes, its records are never read and the next run reloads its files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._loads = VersionedFolder(spark, str(folder), ("houses", "ledger"))

    def records(self) -> DataFrame:
        """Return all records from the loaded files, including quarantined ones."""
        return self._loads.read(_RECORD_SCHEMA, piece="houses", partitioned=True)

    def houses(self) -> DataFrame:
        """Return the records that were parsed without errors."""
        return accepted(self.records()).drop("line")

    def _entries(self) -> DataFrame:
        return self._loads.read(_LEDGER_SCHEMA, piece="ledger")

    def ledger(self) -> DataFrame:
        """Return the latest status of every submitted file: ``loaded``, ``mismatch`` or ``unlisted``."""
        latest = expr("max(struct(load_no, dataset, status, actual_sha1)) AS latest")
        return (
            self._entries()
            .groupBy("file_name")
            .agg(latest)
            .select("file_name", "latest.*")
        )

    def load(self, files: DataFrame, manifest: DataFrame) -> bool:
        """Load the new files that pass checksum verification, and return whether the store changed.

        Rejected files are revalidated each time they are submitted, as they may have been downloaded again.
        """
        ledger = self.ledger()
        load_no = self._loads.next()
        files = _exclude_loaded_files(filter_by_datasets(files, HOUSE_DATASETS), ledger)
        audit = audit_checksums(files, manifest, listed_too=False).selectExpr(
            "file_name",
            "dataset",
            "if(status = 'ok', 'loaded', status) AS status",
            "actual_sha1",
            "byte_count",
            f"{load_no}L AS load_no",
        )
        known = ledger.selectExpr(
            "file_name AS known_name",
            "status AS known_status",
            "actual_sha1 AS known_sha1",
        )
        skip = "known_status = 'loaded' OR (known_status = status AND known_sha1 = actual_sha1)"
        changes = materialize(
            audit.join(
                known, expr(f"file_name = known_name AND ({skip})"), "left_anti"
            ),
            "news",
        )
        if changes.isEmpty():
            return False
        ingest_listed_houses(
            files, changes.filter("status = 'loaded'"), self._loads.path(load_no)
        )
        write_table(changes, self._loads.path(load_no, "ledger"))
        return True

    def summary(self) -> DataFrame:
        """Return each file's ledger status with its stored and rejected row counts, computed from the store."""
        counts = (
            "count_if(outcome = 'accepted') AS stored_rows",
            "count_if(outcome != 'accepted') AS rejected_rows",
        )
        counts_df = self.records().groupBy("file_name").agg(*map(expr, counts))
        return (
            self.ledger()
            .select("file_name", "dataset", "status")
            .join(counts_df, "file_name", "left")
            .fillna(0)
        )


def house_incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the cached house files into ``store`` in fetch order, and summarise the ledger.

    The files are split at the median fetch time into two batches. A final run resubmits all files and is a no-op.
    """
    files = filter_by_datasets(read_cache(spark, data_dir), HOUSE_DATASETS)
    manifest = read_manifest(spark, data_dir)
    store = HouseStore(spark, child(resolve_output_folder(spark, output), "store"))
    median_fetched_at = files.selectExpr(
        "string(percentile_approx(fetched_at, 0.5))"
    ).first()[0]
    in_first_batch = (
        f"fetched_at <= CAST({sqltext.text(median_fetched_at)} AS TIMESTAMP_NTZ)"
    )
    for batch in (
        files.filter(in_first_batch),
        files.filter(f"NOT {in_first_batch}"),
        files,
    ):
        store.load(batch, manifest)
    return store.summary()
