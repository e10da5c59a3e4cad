"""Exactly-once sinks: an append-only table, and a table of running aggregates."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabwright.functions import sqltext
from tabwright.session import unless_configured
from tabwright.sources.storage import VersionedFolder, child, write_table

# Store deduplication state in RocksDB on the executors' local disks, unless the session overrides these settings.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    table: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    settings = dict(_STATE_STORE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # There is one state store per shuffle partition, and Spark's default of 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with unless_configured(spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=child(output, "checkpoints", table)
        )


def append_to_table(
    stream: DataFrame,
    output: str,
    table: str,
    trigger_interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table in ``output``.

    The query processes all available data and stops, unless ``trigger_interval`` (e.g. ``"1 minute"``) is set.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("path", child(output, table))
        .partitionBy(*partition_by)
    )
    return _start(stream.sparkSession, writer, output, table, trigger_interval)


def read_appended(
    spark: SparkSession, output: str, table: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the committed rows of a table written by :func:`append_to_table`."""
    return spark.read.schema(sqltext.to_ddl(columns)).parquet(child(output, table))


@dataclass(frozen=True)
class SummaryTable:
    """A table with one row per key, updated by upserting each micro-batch's partial aggregates.

    ``merges`` maps each non-key column to the SQL aggregate that combines its partial values. Every
    ``snapshot_every``-th batch writes a full snapshot; the others write deltas that are merged on read.
    The stored table is the only state, and upserts are idempotent, so a replayed batch counts once.
    """

    name: str
    columns: Mapping[str, str]
    merges: Mapping[str, str]
    snapshot_every: int = 1

    def merge(self, summaries: DataFrame) -> DataFrame:
        keys = [column for column in self.columns if column not in self.merges]
        merged_df = summaries.groupBy(*keys).agg(
            *(expr(f"{sql} AS {column}") for column, sql in self.merges.items())
        )
        return merged_df.select(*self.columns)

    def _current(self, versions: Sequence[int]) -> list[int]:
        snapshot_version = max(
            (version for version in versions if version % self.snapshot_every == 0),
            default=0,
        )
        return [version for version in versions if version >= snapshot_version]

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Read the table as of the last committed batch."""
        store = VersionedFolder(spark, child(output, self.name))
        active_versions = self._current(store.complete())
        df = store.read(sqltext.to_ddl(self.columns), active_versions)
        return self.merge(df) if len(active_versions) > 1 else df

    def upsert(self, summaries: DataFrame, output: str, batch_id: int) -> None:
        """Merge one batch's partial aggregates into the table, unless the batch is already committed."""
        store = VersionedFolder(summaries.sparkSession, child(output, self.name))
        if store.is_complete(batch_id):
            # The batch must still be evaluated so that upstream stateful operators update their state.
            summaries.write.format("noop").mode("append").save()
            return
        if batch_id and batch_id % self.snapshot_every == 0:
            versions_to_compact = range(batch_id - self.snapshot_every, batch_id)
            summaries = summaries.unionByName(
                store.read(sqltext.to_ddl(self.columns), versions_to_compact)
            )
        write_table(self.merge(summaries), store.path(batch_id))

    def maintain(
        self,
        stream: DataFrame,
        aggregate_batch: Callable[[DataFrame], DataFrame],
        output: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Incrementally update the table from a stream. ``aggregate_batch`` maps a micro-batch to the table's schema."""
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.upsert(
                aggregate_batch(batch_df), output, batch_id
            )
        )
        return _start(stream.sparkSession, writer, output, self.name, trigger_interval)
