"""A persistent index of distinct 32-byte digests, with one minimal perfect hash function per bucket.

Each bucket is one table row containing its hash function and, in slot order, the full digests and their payloads.
The bucket count scales with the number of digests, so a task holds at most one bucket and a bounded number of probes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, size, xxhash64
from pyspark.sql.types import ArrayType, StructField, StructType

from tabwright.llm.perfect_hash import NO_SLOT, PerfectHash
from tabwright.sources.storage import escape_glob, resolve_output_folder, write_table

DIGEST_BYTES = 32
DIGESTS_PER_BUCKET = 1 << 14
PROBES_PER_GROUP = 1 << 17
_BUCKET_SCHEMA = "bucket BIGINT, buckets BIGINT, levels ARRAY<BINARY>, digests BINARY"


def _words(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, "<u8").reshape(-1, DIGEST_BYTES // 8)


def _build_bucket(entries):
    digests = _words(b"".join(entries["digest"].to_pylist()))
    perfect_hash = PerfectHash.build(digests)
    order = np.argsort(perfect_hash.slots(digests))
    slots = pa.ListArray.from_arrays(
        [0, len(order)], entries["slot"].take(order).combine_chunks()
    )
    bucket_columns = {name: entries[name][:1] for name in ("bucket", "buckets")}
    return pa.table(
        {
            **bucket_columns,
            "levels": [perfect_hash.levels],
            "digests": [digests[order].tobytes()],
            "slots": slots,
        }
    )


def _look_up(probes, bucket):
    slots = bucket["slots"].combine_chunks().flatten()
    probe_digests = _words(b"".join(probes["digest"].to_pylist()))
    slot_indices = np.full(len(probes), NO_SLOT)
    if len(bucket):
        slot_indices = PerfectHash(bucket["levels"][0].as_py()).slots(probe_digests)
        slot_indices[
            (_words(bucket["digests"][0].as_py())[slot_indices] != probe_digests).any(
                axis=1
            )
        ] = NO_SLOT
    return probes.append_column(
        "slot", slots.take(pa.array(slot_indices, mask=slot_indices == NO_SLOT))
    )


@dataclass(frozen=True)
class DigestIndex:
    """A persisted bucket ``table`` and the number of ``buckets`` that the digests are hash-partitioned into."""

    table: DataFrame
    buckets: int

    @classmethod
    def build(
        cls, entries: DataFrame, max_entries: int, path: str | None = None
    ) -> DigestIndex:
        """Write an index from at most ``max_entries`` rows, each with a unique ``digest`` and a ``slot`` struct."""
        num_buckets = max_entries // DIGESTS_PER_BUCKET + 1
        bucketed_df = entries.selectExpr(
            "*",
            f"pmod(xxhash64(digest), {num_buckets}) AS bucket",
            f"{num_buckets}L AS buckets",
        )
        schema = StructType.fromDDL(_BUCKET_SCHEMA).add(
            "slots", ArrayType(entries.schema["slot"].dataType)
        )
        table = bucketed_df.groupBy("bucket").applyInArrow(_build_bucket, schema)
        return cls(
            write_table(table, resolve_output_folder(entries.sparkSession, path)),
            num_buckets,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        table = spark.read.parquet(escape_glob(path))
        return cls(table, table.select(F.max("buckets")).first()[0] or 1)

    def __len__(self) -> int:
        return self.table.select(F.sum(size("slots"))).first()[0] or 0

    def entries(self) -> DataFrame:
        """Return every ``digest`` with its ``slot``."""
        digest_expr = f"substring(digests, place * {DIGEST_BYTES} + 1, {DIGEST_BYTES})"
        return self.table.selectExpr(
            f"inline(transform(slots, (s, place) -> struct({digest_expr} AS digest, s AS slot)))"
        )

    def look_up(self, probes: DataFrame, max_probes: int) -> DataFrame:
        """Add the ``slot`` for each ``digest``, or null if the slot it hashes to does not hold the same 32 bytes.

        Each digest should occur only a few times in ``probes``. ``max_probes`` is an upper bound on the probe count;
        if it far exceeds the index size, each bucket is replicated across several tasks.
        """
        num_groups = self.buckets * max(
            math.ceil(max_probes / self.buckets / PROBES_PER_GROUP), 1
        )
        keyed_probes = probes.withColumn(
            "group", pmod(xxhash64("digest"), lit(num_groups))
        )
        replicated_buckets = self.table.withColumn(
            "group",
            expr(f"explode(sequence(bucket, {num_groups - 1}, {self.buckets}))"),
        )
        schema = StructType(
            [
                *keyed_probes.schema,
                StructField("slot", self.table.schema["slots"].dataType.elementType),
            ]
        )
        return (
            keyed_probes.groupBy("group")
            .cogroup(replicated_buckets.groupBy("group"))
            .applyInArrow(_look_up, schema)
            .drop("group")
        )
