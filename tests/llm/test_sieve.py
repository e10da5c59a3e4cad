"""Test selecting and dropping rows by file position against equivalent DataFrame filters."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tabwright.llm import sieve
from tabwright.llm.sieve import (
    drop_rows_at,
    select_rows_at,
    row_location,
    ensure_materialized,
)
from tests.llm.support import collect_multiset, settings, with_conflicting_columns
from tests.support import get_physical_plan

NUM_FILES = 4
NUM_ROWS = NUM_FILES * (sieve.ROWS_PER_BLOCK + 100)
SAMPLE_CONDITION = "pmod(xxhash64(id), 3) = 0"


@pytest.fixture(scope="module")
def numbers(spark, tmp_path_factory):
    """Return sequential IDs backed by Parquet files that each span two row blocks."""
    path = str(tmp_path_factory.mktemp("sieve") / "some numbers")
    spark.range(0, NUM_ROWS, numPartitions=NUM_FILES).write.parquet(path)
    return spark.read.parquet(path)


def select_row_positions(df, condition):
    return df.filter(condition).select(row_location(df))


def summary(df):
    return df.selectExpr("count(*)", "sum(id)", "bit_xor(xxhash64(id))").first()


def test_drops_only_specified_rows_without_shuffle(numbers):
    filtered_df = drop_rows_at(numbers, select_row_positions(numbers, SAMPLE_CONDITION))
    assert "Exchange hashpartitioning" not in get_physical_plan(filtered_df)
    assert summary(filtered_df) == summary(numbers.filter(f"NOT {SAMPLE_CONDITION}"))


def test_bitmap_batches_split_by_file_and_block_and_scan_only_their_files(
    spark, numbers, monkeypatch
):
    bitmap_counts = []
    original_broadcast = broadcast
    partition_counts = []
    original_materialize = sieve.materialize

    def broadcast_spy(df):
        bitmap_counts.append(df.count())
        return original_broadcast(df)

    def materialize_spy(df, purpose):
        if purpose == "sifted":
            partition_counts.append(df.rdd.getNumPartitions())
        return original_materialize(df, purpose)

    monkeypatch.setattr(sieve, "WAVE_BITMAPS", 3)
    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    monkeypatch.setattr(sieve, "materialize", materialize_spy)
    positions = select_row_positions(numbers, SAMPLE_CONDITION)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert summary(drop_rows_at(numbers, positions)) == summary(
            numbers.filter(f"NOT {SAMPLE_CONDITION}")
        )
    assert bitmap_counts == [3, 3, 2] and partition_counts == [2, 2]
    assert summary(
        select_rows_at(numbers, row_location(numbers), positions.union(positions))
    ) == summary(numbers.filter(SAMPLE_CONDITION))


def test_batched_drop_preserves_files_without_matching_rows(numbers, monkeypatch):
    monkeypatch.setattr(sieve, "WAVE_BITMAPS", 1)
    is_first_or_last = f"id IN (0, {NUM_ROWS - 1})"
    assert summary(
        drop_rows_at(numbers, select_row_positions(numbers, is_first_or_last))
    ) == summary(numbers.filter(f"NOT {is_first_or_last}"))


def test_only_simple_parquet_scans_skip_materialization(spark, numbers, tmp_path):
    scan_df = numbers.alias("numbers").filter("id < 4").selectExpr("id + 1 AS id")
    assert (
        ensure_materialized(scan_df) is scan_df
        and select_row_positions(scan_df, "true").distinct().count() == 4
    )
    scan_df.write.json(str(tmp_path / "lines"))
    exploded_df = scan_df.selectExpr("explode(array(id, id)) AS id")
    for df in (
        exploded_df,
        scan_df.union(scan_df),
        scan_df.distinct(),
        spark.read.json(str(tmp_path / "lines")),
    ):
        materialized_df = ensure_materialized(df)
        assert materialized_df is not df and collect_multiset(
            materialized_df
        ) == collect_multiset(df)


def test_drop_handles_conflicting_columns_and_empty_inputs(numbers):
    names = ("_metadata", "file", "stretch", "bit", "bitmap", "place")
    df = with_conflicting_columns(numbers.filter("id < 3")).selectExpr(
        "*", *(f"NULL + 1 AS {name}" for name in names)
    )
    df = ensure_materialized(df.coalesce(1))
    filtered_df = drop_rows_at(df, select_row_positions(df, "id = 1"))
    assert filtered_df.columns == df.columns and collect_multiset(
        filtered_df
    ) == collect_multiset(df.filter("id != 1"))
    assert collect_multiset(
        drop_rows_at(df, select_row_positions(df, "false"))
    ) == collect_multiset(df)
    assert drop_rows_at(
        ensure_materialized(df.limit(0)), select_row_positions(df, "true")
    ).isEmpty()
