"""Tests for joins on skewed keys."""

from pyspark.sql.functions import col, spark_partition_id

from tabwright.llm.joins import adaptive_left_join, fits_broadcast, with_group_min
from tabwright.workspace import materialize
from tests.llm.support import collect_multiset, settings, table
from tests.support import get_physical_plan

NO_BROADCAST_NO_AQE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_left_join_is_null_safe_and_keeps_unmatched_rows(spark, either_plan):
    left_df = table(
        spark, [("a", 1), ("a", 1), (None, 2), ("b", 3)], "key STRING, id INT"
    )
    right_df = table(spark, [("a", 10), (None, 20), ("c", 30)], "key STRING, value INT")
    expected = {("a", 1, 10): 2, (None, 2, 20): 1, ("b", 3, None): 1}
    assert (
        collect_multiset(adaptive_left_join(left_df, right_df, "key"))
        == collect_multiset(
            adaptive_left_join(left_df, right_df, "key", spread=col("id"))
        )
        == expected
    )


def test_fits_broadcast_uses_measured_size(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(
            spark.range(1).selectExpr("repeat('x', 5000) AS wide")
        )


def test_skips_broadcast_when_uncompressed_size_exceeds_threshold(spark):
    compressible_df = materialize(
        spark.range(100).selectExpr("id", "repeat('x', 5000) AS wide")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "Broadcast" in get_physical_plan(
            spark.range(10**6).join(compressible_df, "id", "left")
        )
        assert "Broadcast" not in get_physical_plan(
            adaptive_left_join(spark.range(10**6), compressible_df, "id")
        )


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(20_000).selectExpr("if(id % 10 = 0, id, -1) AS key", "id")
    with settings(spark, NO_BROADCAST_NO_AQE_SETTINGS):
        joined_df = adaptive_left_join(
            skewed_df,
            spark.range(-1, 50).selectExpr("id AS key", "id AS value"),
            "key",
            spread=col("id"),
        )
        group_min_df = with_group_min(skewed_df, "key", "id", "first")
        assert (
            largest_partition_share(joined_df) < 0.2
            and largest_partition_share(group_min_df) < 0.2
        )
        assert collect_multiset(group_min_df.filter("key = -1").select("first")) == {
            (1,): 18_000
        }
