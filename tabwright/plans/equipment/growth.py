"""Cardinality and frequency of attribute combinations in the sales. Cardinality sets the network's input width."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr

from tabwright.operators.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    frequent_values,
    merge_sketches,
)
from tabwright.plans.equipment.declared import COMBINATION_COLUMN
from tabwright.plans.equipment.validation import SALE_MONTH_EXPR, read_valid_sales


def approx_equip_combination_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct combinations."""
    monthly_df = (
        read_valid_sales(spark, data_dir)
        .groupBy(expr(SALE_MONTH_EXPR))
        .agg(
            expr("count(*) AS sale_count"),
            distinct_sketch([COMBINATION_COLUMN]).alias("sketch"),
        )
    )
    # The unpartitioned window holds only one sketch per calendar month, regardless of the number of sales.
    cumulative_sketch = merge_sketches("sketch").over(Window.orderBy("sale_month"))
    estimates = {
        "month_estimate": estimate_distinct_count("sketch"),
        "cumulative_estimate": estimate_distinct_count(cumulative_sketch),
    }
    return monthly_df.withColumns(estimates).drop("sketch")


def approx_equip_frequent_combinations(
    spark: SparkSession, data_dir: str, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the combinations that make up at least ``share`` of the valid sales, with approximate counts."""
    frequent_df = frequent_values(
        read_valid_sales(spark, data_dir), COMBINATION_COLUMN, share, tolerance
    )
    return frequent_df.withColumnRenamed("total_rows", "valid_sales")
