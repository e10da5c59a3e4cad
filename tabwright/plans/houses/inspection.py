"""Profiling and preview jobs for the house tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.frames import (
    head_rows,
    select_by_position,
    slice_rows,
    table_profile,
    union_with_origin,
)
from tabwright.plans.houses.preparation import read_houses

PREVIEW_COLUMNS = (0, 1, 2, 3, -3, -2, -1)


def house_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape of both tables and each column's role, kind and missing value count."""

    def build_profile(table_name: str, df: DataFrame, has_label: bool) -> DataFrame:
        role_expr = f"""CASE WHEN column_no = 0 THEN 'id'
                        WHEN {has_label} AND column_no = column_count - 1 THEN 'label'
                        ELSE 'feature' END AS column_role"""
        return table_profile(df).selectExpr(
            f"'{table_name}' AS table_name",
            "column_name",
            "column_no",
            role_expr,
            "* EXCEPT (column_name, column_no)",
        )

    train, test = read_houses(spark, data_dir)
    return build_profile("house_train", train, has_label=True).union(
        build_profile("house_test", test, has_label=False)
    )


def house_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the leading and trailing columns of the first four training rows and rows ``[-4:-1]`` of the union."""
    train, test = read_houses(spark, data_dir)
    columns = ["origin", *select_by_position(train, PREVIEW_COLUMNS).columns]
    combined = union_with_origin(train, test).selectExpr(
        *columns, "origin = 'test' AS below"
    )
    head = head_rows(combined.filter("NOT below"), 4, ["house_id"])
    tail = slice_rows(combined, -4, -1, ["below", "house_id"])
    return head.selectExpr("'head' AS preview", "row_index", *columns).union(
        tail.selectExpr("'end'", "row_index", *columns)
    )
