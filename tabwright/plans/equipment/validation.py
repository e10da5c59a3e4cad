"""Validation rules and derived features for equipment sales and price requests."""

from __future__ import annotations

import operator
from functools import cache, lru_cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from tabwright.functions import sqltext
from tabwright.functions.scalars import (
    FALSY_STRINGS,
    date_parts,
    falsy_to_zero,
    interaction_features,
    log_transform_target,
    parse_timestamp,
    square_features,
    is_valid_slot_prefix,
)
from tabwright.plans.equipment.declared import (
    MAIN_ATTR_COLUMN,
    SLOT_COLUMNS,
    Declared,
    read_declared_attributes,
    read_sales,
    with_combination,
)
from tabwright.sources.json_files import json_array_scan
from tabwright.sources.storage import child, resolve_output_folder, write_by_outcome
from tabwright.sources.tables import EQUIPMENT_COLUMNS, SALE_COLUMNS

REQUIRED_NUMERIC_COLUMNS = tuple(
    column for column, sql_type in SALE_COLUMNS.items() if sql_type == "BIGINT"
)
SLOT_VALUE_COLUMNS = tuple(f"{slot}_value" for slot in SLOT_COLUMNS)
SQUARED_FEATURES = {"level_sq": "equip_level", "main_value_sq": "main_attrs_value"}
INTERACTION_FEATURES = {
    "level_x_value": ("equip_level", "main_attrs_value"),
    "level_x_count": ("equip_level", "added_attr_num"),
    "value_x_count": ("main_attrs_value", "added_attr_num"),
}

# Numeric features of the price model, in input order.
NUMERIC_FEATURES = (
    "repair_num",
    "pay_year",
    "pay_month",
    "pay_day",
    "added_attr_num",
    "equip_level",
    "serverid",
    "sale_days",
    "kindid",
    "main_attrs_value",
    *SLOT_VALUE_COLUMNS,
    *SQUARED_FEATURES,
    *INTERACTION_FEATURES,
)

SALE_MONTH_EXPR = "left(string(sale_date), 7) AS sale_month"

_SLOT_VALUE_PATTERN = sqltext.text(
    rf"\A(?:-?\d++(?:\.\d++)?|{'|'.join(FALSY_STRINGS)})\z"
)


def read_sales_json(spark: SparkSession, path: str) -> DataFrame:
    """Read sales from JSON array files, setting ``row_id`` to each record's position in the files."""
    return json_array_scan(spark, path, SALE_COLUMNS, position="row_id")


def read_requests_json(spark: SparkSession, path: str) -> DataFrame:
    """Read requests from JSON array files, filling a missing ``request_id`` with max id + 1 + record position."""
    requests = json_array_scan(
        spark, path, {"request_id": "BIGINT", **EQUIPMENT_COLUMNS}, position="place"
    )
    next_id = requests.selectExpr("coalesce(max(request_id) + 1, 0)").first()[0]
    return requests.withColumn(
        "request_id", coalesce("request_id", col("place") + next_id)
    ).drop("place")


@lru_cache(maxsize=8)
def _validation_rules(declared: Declared, priced: bool) -> dict[str, Column]:
    """Return the conditions a valid row must satisfy, keyed by failure status, in evaluation order."""
    slot_names = ("", *declared.slot_names)
    rules = {
        "unknown_main": expr(sqltext.isin_expr(MAIN_ATTR_COLUMN, declared.main_names)),
        "unknown_slot": expr(
            " AND ".join(sqltext.isin_expr(slot, slot_names) for slot in SLOT_COLUMNS)
        ),
        "slot_gap": is_valid_slot_prefix(SLOT_COLUMNS),
        "bad_date": isnotnull(parse_timestamp("pay_date", strict=False)),
        "missing_number": expr(
            " AND ".join(f"{column} IS NOT NULL" for column in REQUIRED_NUMERIC_COLUMNS)
        ),
        "bad_slot_value": expr(
            " AND ".join(
                f"({c} IS NULL OR {c} RLIKE {_SLOT_VALUE_PATTERN})"
                for c in SLOT_VALUE_COLUMNS
            )
        ),
    }
    if priced:
        rules["bad_price"] = expr(f"{sqltext.finite('price')} >= 0")
    return rules


def with_status(df: DataFrame, declared: Declared) -> DataFrame:
    """Add a ``status`` column with the first failed rule, or ``ok``. Validates ``price`` if the column exists.

    This is a projection, so it needs no shuffle and works on streaming DataFrames.
    """
    status = lit("ok")
    for failure_status, rule in reversed(
        _validation_rules(declared, "price" in df.columns).items()
    ):
        status = when(rule, status).otherwise(failure_status)
    return df.withColumn("status", status)


def filter_valid(df: DataFrame, declared: Declared) -> DataFrame:
    """Return the rows that pass all validation rules, unchanged."""
    return df.filter(
        reduce(
            operator.and_, _validation_rules(declared, "price" in df.columns).values()
        )
    )


@cache
def _derived_columns(priced: bool) -> dict[str, Column]:
    sale_date = expr("try_cast(pay_date AS DATE)")
    return {
        "sale_date": sale_date,
        **date_parts(sale_date, "pay_"),
        **{column: falsy_to_zero(column) for column in SLOT_VALUE_COLUMNS},
        **square_features(SQUARED_FEATURES),
        **interaction_features(INTERACTION_FEATURES),
        **({"log_price": log_transform_target("price")} if priced else {}),
    }


def with_features(df: DataFrame) -> DataFrame:
    """Add ``sale_date``, ``combination``, all :data:`NUMERIC_FEATURES` and, if ``price`` exists, ``log_price``.

    Invalid rows never raise an error, but the values are only meaningful for rows with status ``ok``.
    """
    return with_combination(df.withColumns(_derived_columns("price" in df.columns)))


def numeric_columns_sql() -> list[str]:
    """Return the SQL select expressions for the numeric feature table."""
    return [
        "row_id",
        *(f"double({feature}) AS {feature}" for feature in NUMERIC_FEATURES),
        "log_price",
    ]


def valid_sales(sales: DataFrame, declared: Declared) -> DataFrame:
    """Return the sales that pass validation, with derived features added."""
    return with_features(filter_valid(sales, declared))


def read_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_sales(
        read_sales(spark, data_dir), read_declared_attributes(spark, data_dir)
    )


def quarantine_invalid(
    sales: DataFrame, declared: Declared, output: str, strict: bool = False
) -> DataFrame:
    """Write valid and invalid ``sales`` separately. With ``strict``, any invalid sale fails the job."""
    validated = with_status(sales, declared)
    if strict:
        validated = validated.filter(
            "assert_true(status = 'ok', concat('sale ', row_id, ' is invalid: ', status)) IS NULL"
        )
    return write_by_outcome(validated, child(output, "sales"))


def equip_validate_sales(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate all sales and quarantine those that would abort or corrupt training."""
    sales = read_sales(spark, data_dir)
    declared = read_declared_attributes(spark, data_dir)
    return quarantine_invalid(
        sales, declared, resolve_output_folder(spark, output), strict
    ).select("row_id", "status")


def equip_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled numeric features and log price of each valid sale."""
    return read_valid_sales(spark, data_dir).selectExpr(*numeric_columns_sql())
