"""Monitor valid data for feature drift in requests and out-of-range attribute values in sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabwright.functions import sqltext
from tabwright.learning.registry import get_latest_entry
from tabwright.operators.bounded import join_lookup, create_empty_df
from tabwright.operators.drift import DRIFT_COLUMNS, compute_feature_drift
from tabwright.plans.equipment.declared import (
    CATEGORICAL_COLUMNS,
    MAIN_ATTR_COLUMN,
    SLOT_COLUMNS,
    read_declared_attributes,
)
from tabwright.plans.equipment.preparation import deduplicate_requests
from tabwright.plans.equipment.saved import TASK
from tabwright.plans.equipment.validation import (
    NUMERIC_FEATURES,
    filter_valid,
    read_valid_sales,
    with_features,
)
from tabwright.sources.tables import read_table
from tabwright.workspace import materialize

# Requests are always newer than a model's training data, so date drift alone does not trigger a refresh.
DATE_PART_COLUMNS = ("pay_year", "pay_month", "pay_day")
REQUEST_DRIFT_COLUMNS = {
    "model_id": "BIGINT",
    "field": "STRING",
    "request_count": "BIGINT",
    **DRIFT_COLUMNS,
}
REQUEST_DRIFT_COLUMNS |= {"drifted": "BOOLEAN", "refresh_due": "BOOLEAN"}
_BYTES_PER_RANGE = 128


def equip_request_drift(
    spark: SparkSession, data_dir: str, max_shift: float = 0.5, max_unseen: float = 0.05
) -> DataFrame:
    """Measure drift between the valid requests and the latest saved model's training data, and flag if a refresh is due.

    A field has ``drifted`` if its mean shifted by more than ``max_shift`` in the model's scaled units, or if the share
    of requests with an unseen category exceeds ``max_unseen``. Requests are deduplicated first. Returns no rows if there
    is no complete model or no valid request.
    """
    entry = get_latest_entry(read_table(spark, data_dir, "saved_models"), TASK)
    if entry is None:
        return create_empty_df(spark, REQUEST_DRIFT_COLUMNS)
    valid_df = deduplicate_requests(
        filter_valid(
            read_table(spark, data_dir, "equip_requests"),
            read_declared_attributes(spark, data_dir),
        )
    )
    requests = materialize(
        with_features(valid_df).select(*NUMERIC_FEATURES, *CATEGORICAL_COLUMNS),
        "requests",
    )
    has_drifted = (F.abs("mean_shift") > max_shift) | (col("unseen_share") > max_unseen)
    drift_df = compute_feature_drift(
        requests, entry.model.features, NUMERIC_FEATURES, CATEGORICAL_COLUMNS
    )
    refresh_due_expr = f"bool_or(drifted AND NOT {sqltext.isin_expr('field', DATE_PART_COLUMNS)}) OVER () AS refresh_due"
    flagged_df = drift_df.withColumn("drifted", has_drifted.eqNullSafe(True))
    report = flagged_df.selectExpr(
        "*",
        f"{entry.model_id}L AS model_id",
        "row_count AS request_count",
        refresh_due_expr,
    )
    return report.select(*REQUEST_DRIFT_COLUMNS)


def audit_ranges(
    sales: DataFrame, main_ranges: DataFrame, slot_ranges: DataFrame
) -> DataFrame:
    """Check attribute values against their declared ranges, returning one row per attribute of each sale.

    ``sales`` must be valid and include the feature columns. ``slot_no`` 0 is the main attribute, and empty slots are
    skipped. ``status`` is ``below``, ``above``, ``ok``, or ``no_range`` if no range is declared for that attribute and
    equipment level. Sales are not shuffled unless the ranges are too large to broadcast.
    """
    bound_columns = ("min_value", "max_value")
    ranges = main_ranges.selectExpr(
        "struct(true AS is_main, attr, equip_level) AS declared", *bound_columns
    ).union(
        slot_ranges.selectExpr(
            "struct(false AS is_main, attr, equip_level)", *bound_columns
        )
    )
    size_bytes = ranges.selectExpr(
        f"coalesce(sum(octet_length(declared.attr) + {_BYTES_PER_RANGE}), 0)"
    ).first()[0]
    stack_args = ", ".join(
        f"{i}, equip_level, {name}, double({name}_value)"
        for i, name in enumerate([MAIN_ATTR_COLUMN, *SLOT_COLUMNS])
    )
    unpivot_expr = f"stack({1 + len(SLOT_COLUMNS)}, {stack_args}) AS (slot_no, equip_level, attr, attr_value)"
    attributes_df = sales.selectExpr("row_id", unpivot_expr).filter(
        "slot_no = 0 OR attr != ''"
    )
    keyed_df = attributes_df.selectExpr(
        "*", "struct(slot_no = 0 AS is_main, attr, equip_level) AS declared"
    )
    status_expr = """CASE WHEN min_value IS NULL THEN 'no_range'
                     WHEN attr_value < min_value THEN 'below'
                     WHEN attr_value > max_value THEN 'above'
                     ELSE 'ok' END AS status"""
    return join_lookup(keyed_df, ranges, "declared", size_bytes).selectExpr(
        "* EXCEPT (declared)", status_expr
    )


def equip_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag attribute values that pass validation but fall outside the declared range for their attribute and level."""
    ranges = (
        read_table(spark, data_dir, f"{kind}_attr_ranges")
        for kind in ("main", "assist")
    )
    return audit_ranges(read_valid_sales(spark, data_dir), *ranges)
