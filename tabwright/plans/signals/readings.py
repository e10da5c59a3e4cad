"""Deduplication of raw radio readings, and reports on its effect.

Readings with the same measures and categories are duplicates; only the first is kept, even if the
labels differ. A deduplicated reading is *usable* if all three measures are non-null and its label is 0 or 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from tabwright.operators.frames import dedup_keep_first, head_rows, tail_rows
from tabwright.operators.ranking import with_row_index
from tabwright.operators.scaling import (
    Scaler,
    merge_moments,
    partial_moments,
    with_stddev,
)
from tabwright.operators.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    merge_sketches,
)
from tabwright.session import run_concurrently
from tabwright.sources.csv_files import csv_scan, csv_sink
from tabwright.sources.storage import child, resolve_output_folder
from tabwright.sources.tables import READING_COLUMNS, read_table
from tabwright.workspace import materialize

MEASURE_COLUMNS = ("rsrp", "rsrq", "snr")
CATEGORICAL_COLUMNS = ("rat", "cid")
DEDUP_KEY = (*MEASURE_COLUMNS, *CATEGORICAL_COLUMNS)
LABEL_COLUMN = "ispoor"

MEASURES_NOT_NULL = " AND ".join(
    f"{measure} IS NOT NULL" for measure in MEASURE_COLUMNS
)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signal_readings")


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load readings from CSV files with a header, setting ``row_id`` to each record's position in the files."""
    return csv_scan(spark, path, READING_COLUMNS, position="row_id")


def refine(readings: DataFrame) -> DataFrame:
    """Deduplicate readings on :data:`DEDUP_KEY`, keeping the first by ``row_id``."""
    return dedup_keep_first(readings, DEDUP_KEY, "row_id")


def usable(deduplicated: DataFrame) -> DataFrame:
    """Filter deduplicated readings to those usable for training: non-null measures and a label of 0 or 1."""
    return deduplicated.filter(f"{MEASURES_NOT_NULL} AND {LABEL_COLUMN} IN (0, 1)")


def materialize_usable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the usable readings so that multiple passes share one deduplication."""
    return materialize(usable(refine(read_readings(spark, data_dir))), "usable")


def write_refined_readings(readings: DataFrame, output: str) -> DataFrame:
    """Deduplicate the readings, write them to the ``refined`` CSV dataset, and read them back."""
    return csv_sink(refine(readings), child(output, "refined"))


def signal_refine_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the readings and write the result as CSV."""
    return write_refined_readings(
        read_readings(spark, data_dir), resolve_output_folder(spark, output)
    )


def _count_labels_by_key(readings: DataFrame) -> DataFrame:
    """Return the row count and first ``row_id`` per key and label. Pre-aggregates hot keys before any window."""
    return readings.groupBy(*DEDUP_KEY, LABEL_COLUMN).agg(
        expr("count(*) AS votes"), expr("min(row_id) AS first_row")
    )


def signal_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each label before and after deduplication, ranked by the deduplicated count."""
    is_first_expr = (
        f"first_row = min(first_row) OVER (PARTITION BY {', '.join(DEDUP_KEY)}) AS kept"
    )
    counts = (
        _count_labels_by_key(read_readings(spark, data_dir))
        .selectExpr(LABEL_COLUMN, "votes", is_first_expr)
        .filter(f"{LABEL_COLUMN} IS NOT NULL")
        .groupBy(LABEL_COLUMN)
        .agg(expr("sum(votes) AS raw_count"), expr("count_if(kept) AS refined_count"))
    )
    ranked = with_row_index(counts, [desc("refined_count"), LABEL_COLUMN])
    return ranked.selectExpr(
        LABEL_COLUMN,
        "raw_count",
        "refined_count",
        "int(row_index + 1) AS frequency_rank",
    )


def signal_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List keys with conflicting labels, and count the labelled readings that disagree with the retained label."""
    agg_exprs = (
        "min(first_row) AS first_row_id",
        f"min_by({LABEL_COLUMN}, first_row) AS kept_label",
        "sum(votes) AS reading_count",
        f"sum(if({LABEL_COLUMN} = 1, votes, 0)) AS weak_count",
        f"sum(if({LABEL_COLUMN} = 0, votes, 0)) AS normal_count",
        "sum(labelled) - min_by(labelled, first_row) AS overruled_count",
        f"count({LABEL_COLUMN}) AS labels",
    )
    label_counts = _count_labels_by_key(read_readings(spark, data_dir)).selectExpr(
        "*", f"if({LABEL_COLUMN} IS NULL, 0, votes) AS labelled"
    )
    conflicts = (
        label_counts.groupBy(*DEDUP_KEY).agg(*map(expr, agg_exprs)).filter("labels > 1")
    )
    return conflicts.selectExpr("first_row_id", "* EXCEPT (first_row_id, labels)")


def signal_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weak and normal readings by class share and mean z-score of each measure.

    Overall statistics are merged from the per-class moments, so the readings are scanned only once.
    """
    class_moments = materialize(
        partial_moments(
            usable(refine(read_readings(spark, data_dir))),
            MEASURE_COLUMNS,
            [LABEL_COLUMN],
        )
    )
    overall = with_stddev(merge_moments(class_moments), ddof=0)
    joined = class_moments.join(
        overall.selectExpr("feature", "row_count AS total", "mean AS center", "std"),
        "feature",
    )
    zscore_expr = "if(std = 0, 0D, (mean - center) / std)"
    mean_z_exprs = (
        f"max({zscore_expr}) FILTER (WHERE feature = '{m}') AS mean_z_{m}"
        for m in MEASURE_COLUMNS
    )
    agg_exprs = (
        "max(row_count) AS reading_count",
        "max(row_count / total) AS share",
        *mean_z_exprs,
    )
    return joined.groupBy(LABEL_COLUMN).agg(*map(expr, agg_exprs))


def signal_head_tail(spark: SparkSession, data_dir: str, rows: int = 3) -> DataFrame:
    """Preview the first and last deduplicated readings, with raw and standardised measures."""
    deduplicated = materialize(refine(read_readings(spark, data_dir)), "refined")
    scaler, row_count = run_concurrently(
        spark,
        lambda: Scaler.fit_population(deduplicated, MEASURE_COLUMNS),
        deduplicated.count,
    )
    head = head_rows(deduplicated, rows, ["row_id"]).selectExpr("'head' AS side", "*")
    tail = tail_rows(deduplicated, rows, ["row_id"], row_count).selectExpr(
        "'tail' AS side", "*"
    )
    return scaler.transform(head.union(tail), prefix="z_")


def approx_signal_refined_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deduplicated row count per cell class and overall, without shuffling the raw readings."""
    cell_sketches = (
        read_readings(spark, data_dir)
        .groupBy(expr("coalesce(string(cid), 'null') AS cell"))
        .agg(
            expr("count(*) AS reading_count"),
            distinct_sketch(DEDUP_KEY).alias("sketch"),
        )
    )
    overall = cell_sketches.select(
        lit("all"), expr("coalesce(sum(reading_count), 0L)"), merge_sketches("sketch")
    )
    return cell_sketches.union(overall).select(
        "cell",
        "reading_count",
        estimate_distinct_count("sketch").alias("refined_estimate"),
    )
