"""Schemas and readers for the input tables, which are stored in one folder as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions import sqltext
from tabwright.sources.storage import child, escape_glob

MAX_BATCH_BYTES = 256 << 30

READING_COLUMNS = dict.fromkeys(
    ("rsrp", "rsrq", "snr", "rat", "cid", "ispoor"), "BIGINT"
)

EQUIPMENT_COLUMNS = {
    "pay_date": "STRING",
    "repair_num": "BIGINT",
    "added_attr_num": "BIGINT",
    "equip_level": "BIGINT",
    "serverid": "BIGINT",
    "sale_days": "BIGINT",
    "kindid": "BIGINT",
    "main_attrs": "STRING",
    "main_attrs_value": "BIGINT",
    "agg_added_first": "STRING",
    "agg_added_first_value": "STRING",
    "agg_added_second": "STRING",
    "agg_added_second_value": "STRING",
    "agg_added_third": "STRING",
    "agg_added_third_value": "STRING",
}

SALE_COLUMNS = {**EQUIPMENT_COLUMNS, "price": "DOUBLE"}

HOUSE_COLUMNS = {
    "house_id": "BIGINT",
    "dwelling_class": "BIGINT",
    "zoning": "STRING",
    "lot_frontage": "DOUBLE",
    "lot_area": "DOUBLE",
    "street_surface": "STRING",
    "alley_access": "STRING",
    "lot_shape": "STRING",
    "district": "STRING",
    "building_kind": "STRING",
    "overall_grade": "BIGINT",
    "overall_upkeep": "BIGINT",
    "year_built": "BIGINT",
    "year_remodeled": "BIGINT",
    "roof_style": "STRING",
    "siding": "STRING",
    "veneer_sf": "DOUBLE",
    "foundation": "STRING",
    "basement_finish": "STRING",
    "total_bsmt_sf": "DOUBLE",
    "heating": "STRING",
    "central_air": "STRING",
    "first_flr_sf": "DOUBLE",
    "second_flr_sf": "DOUBLE",
    "full_baths": "BIGINT",
    "half_baths": "BIGINT",
    "bedrooms": "BIGINT",
    "kitchen_grade": "STRING",
    "fireplaces": "BIGINT",
    "garage_kind": "STRING",
    "garage_year": "BIGINT",
    "garage_cars": "BIGINT",
    "deck_sf": "DOUBLE",
    "pool_sf": "DOUBLE",
    "fence": "STRING",
    "parcel_count": "BIGINT",
    "month_sold": "BIGINT",
    "year_sold": "BIGINT",
    "sale_terms": "STRING",
}

PRICED_HOUSE_COLUMNS = {**HOUSE_COLUMNS, "sale_price": "DOUBLE"}

ATTRIBUTE_COLUMNS = {
    "attr": "STRING",
    "min_value": "BIGINT",
    "max_value": "BIGINT",
    "equip_level": "BIGINT",
}

MODEL_COLUMNS = {
    "model_id": "BIGINT",
    "task": "STRING",
    "scaler": "ARRAY<STRUCT<field: STRING, center: DOUBLE, spread: DOUBLE>>",
    "encoder": "ARRAY<STRUCT<field: STRING, category: STRING>>",
    "layers": (
        "ARRAY<STRUCT<weights: ARRAY<ARRAY<DOUBLE>>, bias: ARRAY<DOUBLE>, norm_mean: ARRAY<DOUBLE>, "
        "norm_var: ARRAY<DOUBLE>, norm_gain: ARRAY<DOUBLE>, norm_shift: ARRAY<DOUBLE>>>"
    ),
}

BATCH_LOG_COLUMNS = {
    "run_id": "BIGINT",
    "task": "STRING",
    "fold": "BIGINT",
    "epoch": "BIGINT",
    "phase": "STRING",
    "batch_no": "BIGINT",
    "logged_at": "TIMESTAMP_NTZ",
    "batch_rows": "BIGINT",
    "loss": "DOUBLE",
    "correct": "BIGINT",
}

TABLES = {
    "signal_readings": {"row_id": "BIGINT", **READING_COLUMNS},
    "equip_sales": {"row_id": "BIGINT", **SALE_COLUMNS},
    "equip_requests": {
        "request_id": "BIGINT",
        "received_at": "TIMESTAMP_NTZ",
        **EQUIPMENT_COLUMNS,
    },
    "main_attr_ranges": ATTRIBUTE_COLUMNS,
    "assist_attr_ranges": ATTRIBUTE_COLUMNS,
    "house_train": PRICED_HOUSE_COLUMNS,
    "house_test": HOUSE_COLUMNS,
    "cached_files": {
        "file_name": "STRING",
        "dataset": "STRING",
        "fetched_at": "TIMESTAMP_NTZ",
        "file_text": "STRING",
    },
    "file_manifest": {
        "file_name": "STRING",
        "dataset": "STRING",
        "published_sha1": "STRING",
    },
    "saved_models": MODEL_COLUMNS,
    "batch_logs": BATCH_LOG_COLUMNS,
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of :data:`TABLES`, stored as either a single file or a folder of files."""
    return spark.read.schema(sqltext.to_ddl(TABLES[table])).parquet(
        child(data_dir, f"{table}.parquet")
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batch_bytes: int = MAX_BATCH_BYTES,
    paused: bool = False,
) -> DataFrame:
    """Stream the existing and new files of one of :data:`TABLES`, regardless of file age.

    A backlog is split into micro-batches by ``batch_bytes``. A ``paused`` stream discovers no new files, but still
    completes any uncommitted micro-batch in its checkpoint.
    """
    # The file source treats a plain path as a directory, whereas a glob can also match a single file.
    pattern = child(
        escape_glob(data_dir), f"{{{table}}}.{'paused' if paused else 'parquet'}"
    )
    reader = spark.readStream.schema(sqltext.to_ddl(TABLES[table]))
    return reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d").parquet(
        pattern
    )
