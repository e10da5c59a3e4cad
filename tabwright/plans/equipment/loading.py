"""Load the full sales history from a single JSON array file of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.plans.equipment.declared import Declared
from tabwright.plans.equipment.validation import with_status
from tabwright.sources.json_files import json_array_load
from tabwright.sources.storage import (
    child,
    escape_glob,
    move_aside_existing_output,
    move_folder,
    write_by_outcome,
)
from tabwright.sources.tables import SALE_COLUMNS


def load_sales_file(
    spark: SparkSession, path: str, declared: Declared, output: str
) -> DataFrame:
    """Parse and validate every record in the file and write ``sales``, separating valid from invalid rows.

    Returns all records with their ``status``. ``row_id`` is a record's 1-based position in the file. The output is staged
    and replaces an existing table only after the last record is read, so a truncated or malformed file leaves it intact.
    """
    sales = json_array_load(spark, path, SALE_COLUMNS).withColumnRenamed(
        "record_no", "row_id"
    )
    staging_path = child(output, "sales_loading")
    table_path = child(output, "sales")
    staged_df = write_by_outcome(with_status(sales, declared), staging_path)
    move_aside_existing_output(spark, table_path)
    move_folder(spark, staging_path, table_path)
    return spark.read.schema(staged_df.schema).parquet(escape_glob(table_path))
