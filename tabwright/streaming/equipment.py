"""Streaming jobs for equipment sales and price requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabwright.functions.metrics import huber_term
from tabwright.learning.model import Model
from tabwright.operators.bounded import create_empty_df
from tabwright.operators.vocabulary import label_encode
from tabwright.plans.equipment.declared import (
    COMBINATION_COLUMN,
    Declared,
    read_declared_attributes,
)
from tabwright.plans.equipment.saved import (
    COVERAGE_COUNT_EXPRS,
    load_latest_price_model,
)
from tabwright.plans.equipment.scoring import score_requests, score_sales
from tabwright.plans.equipment.validation import (
    SALE_MONTH_EXPR,
    numeric_columns_sql,
    valid_sales,
    with_status,
)
from tabwright.session import run_concurrently
from tabwright.sources.storage import resolve_output_folder
from tabwright.streaming.backfill import backfill, open_table_stream
from tabwright.streaming.resends import deduplicate_stream
from tabwright.streaming.sinks import SummaryTable, append_to_table, read_appended

VOCABULARY_TABLE = SummaryTable(
    "vocabulary",
    {
        COMBINATION_COLUMN: "STRING",
        "combination_code": "BIGINT",
        "sale_count": "BIGINT",
        "first_sold": "DATE",
        "last_sold": "DATE",
    },
    {
        "sale_count": "sum(sale_count)",
        "first_sold": "min(first_sold)",
        "last_sold": "max(last_sold)",
    },
)

DAILY_LOSS_TABLE = SummaryTable(
    "daily_loss",
    {
        "sale_date": "DATE",
        "scored_count": "BIGINT",
        "unseen_count": "BIGINT",
        "huber_loss": "DOUBLE",
    },
    {
        "scored_count": "sum(scored_count)",
        "unseen_count": "sum(unseen_count)",
        "huber_loss": "try_divide(sum(huber_loss * scored_count), sum(scored_count))",
    },
)

QUOTE_COLUMNS = {
    "request_id": "BIGINT",
    "received_at": "TIMESTAMP_NTZ",
    "status": "STRING",
    "price": "DOUBLE",
}


def start_intake(
    sales: DataFrame,
    declared: Declared,
    output: str,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Append features of valid sales to ``features``, partitioned by sale month, and invalid sales to ``quarantine``."""
    features = valid_sales(sales, declared).selectExpr(
        *numeric_columns_sql(), SALE_MONTH_EXPR
    )
    return [
        append_to_table(features, output, "features", trigger_interval, ["sale_month"]),
        append_to_table(
            with_status(sales, declared).filter("status != 'ok'"),
            output,
            "quarantine",
            trigger_interval,
        ),
    ]


def start_vocabulary(
    sales: DataFrame,
    declared: Declared,
    codes: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update :data:`VOCABULARY_TABLE`. ``codes`` maps each combination to its declared code."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        agg_exprs = (
            "count(*) AS sale_count",
            "min(sale_date) AS first_sold",
            "max(sale_date) AS last_sold",
        )
        stats_df = batch_df.groupBy(COMBINATION_COLUMN).agg(*map(F.expr, agg_exprs))
        return label_encode(
            stats_df,
            COMBINATION_COLUMN,
            codes,
            codes_bytes=declared.codes_bytes(COMBINATION_COLUMN),
        )

    return VOCABULARY_TABLE.maintain(
        valid_sales(sales, declared).select(COMBINATION_COLUMN, "sale_date"),
        aggregate_batch,
        output,
        trigger_interval,
    )


def start_quoting(
    requests: DataFrame,
    model: Model,
    declared: Declared,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one quote or rejection per request to ``quotes``. Request IDs never expire from the deduplication state."""
    quotes = score_requests(
        model, deduplicate_stream(requests, ["request_id"]), declared
    )
    return append_to_table(
        quotes.select(*QUOTE_COLUMNS), output, "quotes", trigger_interval
    )


def start_daily_loss(
    sales: DataFrame,
    model: Model,
    declared: Declared,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update :data:`DAILY_LOSS_TABLE` with the model's loss and coverage per sale date."""
    scored_df = score_sales(model, valid_sales(sales, declared))
    losses = scored_df.select(
        "sale_date", "predicted", huber_term("log_price", "predicted").alias("loss")
    )
    agg_exprs = [
        F.expr(expr) for expr in (*COVERAGE_COUNT_EXPRS, "avg(loss) AS huber_loss")
    ]
    return DAILY_LOSS_TABLE.maintain(
        losses,
        lambda batch_df: batch_df.groupBy("sale_date").agg(*agg_exprs),
        output,
        trigger_interval,
    )


def _load_model_and_declared(spark: SparkSession, data_dir: str) -> list:
    return run_concurrently(
        spark,
        lambda: load_latest_price_model(spark, data_dir),
        lambda: read_declared_attributes(spark, data_dir),
    )


def stream_equip_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the sales table as a stream, and count valid rows by month and quarantined rows by status."""
    output = resolve_output_folder(spark, output)
    sales_stream = open_table_stream(spark, data_dir, "equip_sales", output)
    for query in start_intake(
        sales_stream, read_declared_attributes(spark, data_dir), output
    ):
        query.awaitTermination()
    valid_df = read_appended(
        spark, output, "features", {"log_price": "DOUBLE", "sale_month": "STRING"}
    )
    quarantined_df = read_appended(spark, output, "quarantine", {"status": "STRING"})
    sales = valid_df.selectExpr("*", "'ok' AS status").union(
        quarantined_df.selectExpr("NULL", "''", "status")
    )
    agg_exprs = ("count(*) AS sale_count", "avg(log_price) AS mean_log_price")
    return sales.groupBy("status", "sale_month").agg(*map(F.expr, agg_exprs))


def stream_equip_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the sales table through the vocabulary job, and return the observed combinations."""
    output, declared = resolve_output_folder(spark, output), read_declared_attributes(
        spark, data_dir
    )
    codes = declared.codes(spark, COMBINATION_COLUMN)
    backfill(
        spark,
        data_dir,
        "equip_sales",
        lambda sales: start_vocabulary(sales, declared, codes, output),
        output,
    )
    return VOCABULARY_TABLE.read(spark, output)


def stream_equip_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the request table as a stream with the latest saved price model, and return the quotes."""
    (model, declared), output = _load_model_and_declared(
        spark, data_dir
    ), resolve_output_folder(spark, output)
    if model is None:
        return create_empty_df(spark, QUOTE_COLUMNS)
    backfill(
        spark,
        data_dir,
        "equip_requests",
        lambda stream: start_quoting(stream, model, declared, output),
        output,
    )
    return read_appended(spark, output, "quotes", QUOTE_COLUMNS)


def stream_equip_daily_loss(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the sales table as a stream with the latest saved price model, and return the daily loss."""
    (model, declared), output = _load_model_and_declared(
        spark, data_dir
    ), resolve_output_folder(spark, output)
    if model is None:
        return create_empty_df(spark, DAILY_LOSS_TABLE.columns)
    backfill(
        spark,
        data_dir,
        "equip_sales",
        lambda sales: start_daily_loss(sales, model, declared, output),
        output,
    )
    return DAILY_LOSS_TABLE.read(spark, output)
