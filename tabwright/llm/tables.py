"""Schemas of the corpus tables, which are stored in one directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.functions import sqltext
from tabwright.sources.storage import child

CORPUS_TABLES = {
    "documents": {
        "doc_id": "BIGINT",
        "text": "STRING",
        "lang": "STRING",
        "source": "STRING",
        "n_chars": "BIGINT",
    },
    "embeddings": {"vec_id": "BIGINT", "embedding": "ARRAY<DOUBLE>", "label": "BIGINT"},
    "labels": {"doc_id": "BIGINT", "quality": "BIGINT", "toxic": "BIGINT"},
    "benchmark": {"item_id": "BIGINT", "text": "STRING"},
    "pages": {"page_id": "BIGINT", "url": "STRING", "html": "STRING"},
    "conversations": {
        "conv_id": "BIGINT",
        "turn": "BIGINT",
        "role": "STRING",
        "text": "STRING",
    },
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of :data:`CORPUS_TABLES` from either a single Parquet file or a directory of files."""
    return spark.read.schema(sqltext.to_ddl(CORPUS_TABLES[table])).parquet(
        child(data_dir, f"{table}.parquet")
    )
