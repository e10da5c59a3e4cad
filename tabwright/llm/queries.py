"""Jobs that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from tabwright.llm.columns import null_to_empty, word_count
from tabwright.llm.decontamination import Decontaminator
from tabwright.llm.html_text import extract_text
from tabwright.llm.joins import adaptive_left_join
from tabwright.llm.mixing import (
    mix,
    plan_mix,
    compute_source_sizes,
    with_cyclic_weights,
)
from tabwright.llm.quality import QualityFilter
from tabwright.llm.sharding import shard_id, write_shards
from tabwright.llm.simhash import SimHashDedup
from tabwright.llm.tables import read_corpus
from tabwright.llm.token_files import read_token_files, write_token_files
from tabwright.llm.tokenizing import resolve_tokenizer_path
from tabwright.sources.storage import resolve_output_folder
from tabwright.workspace import materialize

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24
TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").select("doc_id", "quality")


def build_source_mix_plan(docs: DataFrame, size: Column) -> DataFrame:
    """Plan a corpus-sized mix with source weights cycling through 5, 2 and 1 and at most 3 repeats per source."""
    return plan_mix(
        with_cyclic_weights(compute_source_sizes(docs, size), SOURCE_WEIGHTS),
        share=1.0,
        max_repeats=3.0,
    )


def tokenize_and_verify(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's ``start``, ``n_tokens`` and the CRC-32 of its token ids."""
    output_dir = resolve_output_folder(docs.sparkSession, output)
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        EOS_TOKEN_ID,
        by_words=True,
    )
    return read_token_files(docs.sparkSession, output_dir).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the cutoffs certified for its language."""
    verdicts_df = QualityFilter().verdicts(
        read_corpus(spark, data_dir, "documents"), read_quality_labels(spark, data_dir)
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return verdicts_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", failed_rules
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and its component's minimum id (Hamming distance <= 3)."""
    return SimHashDedup().groups(read_corpus(spark, data_dir, "documents"))


def contamination_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains at least half of a benchmark item, in any order."""
    docs, benchmark = (
        read_corpus(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return Decontaminator().verdicts(docs, benchmark)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count (``size``), its source's size and target, and the words sampled (``taken``)."""
    docs = read_corpus(spark, data_dir, "documents").withColumn(
        "size", word_count(null_to_empty("text"))
    )
    sizes_df = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"), "doc_id", "source", "size"
        ),
        "sizes",
    )
    plan = build_source_mix_plan(sizes_df, col("size"))
    sampled_sizes_df = (
        mix(sizes_df, plan).groupBy("row").agg(F.sum("size").alias("taken"))
    )
    report_df = adaptive_left_join(
        sizes_df.join(sampled_sizes_df, "row", "left"),
        plan,
        "source",
        spread=col("row"),
    )
    return report_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
        "rate",
    )


def token_file_listing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and list their contents; see :func:`tokenize_and_verify`."""
    return tokenize_and_verify(
        read_corpus(spark, data_dir, "documents"), output, tokenizer_dir
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    extracted_df = extract_text(read_corpus(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def shard_listing(
    spark: SparkSession, data_dir: str, output: str | None = None, shards: int = SHARDS
) -> DataFrame:
    """Write all documents to shards, then return each one's shard and slot, and its shard if one more were added."""
    sharded_df = write_shards(
        read_corpus(spark, data_dir, "documents"),
        "doc_id",
        shards,
        resolve_output_folder(spark, output),
    )
    return sharded_df.select(
        "doc_id",
        (octet_length(null_to_empty("text")).cast("bigint") + 8).alias("size"),
        crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_id(sharded_df, "doc_id", shards + 1).alias("grown_shard"),
    )
