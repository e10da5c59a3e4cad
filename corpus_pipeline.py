"""Build token files from raw documents: quality filtering, near-deduplication, decontamination, mixing, tokenization.

Each stage takes the Spark session, the previous stage's output, and the directory containing the other input tables.
Every stage but the last passes its input columns through unchanged, regardless of their names; the last uses only
``doc_id`` and ``text``. No stage truncates long texts, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tabwright.llm.columns import null_to_empty, word_count
from tabwright.llm.decontamination import Decontaminator
from tabwright.llm.mixing import mix
from tabwright.llm.quality import QualityFilter
from tabwright.llm.queries import (
    read_quality_labels,
    build_source_mix_plan,
    tokenize_and_verify,
)
from tabwright.llm.simhash import SimHashDedup
from tabwright.llm.tables import read_corpus
from tabwright.session import build_session
from tabwright.sources.storage import child, resolve_output_folder, write_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rule or a threshold validated on ``labels``, including null and empty texts.

    Duplicate rows and rows with a null id or language are each evaluated on their own text.
    """
    return QualityFilter().keep(docs, read_quality_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of SimHash fingerprints linked by a Hamming distance of at most 3.

    Null and blank texts form one cluster, null ids sort last, and exact duplicate rows are kept only once.
    """
    return SimHashDedup(shingle_words=3, max_distance=3).keep(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any ``benchmark`` item. Null and empty texts are kept."""
    return Decontaminator().keep(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source's share of words matches its weight. Copies keep their id.

    Null is treated as a separate source, a null text has zero words, and rows with equal ids get the same random draw.
    """
    return mix(docs, build_source_mix_plan(docs, word_count(null_to_empty("text"))))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to token files and return the rows read back from those files.

    A null or empty text is written as just the end-of-sequence token.
    """
    return tokenize_and_verify(docs, output)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result under its stage name and reading it back.

    Token files are written to ``tokens``. If ``output`` is omitted, a new directory on shared storage is used.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    output = resolve_output_folder(spark, output)
    for name, stage in STAGES:
        options = {"output": child(output, "tokens")} if stage is write_tokens else {}
        docs = write_table(stage(spark, docs, sf_dir, **options), child(output, name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for each stage's result and the token files",
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.output).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
