"""End-to-end tests for the corpus pipeline, using synthetic documents that exercise every stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tabwright.llm.tables import read_corpus
from tabwright.llm.token_files import read_token_files
from tabwright.workspace import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_multiset,
    random_text,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEM = random_text("item", 30)
CLEAN_DOCS = [
    (i, random_text(i, 50), "en", "large" if i < 90 else "few") for i in range(100)
]
EDGE_CASE_DOCS = [
    (None, random_text("no id", 50), None, None),
    (100, random_text("long", 20_000), "en", None),
]
LOW_QUALITY_DOCS = [
    (200 + i, random_text(f"junk {i}", 50).replace(" ", " $$ "), "en", "large")
    for i in range(10)
]
LOW_QUALITY_DOCS += [(210, None, None, None), (211, "", "en", "few")]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (300, CLEAN_DOCS[1][1].upper(), "en", "few"),
    (301, EDGE_CASE_DOCS[1][1] + " more", "en", "few"),
]
CONTAMINATED_DOCS = [
    (400, f"{random_text('before', 200)} {BENCHMARK_ITEM}", "en", "large")
]


def write_tables(spark, data_dir, docs):
    labels = [(row[0], 1, 0) for row in CLEAN_DOCS] + [
        (row[0], 0, 0) for row in LOW_QUALITY_DOCS
    ]
    tables = {
        "documents": table(spark, docs, DOCUMENT_SCHEMA).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": table(spark, labels, "doc_id BIGINT, quality INT, toxic INT"),
        "benchmark": table(spark, [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS
        + EDGE_CASE_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS,
    )


def test_each_stage_produces_expected_output(spark, folder, tmp_path):
    docs_df = with_conflicting_columns(read_corpus(spark, folder, "documents"))
    input_dtypes, id_counts = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    expected_by_stage = (
        CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + EDGE_CASE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + EDGE_CASE_DOCS,
    )
    assert id_counts[:3] == [
        Counter(row[0] for row in rows) for rows in expected_by_stage
    ]
    assert {id_counts[3][doc_id] for doc_id in range(90, 100)} == {3} and {
        id_counts[3][doc_id] for doc_id in range(90)
    } == {3}
    assert id_counts[3][100] <= 1 and id_counts[4] == id_counts[3]
    assert collect_multiset(
        corpus_pipeline.run(spark, folder, str(tmp_path))
    ) == collect_multiset(docs_df)
    assert read_token_files(spark, f"{tmp_path}/tokens").count() == id_counts[4].total()


def test_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
