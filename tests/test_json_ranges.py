"""Test the parallel JSON array reader against Python's parser and Spark's single-task reader, using synthetic files."""

import gzip
import json
import math
import random

import pytest

from tabwright import cli
from tabwright.functions import sqltext
from tabwright.plans.equipment.declared import read_declared_attributes
from tabwright.plans.equipment.loading import load_sales_file
from tabwright.plans.equipment.sql import SALE_STATUSES_SQL
from tabwright.session import unless_configured
from tabwright.sources import json_ranges
from tabwright.sources.json_files import json_array_load, json_array_scan
from tabwright.sources.json_ranges import MalformedJsonError, read_json_array_chunks
from tabwright.sources.tables import SALE_COLUMNS
from tests.support import assert_same_rows, records, run_sql

COLUMNS = {"n": "BIGINT", "text": "STRING"}
EDGE_CASE_FRAGMENTS = [
    '"',
    "\\",
    '\\"',
    "}",
    "{",
    "]",
    "[",
    '},{"n": 1}',
    "}" * 30,
    ",",
    " ",
    "\n",
    "\r",
    "é",
    "\U0001f600",
    "\x00",
]
NAME_TABLES = {"main": "main", "slot": "assist"}
LAYOUTS = {
    "one line": {"separators": (",", ":"), "ensure_ascii": False},
    "indented": {"indent": "\t", "separators": (" ,\r", " : ")},
}


def override_range_size(spark, size_bytes):
    return unless_configured(
        spark, {"spark.sql.files.maxPartitionBytes": str(size_bytes)}
    )


def make_edge_case_objects(count):
    rng = random.Random(count)

    def random_text():
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 3, 30, 300])))

    return [
        {
            "more": [{random_text(): {"in": [{}, random_text()]}}] * (i % 3),
            "n": i,
            "text": random_text(),
        }
        for i in range(count)
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_ranges_starting_inside_strings_match_single_task_reader(
    spark, tmp_path, monkeypatch, layout
):
    objects = make_edge_case_objects(80)
    path = tmp_path / "all.json"
    starts = {}
    find_starts = json_ranges._starts
    path.write_bytes(json.dumps(objects, **LAYOUTS[layout]).encode())
    single_task_rows = spark.read.json(
        str(path), sqltext.to_ddl(COLUMNS), multiLine=True, mode="FAILFAST"
    ).collect()
    assert single_task_rows == [(item["n"], item["text"]) for item in objects]
    monkeypatch.setattr(
        json_ranges,
        "_starts",
        lambda summaries: starts.update(find_starts(summaries)) or starts,
    )
    monkeypatch.setattr(json_ranges, "PIECE_BYTES", 700)
    with override_range_size(spark, 2500), unless_configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "61"}
    ):
        scanned_df = json_array_scan(spark, path, COLUMNS, "place")
        loaded_df = json_array_load(spark, path, COLUMNS)
    assert sorted(scanned_df.collect()) == [
        (i, *row) for i, row in enumerate(single_task_rows)
    ]
    assert sorted(loaded_df.collect()) == [
        (i, *row) for i, row in enumerate(single_task_rows, 1)
    ]
    assert len(starts) > 25 and any(
        start.quotes % 2 and start.depth > 2 for start in starts.values()
    )


def test_handles_range_boundary_at_every_byte(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        r' [{"text":"}\\"},{"a":{},"text":"\"}}"} ,{}]' + "\n"
    )
    with override_range_size(spark, 1):
        chunks_df = read_json_array_chunks(spark, tmp_path)
    arrays = [
        json.loads(chunk.text) for chunk in chunks_df.orderBy("position").collect()
    ]
    assert arrays == [[{"text": "}\\"}], [{"a": {}, "text": '"}}'}], [{}], []]


def test_positions_are_contiguous_across_bom_empty_and_gzip_files(spark, tmp_path):
    (tmp_path / "a b.json").write_bytes(b'\xef\xbb\xbf[{"n": 1}, {"n": 2}]')
    (tmp_path / "b.json").write_text(" [\n] ")
    (tmp_path / "c.json.gz").write_bytes(gzip.compress(b'[{"n": 3}]'))
    assert sorted(
        json_array_scan(spark, tmp_path, {"n": "INT"}, "position").collect()
    ) == [(0, 1), (1, 2), (2, 3)]
    assert json_array_load(spark, tmp_path / "b.json", COLUMNS).collect() == []


def test_only_permissive_reader_accepts_type_mismatches(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"n": "seven", "text": 7.50}]')
    assert json_array_load(spark, tmp_path, COLUMNS).collect() == [(1, None, "7.50")]
    with pytest.raises(Exception, match="MALFORMED"):
        json_array_scan(spark, tmp_path, COLUMNS).collect()


# Deliberately corrupted files.
@pytest.mark.parametrize(
    "text",
    ["", "[", '[{"n": 1}', '[{"n": 1},', '[{"text": "a}]', "{}", "[{}]}", "[{}]]"],
)
def test_missing_or_unbalanced_array_fails_before_reading_rows(spark, tmp_path, text):
    (tmp_path / "cut.json").write_text(text)
    with pytest.raises(MalformedJsonError):
        read_json_array_chunks(spark, tmp_path)


# Deliberately corrupted files.
@pytest.mark.parametrize(
    "text",
    [
        " ",
        "[{} {}]",
        "[{},]",
        "[,{}]",
        "[{}] x",
        "[1]",
        "[{}, {}, null, {}]",
        "[{}, {}] [{}]",
        '[{}, {"n" 1}]',
    ],
)
def test_other_malformed_input_fails_during_parsing(spark, tmp_path, text):
    (tmp_path / "broken.json").write_text(text)
    for reader in (json_array_scan, json_array_load):
        with pytest.raises(Exception, match="broken.json|MALFORMED"):
            reader(spark, tmp_path, COLUMNS).count()


def test_rejects_record_exceeding_size_limit(spark, tmp_path, monkeypatch):
    (tmp_path / "a.json").write_text(json.dumps([{"text": "}" * 500}]))
    monkeypatch.setattr(json_ranges, "MAX_RECORD_BYTES", 300)
    with override_range_size(spark, 100), pytest.raises(
        MalformedJsonError, match="no record ends"
    ):
        read_json_array_chunks(spark, tmp_path)


def test_load_keeps_all_sales_in_order_and_preserves_output_on_failure(
    spark, odd_dir, tmp_path
):
    statuses = {
        row["row_id"]: row["status"] for row in run_sql(odd_dir, SALE_STATUSES_SQL)
    }
    objects, expected = [], []
    for row_id, sale in enumerate(
        sorted(records(odd_dir, "equip_sales"), key=lambda sale: sale["row_id"]), 1
    ):
        status = statuses[sale["row_id"]]
        price = sale["price"] if math.isfinite(sale["price"] or 0) else None
        objects.append({name: sale[name] for name in SALE_COLUMNS} | {"price": price})
        outcome = "accepted" if status == "ok" else "quarantined"
        expected.append(
            {"row_id": row_id, **objects[-1], "status": status, "outcome": outcome}
        )
    path = tmp_path / "sales.json"
    text = json.dumps(objects)
    path.write_text(text)
    with override_range_size(spark, 100_000):
        assert_same_rows(
            load_sales_file(
                spark, path, read_declared_attributes(spark, odd_dir), tmp_path / "out"
            ),
            expected,
            0,
        )

    # Deliberately corrupt the file near its end.
    path.write_text(text[:-1] + ', {"price": 01}]')
    attribute_args = [
        f"--{kind}-attributes={odd_dir}/{table}_attr_ranges.parquet"
        for kind, table in NAME_TABLES.items()
    ]
    with override_range_size(spark, 100_000), pytest.raises(
        Exception, match="not one well-formed"
    ):
        cli.main(
            ["load", f"--sales={path}", f"--output={tmp_path}/out", *attribute_args]
        )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/sales"), expected)
    assert not list(tmp_path.glob("out/sales_loading/outcome=*"))
