"""Test file readers, output writers, the shared checkpoint directory and the CLI."""

import hashlib
import json
from types import SimpleNamespace

import pandas as pd
import pytest

from tabwright import cli, workspace
from tabwright.plans.equipment.preparation import equip_request_features
from tabwright.plans.equipment.validation import equip_validate_sales
from tabwright.sources.json_files import json_array_scan
from tabwright.sources.storage import write_table
from tests import odd_tables
from tests.support import records, collect_rows


def test_json_array_scan_parses_arrays_and_rejects_malformed_files(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '[\n\n{"n": 5, "v": false},\n{"v": 7.5, "extra": 1}\n]'
    )
    (tmp_path / "b.json").write_text('[{"n": 1, "v": ""}]')
    schema = {"n": "BIGINT", "v": "STRING"}
    rows = json_array_scan(spark, tmp_path, schema, "row_id").collect()
    assert sorted(rows) == [(0, 5, "false"), (1, None, "7.5"), (2, 1, "")]
    (tmp_path / "c.json").write_text('[{"n": 1')
    with pytest.raises(Exception, match="c.json|MALFORMED"):
        json_array_scan(spark, tmp_path, schema).collect()


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_explicit_checkpoint_dir():
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert workspace.get_checkpoint_root(make_fake_session("local[2]")).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(make_fake_session("yarn"))


def test_strict_mode_raises_on_invalid_or_unseen_input(spark, odd_dir):
    with pytest.raises(Exception, match="is invalid"):
        equip_validate_sales(spark, odd_dir, strict=True)
    with pytest.raises(Exception, match="unseen combination"):
        equip_request_features(spark, odd_dir, strict=True).collect()


def run(*args):
    cli.main([str(arg) for arg in args])


def read_as_pandas(data_dir, table_name):
    return odd_tables.read(data_dir, table_name).to_pandas(integer_object_nulls=True)


def test_cli_signals_from_csv(spark, small_dir, tmp_path, capsys):
    readings = (
        read_as_pandas(small_dir, "signal_readings")
        .sort_values("row_id")
        .drop(columns="row_id")
    )
    readings.rename(columns={"cid": "CID"}).to_csv(
        tmp_path / "readings.csv", index=False
    )
    path_args = ["--readings", tmp_path / "readings.csv", "--output", tmp_path / "out"]
    run("signals", *path_args, "--epochs", 2, "--fit-on", "train")
    refined = pd.concat(
        map(pd.read_csv, (tmp_path / "out/refined").glob("*.csv"))
    ).sort_values("row_id")
    expected = pd.read_csv(tmp_path / "readings.csv").drop_duplicates(
        ["rsrp", "rsrq", "snr", "rat", "CID"]
    )
    assert refined.row_id.tolist() == expected.index.tolist()
    assert "recall" in capsys.readouterr().out


def test_cli_houses_verifies_checksum_and_accepts_custom_column_names(
    spark, small_dir, tmp_path
):
    column_mapping = {
        "house_id": "Id",
        "sale_price": "SalePrice",
        "first_flr_sf": "1st.floor",
    }
    for split in ("train", "test"):
        renamed = read_as_pandas(small_dir, f"house_{split}").rename(
            columns=column_mapping
        )
        renamed.to_csv(tmp_path / f"{split}.csv", index=False, na_rep="NA")
    args = ["houses", "--output", tmp_path / "out"]
    args += ["--train", tmp_path / "train.csv", "--test", tmp_path / "test.csv"]
    args += [
        "--epochs",
        2,
        "--floor-areas",
        "total_bsmt_sf",
        "1st.floor",
        "--train-sha1",
    ]
    with pytest.raises(ValueError, match="published SHA-1"):
        run(*args, "0" * 40)
    run(*args, hashlib.sha1((tmp_path / "train.csv").read_bytes()).hexdigest())
    submission = pd.concat(
        map(pd.read_csv, (tmp_path / "out/submission").glob("*.csv"))
    )
    assert (
        list(submission) == ["Id", "SalePrice"] and submission.SalePrice.notna().all()
    )
    assert sorted(submission.Id) == sorted(
        read_as_pandas(small_dir, "house_test").house_id
    )


def test_cli_equipment_from_json(spark, small_dir, tmp_path, capsys):
    args = [
        "equipment",
        "--model",
        tmp_path / "model",
        "--output",
        tmp_path / "out",
        "--epochs",
        1,
    ]
    tables = {"sales": "equip_sales", "requests": "equip_requests"}
    tables |= {
        "main-attributes": "main_attr_ranges",
        "slot-attributes": "assist_attr_ranges",
    }
    for option, table_name in tables.items():
        (tmp_path / f"{table_name}.json").write_text(
            json.dumps(records(small_dir, table_name), default=str)
        )
        args += [f"--{option}", tmp_path / f"{table_name}.json"]
    priced_counts = []
    for expected_message, on_unknown in (("Trained", "refuse"), ("Reused", "zero")):
        run(*args, "--on-unknown", on_unknown)
        assert expected_message in capsys.readouterr().out
        quotes = collect_rows(spark.read.parquet(f"{tmp_path}/out/quotes"))
        request_ids = {
            request["request_id"] for request in records(small_dir, "equip_requests")
        }
        assert sorted(quote["request_id"] for quote in quotes) == sorted(request_ids)
        priced_counts.append(sum(quote["price"] is not None for quote in quotes))
    assert 0 < priced_counts[0] < priced_counts[1]
    (tmp_path / "registry").mkdir()
    for model_id in (1, 2):
        run(
            "publish",
            "equip",
            "--model",
            tmp_path / "model",
            "--registry",
            tmp_path / "registry",
        )
        assert f"model {model_id}" in capsys.readouterr().out


def test_cli_audits_ingests_and_refines_directory(spark, tmp_path, capsys):
    header = "rsrp,rsrq,snr,rat,cid,ispoor"
    texts = {"a.csv": f"{header}\n1,1,1,1,1,0\n", "b.csv": f"{header}\n1,1,1,1,1,1\n"}
    (tmp_path / "files").mkdir()
    for name, text in texts.items():
        (tmp_path / "files" / name).write_text(text)
    sha1 = hashlib.sha1(texts["a.csv"].encode()).hexdigest()
    (tmp_path / "manifest.csv").write_text(
        f"file_name,published_sha1\na.csv,{sha1}\nb.csv,{sha1}\n"
    )
    path_args = [
        "--files",
        tmp_path / "files",
        "--manifest",
        tmp_path / "manifest.csv",
        "--output",
        tmp_path / "out",
    ]
    run("audit", *path_args)
    assert "mismatch" in capsys.readouterr().out
    run("ingest", "signal", *path_args)
    assert [
        row.file_name
        for row in spark.read.parquet(f"{tmp_path}/out/readings").collect()
    ] == ["a.csv"]
    run("refine", "--readings", tmp_path / "files", "--output", tmp_path / "out")
    assert [
        row.ispoor
        for row in spark.read.csv(f"{tmp_path}/out/refined", header=True).collect()
    ] == ["0"]


def test_cli_runs_and_lists_jobs(spark, small_dir, tmp_path, capsys):
    run("run", "signal_refine_dataset", "--data", small_dir, "--output", tmp_path)
    assert {path.name for path in tmp_path.iterdir()} == {"refined", "result"}
    with pytest.raises(SystemExit, match="no option --epochs"):
        run(
            "run",
            "run_epoch_metrics",
            "--data",
            small_dir,
            "--output",
            tmp_path,
            "--epochs",
            3,
        )
    run("list")
    assert "stream_run_monitor" in capsys.readouterr().out
