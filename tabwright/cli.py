"""Train, evaluate and score models on tables with Spark."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabwright import plans, streaming
from tabwright.learning.model import load_model
from tabwright.learning.progress import Checkpoints
from tabwright.learning.recipes import (
    CLASSIFIER_RECIPE,
    REGRESSOR_RECIPE,
    ROBUST_REGRESSOR_RECIPE,
    Recipe,
)
from tabwright.learning.registry import publish_model
from tabwright.operators.frames import value_counts
from tabwright.plans.deliveries.ingest import (
    HOUSE_DATASETS,
    audit_files,
    ingest_houses,
    ingest_readings,
    ingest_sales,
)
from tabwright.plans.equipment.declared import Declared
from tabwright.plans.equipment.loading import load_sales_file
from tabwright.plans.equipment.preparation import ON_UNKNOWN_MODES
from tabwright.plans.equipment.pricing import quote_prices
from tabwright.plans.equipment.validation import read_requests_json, read_sales_json
from tabwright.plans.houses.preparation import FLOOR_AREA_COLUMNS
from tabwright.plans.houses.pricing import price_houses, read_houses_csv
from tabwright.plans.signals.detection import detect_weak_signals
from tabwright.plans.signals.readings import (
    LABEL_COLUMN,
    write_refined_readings,
    read_readings_csv,
)
from tabwright.session import build_session
from tabwright.sources.csv_files import csv_scan
from tabwright.sources.files import read_files, filter_verified_files
from tabwright.sources.json_files import json_array_scan
from tabwright.sources.storage import child, escape_glob, write_table

_JOB_PREFIXES = (
    "signal_",
    "equip_",
    "house_",
    "run_",
    "file_",
    "csv_",
    "stream_",
    "approx_",
    "training_",
)
_RECIPE_OPTIONS = ("epochs", "seed", "workers", "rows_per_worker")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that run on a directory of input tables, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if function.__module__ == module.name and name.startswith(
                    _JOB_PREFIXES
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_parquet_or_json(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    return (
        spark.read.parquet(path)
        if _is_parquet(path)
        else json_array_scan(spark, path, schema)
    )


def _recipe(preset: Recipe, args: argparse.Namespace) -> Recipe:
    return replace(preset, **{name: getattr(args, name) for name in _RECIPE_OPTIONS})


def _show_tables(spark: SparkSession, output: str, *tables: str) -> None:
    for table in tables:
        print(child(output, table))
        spark.read.parquet(escape_glob(child(output, table))).show()


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    schema = {"file_name": "STRING", "published_sha1": "STRING"}
    return (
        spark.read.parquet(path) if _is_parquet(path) else csv_scan(spark, path, schema)
    )


def _load_readings(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.parquet(path)
        if _is_parquet(path)
        else read_readings_csv(spark, path)
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    audit_df = audit_files(
        read_files(spark, args.files, dataset=""),
        _read_manifest(spark, args.manifest),
        args.output,
    )
    value_counts(audit_df, "status").show()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    files_df = read_files(spark, args.files, args.dataset)
    if args.dataset in HOUSE_DATASETS:
        if not args.manifest:
            raise SystemExit("house files are read only if they match a --manifest")
        records_df = ingest_houses(
            files_df, _read_manifest(spark, args.manifest), args.output
        )
    else:
        accepted_df = (
            filter_verified_files(files_df, _read_manifest(spark, args.manifest))
            if args.manifest
            else files_df
        )
        records_df = (ingest_readings if args.dataset == "signal" else ingest_sales)(
            accepted_df, args.output
        )
    value_counts(records_df, "status").show()


def _refine(spark: SparkSession, args: argparse.Namespace) -> None:
    value_counts(
        write_refined_readings(_load_readings(spark, args.readings), args.output),
        LABEL_COLUMN,
    ).show()


def _signals(spark: SparkSession, args: argparse.Namespace) -> None:
    readings_df = _load_readings(spark, args.readings)
    recipe = _recipe(CLASSIFIER_RECIPE, args)
    detect_weak_signals(
        readings_df,
        args.output,
        recipe,
        args.folds,
        not args.unweighted,
        args.fit_on,
        args.checkpoints,
    )
    _show_tables(spark, args.output, "label_counts", "cv_summary", "test_metrics")


def _load_declared_ranges(spark: SparkSession, args: argparse.Namespace) -> Declared:
    paths = args.main_attributes, args.slot_attributes
    return Declared.from_ranges(
        *(_read_parquet_or_json(spark, path, {"attr": "STRING"}) for path in paths)
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    value_counts(
        load_sales_file(
            spark, args.sales, _load_declared_ranges(spark, args), args.output
        ),
        "status",
    ).show()


def _equipment(spark: SparkSession, args: argparse.Namespace) -> None:
    pricing = quote_prices(
        (
            spark.read.parquet(args.sales)
            if _is_parquet(args.sales)
            else read_sales_json(spark, args.sales)
        ),
        (
            spark.read.parquet(args.requests)
            if _is_parquet(args.requests)
            else read_requests_json(spark, args.requests)
        ),
        _load_declared_ranges(spark, args),
        args.model,
        args.output,
        _recipe(ROBUST_REGRESSOR_RECIPE, args),
        args.on_unknown,
        args.fit_on,
        args.checkpoints,
    )
    print(f"{'Trained' if pricing.trained else 'Reused'} the model in {args.model}")
    _show_tables(spark, args.output, "quotes")


def _houses(spark: SparkSession, args: argparse.Namespace) -> None:
    train_df, test_df = (
        (
            spark.read.parquet(path)
            if _is_parquet(path)
            else read_houses_csv(spark, path, sha1, has_labels)
        )
        for path, sha1, has_labels in (
            (args.train, args.train_sha1, True),
            (args.test, args.test_sha1, False),
        )
    )
    recipe = _recipe(REGRESSOR_RECIPE, args)
    price_houses(
        train_df,
        test_df,
        args.output,
        recipe,
        args.folds,
        args.fit_on,
        args.floor_areas,
        args.checkpoints,
    )
    _show_tables(spark, args.output, "shapes", "cv_summary")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        f"Published as model {publish_model(spark, load_model(spark, args.model), args.task, args.registry)}"
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = discover_jobs()[args.job]
    options = {
        name: value
        for name in _RECIPE_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    job_params = inspect.signature(job).parameters
    if "recipe" in job_params:
        options = {"recipe": replace(job_params["recipe"].default, **options)}
    options |= {
        name: value
        for name in ("strict", "checkpoints")
        if (value := getattr(args, name))
    }
    if unsupported := options.keys() - job_params.keys():
        raise SystemExit(f"{args.job} has no option --{unsupported.pop()}")
    if "output" in job_params:
        options["output"] = args.output
    write_table(job(spark, args.data, **options), child(args.output, "result"))
    _show_tables(spark, args.output, "result")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, summary: str, preset: Recipe | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
        if preset:
            subparser.add_argument("--epochs", type=int, default=preset.epochs)
            subparser.add_argument("--seed", type=int, default=preset.seed)
            subparser.add_argument(
                "--workers",
                type=int,
                default=preset.workers,
                help="copies that train side by side",
            )
            subparser.add_argument(
                "--fit-on",
                choices=("all", "train"),
                default="all",
                help="rows that shape features",
            )
        return subparser

    audit = add_command(
        "audit", _audit, "compare delivered files with their published checksums"
    )
    ingest = add_command(
        "ingest", _ingest, "parse delivered files and quarantine what is broken"
    )
    ingest.add_argument("dataset", choices=("signal", "equip", *HOUSE_DATASETS))
    for subparser in (audit, ingest):
        subparser.add_argument(
            "--files", required=True, help="a file, a folder or a pattern"
        )
        subparser.add_argument(
            "--manifest",
            required=subparser is audit,
            help="table of file_name and published_sha1",
        )

    refine = add_command(
        "refine", _refine, "remove repeated measurements and publish the rest as CSV"
    )
    signals = add_command(
        "signals",
        _signals,
        "train and evaluate the weak-signal classifier",
        CLASSIFIER_RECIPE,
    )
    for subparser in (refine, signals):
        subparser.add_argument(
            "--readings",
            required=True,
            help="CSV files, or a .parquet table with row_id",
        )
    signals.add_argument("--folds", type=int, default=5)
    signals.add_argument(
        "--unweighted", action="store_true", help="do not balance the classes"
    )

    load = add_command(
        "load",
        _load,
        "turn one JSON array of sales, of any size, into a validated table",
    )
    load.add_argument("--sales", required=True, help="the JSON array file")
    for table in ("main-attributes", "slot-attributes"):
        load.add_argument(
            f"--{table}", required=True, help="JSON array files, or a .parquet table"
        )

    equipment = add_command(
        "equipment",
        _equipment,
        "price equipment, training first if need be",
        ROBUST_REGRESSOR_RECIPE,
    )
    for table in ("sales", "requests", "main-attributes", "slot-attributes"):
        equipment.add_argument(
            f"--{table}", required=True, help="JSON array files, or a .parquet table"
        )
    equipment.add_argument(
        "--model", required=True, help="folder that holds, or will hold, the model"
    )
    equipment.add_argument(
        "--on-unknown",
        choices=ON_UNKNOWN_MODES,
        default="refuse",
        help="for combinations never sold",
    )

    houses = add_command(
        "houses",
        _houses,
        "train the house price network and write a submission",
        REGRESSOR_RECIPE,
    )
    for table in ("train", "test"):
        houses.add_argument(
            f"--{table}", required=True, help="CSV files, or a .parquet table"
        )
        houses.add_argument(
            f"--{table}-sha1", help="the published checksum of a single CSV file"
        )
    houses.add_argument("--folds", type=int, default=5)
    houses.add_argument(
        "--floor-areas",
        nargs="+",
        default=FLOOR_AREA_COLUMNS,
        help="the columns that add up to total_sf",
    )

    run = add_command("run", _run, "run one job on a folder of input tables")
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="see the command 'list'"
    )
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--epochs", type=int, help="for the equipment jobs and the cross-validations"
    )
    run.add_argument(
        "--workers",
        type=int,
        help="for the training jobs: copies that train side by side",
    )
    run.add_argument("--seed", type=int, help="for the jobs that split rows")
    run.add_argument(
        "--strict",
        action="store_true",
        default=None,
        help="fail on an invalid sale or unseen level",
    )
    for subparser in (signals, equipment, houses, run):
        subparser.add_argument(
            "--rows-per-worker",
            type=int,
            help="add workers so that none has more rows than this",
        )
        subparser.add_argument(
            "--checkpoints",
            type=Checkpoints,
            help="folder from which stopped training can go on",
        )

    publish = subparsers.add_parser(
        "publish", help="add a trained model to the registry that scoring jobs read"
    )
    publish.set_defaults(action=_publish)
    publish.add_argument("task", choices=("signal", "equip", "house"))
    publish.add_argument(
        "--model", required=True, help="the model folder that a job wrote"
    )
    publish.add_argument(
        "--registry", required=True, help="the folder of the table saved_models"
    )

    subparsers.add_parser("list", help="list the jobs for 'run'").set_defaults(
        action=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.action:
        args.action(build_session(), args)
        return
    for name, job in discover_jobs().items():
        print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")
