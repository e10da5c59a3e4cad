"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import expr

from tabwright.plans.equipment.declared import equip_unknown_categories
from tabwright.plans.equipment.preparation import approx_equip_stable_split
from tabwright.plans.equipment.saved import equip_saved_huber_loss
from tabwright.plans.equipment.validation import equip_numeric_features
from tabwright.plans.houses.preparation import (
    house_fold_statistics,
    house_train_fitted_features,
)
from tabwright.plans.runs.reports import run_learning_curves, run_pooled_cv_summary
from tabwright.plans.signals.readings import (
    read_readings,
    refine,
    signal_label_conflicts,
)
from tabwright.streaming.resends import deduplicate_stream
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        signal_label_conflicts,
        equip_unknown_categories,
        house_fold_statistics,
        run_learning_curves,
    ],
    ids=lambda job: job.__name__,
)
def test_reports_avoid_python_udfs_and_unscalable_operators(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    assert not re.search(
        "Python|Arrow|SinglePartition|Cartesian|NestedLoop|collect_list|collect_set",
        plan,
    )


def test_deduplication_partially_aggregates_before_single_shuffle(spark, small_dir):
    post_shuffle, pre_shuffle = get_physical_plan(
        refine(read_readings(spark, small_dir))
    ).split("Exchange")
    assert (
        "HashAggregate" in post_shuffle
        and "partial_min_by" in pre_shuffle
        and "Sort" not in post_shuffle + pre_shuffle
    )


@pytest.mark.parametrize(
    "job",
    [equip_numeric_features, approx_equip_stable_split],
    ids=lambda job: job.__name__,
)
def test_validation_pushes_down_filters_without_shuffle(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    assert "Exchange" not in plan and "PushedFilters: [IsNotNull" in plan


def test_scans_prune_unused_columns(spark, small_dir):
    assert "district" not in get_physical_plan(house_fold_statistics(spark, small_dir))
    assert "logged_at" not in get_physical_plan(run_pooled_cv_summary(spark, small_dir))


def test_compared_models_share_one_scan_and_one_python_worker(spark, small_dir):
    plan = get_physical_plan(equip_saved_huber_loss(spark, small_dir))
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (1, 1)


def test_wide_encoding_codegen_stays_below_jit_method_size_limit(
    spark, small_dir, capsys
):
    house_train_fitted_features(spark, small_dir).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_deduplicate_stream_drops_duplicates_by_key(spark):
    df = spark.range(0, 30_000, numPartitions=3).select(
        expr("if(id % 3 = 0, 0, id) AS key")
    )
    assert deduplicate_stream(df, ["key"]).count() == 20_001
