"""Test the row permutation used to compute permutation importance."""

import numpy as np

from tabwright.learning import importance
from tabwright.learning.importance import with_permuted_values
from tests.support import get_physical_plan


def collect_donor_mapping(df, key, **options):
    return dict(
        with_permuted_values(df, [key], key, **options)
        .select(key, f"_donor.{key}")
        .collect()
    )


def test_donor_mapping_is_random_permutation_determined_by_keys_and_seed(
    spark, monkeypatch
):
    monkeypatch.setattr(importance, "RING_ROWS", 100)
    df = spark.range(5000)
    mapping = collect_donor_mapping(df, "id")
    assert sorted(mapping) == sorted(mapping.values()) == list(range(5000))
    assert (
        all(row_id != donor_id for row_id, donor_id in mapping.items())
        and abs(np.corrcoef(*zip(*mapping.items()))[0, 1]) < 0.05
    )
    assert (
        collect_donor_mapping(df.repartition(3), "id")
        == mapping
        != collect_donor_mapping(df, "id", seed=7)
    )
    assert "SinglePartition" not in get_physical_plan(
        with_permuted_values(df, ["id"], "id")
    )
