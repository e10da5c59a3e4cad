"""Test Spark task retries after a Python worker crashes mid-task."""

import os

import pytest
from pyspark import TaskContext

from tabwright.llm import hamming_join, token_files
from tabwright.llm.queries import near_duplicate_groups, token_file_listing
from tests.llm.support import collect_multiset


@pytest.mark.parametrize(
    ("job", "module", "task"),
    [
        (token_file_listing, token_files, "_segments"),
        (near_duplicate_groups, hamming_join, "_join_groups"),
    ],
    ids=["token files", "near duplicates"],
)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, small_dir, tmp_path, monkeypatch, job, module, task
):
    expected = collect_multiset(job(spark, small_dir))
    original_task = getattr(module, task)

    def crash_on_first_attempt(*args):
        for batch in original_task(*args):
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                (tmp_path / "died").touch()
                os._exit(1)

    monkeypatch.setattr(module, task, crash_on_first_attempt)
    assert (
        collect_multiset(job(spark, small_dir)) == expected
        and (tmp_path / "died").exists()
    )
