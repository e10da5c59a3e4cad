"""Fixtures for the corpus operators."""

import pytest

from tests.llm.support import settings


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, spark):
    """Run a test twice: with the default settings, and with shuffle joins, uncoalesced partitions and tiny Arrow batches."""
    shuffle_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, shuffle_settings if request.param == "shuffled" else {}):
        yield
