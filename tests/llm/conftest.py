"""Fixtures for the corpus operator tests."""

import pytest

from lakepipe.frames import BROADCAST_LIMIT_SETTING


@pytest.fixture(autouse=True)
def few_partitions(session_settings):
    """Use few shuffle partitions, since task startup overhead dominates the many small jobs in these tests."""
    session_settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def as_on_a_cluster(session_settings):
    """Simulate cluster scale: disable broadcasts and shrink Arrow batches so duplicate texts rarely share one."""
    session_settings(
        {
            BROADCAST_LIMIT_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
