"""Shared fixtures: one SparkSession for all tests, and input tables for end-to-end job tests."""

import os
from pathlib import Path

import pytest

from lakepipe import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.driver.memory": "4g",
        # The tests run many query plans on small data, so the JVM's optimizing JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task, since a cluster also retries failed tasks.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def tables_named(odd_tables, data_root):
    """Return a function that maps a dataset name, either 'odd' (edge cases) or a sample size, to its folder."""
    return lambda name: odd_tables if name == "odd" else str(data_root / name)


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides session settings, and restore the originals after the test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def new_process(monkeypatch):
    """Return a function that simulates a restart, so existing tables appear to be written by an earlier process."""
    return lambda: monkeypatch.setattr("lakepipe.sinks.table._own_writes", set())
