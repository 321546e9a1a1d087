"""Shared fixtures. TEST_DATA_DIR points to the directory containing the sample tables for each scale factor."""

import os
from pathlib import Path

import pytest

from dealsieve.session import build_session
from dealsieve.sources.tables import TABLE_SCHEMAS
from tests import awkward_tables
from tests.helpers import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC session with partition coalescing disabled to expose time zone and partitioning bugs."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": 4,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": False,
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables with nulls, NaN, infinities, ties, duplicates and hot keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward_tables.build_tables().items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which all tables are empty except the two static reference tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    reference_tables = {
        "stage_ranges": awkward_tables.STAGE_RANGES,
        "forest_trees": awkward_tables.FOREST_TREES,
    }
    for name in TABLE_SCHEMAS:
        write_table(data_dir, name, reference_tables.get(name, []))
    return str(data_dir)
