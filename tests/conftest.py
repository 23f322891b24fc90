"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tillwise.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Tests read stage metrics. Above this limit Spark evicts stages, including recent ones.
        "spark.ui.retainedStages": "100000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to a dataset with enough series and customers to train the models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_ranges(monkeypatch):
    """Force inputs of only a few hundred rows to be split into many key ranges."""
    monkeypatch.setattr("tillwise.operators.ranking.MIN_RANGE_ROWS", 1)
    monkeypatch.setattr("tillwise.operators.ranking.SAMPLES_PER_RANGE", 2)
