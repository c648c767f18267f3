"""Shared fixtures for the SparkSession and test data directories."""

import os

import pytest

from tests.cafe import write_clean_dataset, write_messy_dataset
from tillhouse.session import build_session, create_local_dataframe


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with daylight saving time to expose any time zone dependence."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest generated dataset."""
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the path to the largest generated dataset."""
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    """Write a small dataset covering every kind of data quality issue and return its path."""
    return write_messy_dataset(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def clean_dir(spark, tmp_path_factory):
    """Write a small dataset that passes all data quality checks and return its path."""
    return write_clean_dataset(tmp_path_factory.mktemp("clean"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
