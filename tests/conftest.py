"""Shared fixtures for the Spark session and the input data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tests.helpers import SMALL_DATA_SPARK_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=SMALL_DATA_SPARK_CONF)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    directory = Path(os.environ["TEST_DATA_DIR"]) / "odd"
    if not directory.is_dir():
        pytest.skip("the sample with extra nulls and repeats is not installed")
    return str(directory)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the input data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def raw(spark):
    """Return a factory that builds a `raw_tickets` DataFrame from dicts, with ids starting at 0."""

    def build(*records):
        return made_up.make_dataframe(
            spark, "raw_tickets", made_up.with_sequential_ids(records, "record_id")
        )

    return build


@pytest.fixture
def lines(spark):
    """Return a factory that builds a `ticket_json` DataFrame from payloads, numbered from 0."""

    def build(*payloads):
        return made_up.make_dataframe(
            spark, "ticket_json", made_up.make_file_rows(payloads)
        )

    return build


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore them on teardown."""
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


@pytest.fixture
def as_if_large(settings):
    """Force large-table code paths: no broadcast joins, many partitions and split groups."""
    settings(
        {
            "spark.ticketloom.rowsPerTask": "5",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
