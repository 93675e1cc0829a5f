"""Shared Spark session and dataset fixtures."""

import os

import pytest

from reelmill.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from reelmill.schema import TABLE_SCHEMAS
from reelmill.session import temporary_settings
from tests.support.awkward import generate_edge_case_tables
from tests.support.session import create_local_session
from tests.support.tables import write_tables

# Simulate very large tables: lower the hot-key threshold, and disable partition coalescing and size-based broadcasts.
HOT_KEY_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "3",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def tables_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(tables_dir):
    return f"{tables_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(tables_dir):
    return f"{tables_dir}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture
def hot_keys(spark):
    with temporary_settings(spark, HOT_KEY_SETTINGS):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the datasets. The edge-case dataset also exercises the hot-key query plans."""
    if request.param == "awkward":
        request.getfixturevalue("hot_keys")
    return request.getfixturevalue(f"{request.param}_dir")
