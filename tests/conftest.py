"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import deliveries, networks
from tests.support import FORCE_SHUFFLE_CONF
from timepoint.session import build_session
from timepoint.sources.scratch import scratch_scope


@pytest.fixture(scope="session")
def spark():
    # Use UTC+05:45 to expose any dependence on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session
    session.stop()


@pytest.fixture
def many_tasks(spark):
    for key, value in FORCE_SHUFFLE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in FORCE_SHUFFLE_CONF:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def data_root():
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(root_dir)


@pytest.fixture(scope="session")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small(tmp_path_factory):
    return networks.write_network(
        tmp_path_factory.mktemp("small"), **networks.SMALL_NETWORK
    )


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    raw_tables = {
        "feed_archives": deliveries.make_edge_case_archives(),
        "delay_files": deliveries.make_edge_case_delay_files(),
    }
    return networks.write_network(
        tmp_path_factory.mktemp("messy"),
        **networks.generate_dirty_tables(),
        **raw_tables,
    )


@pytest.fixture(params=["sample", "messy"])
def data_dir(request):
    """Parametrize a test over the sample dataset and a dirty dataset spread across many tasks."""
    if request.param == "messy":
        request.getfixturevalue("many_tasks")
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return networks.write_network(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(networks.SCHEMAS, [])
    )
