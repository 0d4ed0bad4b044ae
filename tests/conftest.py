from __future__ import annotations

import os
from pathlib import Path

import pytest

from mergecast.session import build_session
from tests.exports import make_edge_case_tables, make_separable_tables
from tests.support import CLUSTER_LIKE_CONF, override_spark_conf, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Deliberately use a non-UTC time zone, since results must not depend on the session time zone.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def like_a_cluster(spark):
    with override_spark_conf(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def small_export() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_export() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_export() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def planted_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("planted"), **make_separable_tables())
