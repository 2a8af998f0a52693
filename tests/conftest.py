"""Shared fixtures. TEST_DATA_DIR points to the directory containing the sf0.001, sf0.01 and sf0.1 snapshots."""

import os

import pytest

from tests.odd_snapshot import write_edge_case_snapshot, write_snapshot
from tests.sessions import FORCE_SKEW_CONF, create_test_session
from tickloom.session import build_session
from tickloom.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The tests run many short queries that finish before full JIT optimisation would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Disable artifact isolation so the test sessions share generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Daylight saving and an unusual UTC offset expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tickloom-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["plain", "cut"])
def either_plan(request, spark):
    """Parametrize over two sessions: one using the plans for unskewed data and one forcing the skew-handling plans."""
    return (
        spark
        if request.param == "plain"
        else create_test_session(spark, FORCE_SKEW_CONF)
    )


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
