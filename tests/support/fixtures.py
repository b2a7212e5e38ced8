import os

import pytest

from tests.support.odd_data import write_edge_case_tables
from warpweft.operators.joins import BROADCAST_CONFIG_KEY
from warpweft.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, so these settings favour startup time over throughput.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            " -Djdk.lang.Process.launchMechanism=vfork"
        ),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "1m",
        # Use a non-UTC zone, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcasting, as if every table exceeded the broadcast threshold."""
    with session_settings(
        spark, {BROADCAST_CONFIG_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(params=["broadcast", "unbroadcast"])
def either_budget(request):
    if request.param == "unbroadcast":
        request.getfixturevalue("no_broadcast")


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample_tables", "odd_tables"])
def folder(request):
    """Return the sample or edge-case data directory, with the default broadcast threshold."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample", "odd-unbroadcast"])
def tables(request):
    """Return the sample data directory with default settings, or the edge-case one with broadcasting disabled."""
    if request.param == "sample":
        return request.getfixturevalue("sample_tables")
    request.getfixturevalue("no_broadcast")
    return request.getfixturevalue("odd_tables")
