from __future__ import annotations

import pytest

from tests import odd_tables
from tickertone.session import build_session, default_settings

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "3g",
    "spark.buffer.pageSize": "1m",
    # On tables this small, the JVM's optimizing JIT compiler costs more time than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark():
    with build_session("local[4]", SPARK_CONF) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins and lower the skew threshold so that keys with only a few rows count as hot."""
    settings = {
        "spark.tickertone.broadcastBytes": "-1",
        "spark.tickertone.rowsPerKey": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"))
