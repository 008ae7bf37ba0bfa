from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse.session import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    build_session,
)
from tests.support.messy import write_messy_election
from tests.support.tables import write_election


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "2g",
        # A time zone with DST exposes any job that shifts wall-clock times by the session zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tallyhouse tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale_spark(spark):
    """Return a session with broadcast joins disabled and a very low hot-key threshold."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set(HOT_KEY_ROWS_SETTING, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small_election() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def medium_election() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def large_election() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"


@pytest.fixture(scope="session")
def messy_election(tmp_path_factory) -> Path:
    return write_messy_election(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_election(tmp_path_factory) -> Path:
    return write_election(tmp_path_factory.mktemp("empty"))
