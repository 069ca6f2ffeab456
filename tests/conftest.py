"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from lakerecon.session import DEFAULT_SETTINGS, build_session
from lakerecon.sources import scratch
from tests.support.landing import LandingZone


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("lakerecon tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session that forces small tables through the code paths meant for large ones.

    Broadcast joins are disabled, so skewed keys are split, and ordered groups span several blocks.
    The time zone is far from UTC to check that results do not depend on it.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.5")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def plain_spark(spark):
    """Return a session without the library's settings, like one a caller might provide."""
    session = spark.newSession()
    for key in filter(session.conf.isModifiable, DEFAULT_SETTINGS):
        session.conf.unset(key)
    return session


@pytest.fixture
def staged_tables(monkeypatch) -> list:
    """Record every table staged during the test."""
    write_table, staged = scratch.write_table, []

    def write_and_record(*args):
        staged.append(table := write_table(*args))
        return table

    monkeypatch.setattr(scratch, "write_table", write_and_record)
    return staged


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    """Return a landing zone whose input tables are all empty."""
    return LandingZone(tmp_path / "input")
