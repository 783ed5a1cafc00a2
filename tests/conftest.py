import os
from pathlib import Path

import pytest

from earshot.session import build_session
from tests.datasets import write_empty_copy, write_dirty_copy


@pytest.fixture(scope="session")
def shuffle_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("shuffles")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, shuffle_dir):
    session = build_session(
        # Retry failed tasks once to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.local.dir": str(shuffle_dir),
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def small(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def rough(small, tmp_path_factory):
    """Provide a copy of the small dataset with random nulls and duplicate rows."""
    return write_dirty_copy(small, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty(tiny, tmp_path_factory):
    return write_empty_copy(tiny, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_dir(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(settings):
    """Disable automatic broadcast joins, as if every table exceeded the size threshold."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
