from __future__ import annotations

import os

import pytest

from namesieve.runtime import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    VECTORS_PER_BLOCK,
    build_session,
)
from tests import odd_tables
from tests.support import configured


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        # The optimising JIT compiler costs more than it saves on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        # Use a large UTC offset with daylight saving to catch time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so that small inputs exercise the large-data code paths."""
    overrides = {
        BROADCAST_BYTES.key: "-1",
        ROWS_PER_TASK.key: "20",
        VECTORS_PER_BLOCK.key: "25",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with configured(spark, overrides):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
