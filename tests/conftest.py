from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.helpers import configured
from tremorwatch.session import BROADCAST_ROWS, MIN_BLOCK_ROWS, build_session

pytest.register_assert_rewrite("tests.comparison")

_UNLOGGED_EVENTS = (
    "SparkListenerTaskStart",
    "SparkListenerStageSubmitted",
    "SparkListenerJobStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(_UNLOGGED_EVENTS),
            "spark.sql.ui.explainMode": "simple",
            # The suite's thousands of tiny jobs run faster with the C2 JIT compiler disabled.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def captured(data_root: Path) -> str:
    """Return the directory of realistic captured tables."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case tables to a temporary directory and return its path."""
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def strained(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the session in a non-UTC time zone, forcing large-input code paths on tiny inputs."""
    overrides = {
        MIN_BLOCK_ROWS: "1",
        BROADCAST_ROWS: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with configured(spark, overrides):
        yield spark


@pytest.fixture
def folder(tmp_path: Path) -> str:
    return str(tmp_path)
