"""Shared pytest fixtures for Spark sessions and data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ringwatch.runtime import limits, scratch
from ringwatch.runtime.session import build_session
from ringwatch.sources.store import Store

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("ringwatch tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session with broadcasts disabled and low size thresholds, so tiny tables use large-scale code paths."""
    session = spark.newSession()
    for name, value in {
        limits.MAX_BROADCAST_BYTES.setting: 0,
        limits.HOT_KEY_ROW_THRESHOLD.setting: 10,
        limits.TILE_ROWS.setting: 4,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }.items():
        session.conf.set(name, str(value))
    return session


@pytest.fixture(params=["spark", "cramped"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the default session and the low-threshold ``cramped`` session."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def written(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the row count of each intermediate table that the test writes, in order."""
    row_counts = []
    original_write = scratch.write_observed

    def spy_write(*args, **kwargs):
        metrics = original_write(*args, **kwargs)
        row_counts.append(metrics["row_count"])
        return metrics

    monkeypatch.setattr(scratch, "write_observed", spy_write)
    return row_counts


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample marketplaces sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
