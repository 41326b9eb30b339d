"""Shared fixtures: the Spark session, two datasets, and commit failure injection."""

import os
import time
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from milepost.session import build_session
from milepost.sources.files import FileSystem
from tests.college import College
from tests.mess import add_dirty_data


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Collected timestamps use Python's local time zone. The Spark session time zone deliberately
    # differs, so that any job that depends on it fails.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "milepost-tests",
        "local[*]",
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # Short runs on small data finish before the optimizing JIT compiler pays off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to sample tables large enough to evaluate estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to the smallest sample, plus ties, nulls, duplicates and a hot student key."""
    college = College.read(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
    add_dirty_data(college, seed=7)
    return college.write(tmp_path_factory.mktemp("messy"))


def _inject_commit_failure(
    monkeypatch: pytest.MonkeyPatch, committed: bool, table: str, version: int
) -> None:
    original_publish = FileSystem.publish_text

    def publish_or_fail(fs: FileSystem, path: str, text: str) -> None:
        should_fail = path.endswith(f"/{table}/commits/{version:010d}.json")
        if committed or not should_fail:
            original_publish(fs, path, text)
        if should_fail:
            monkeypatch.setattr(FileSystem, "publish_text", original_publish)
            raise OSError("made-up stop")

    monkeypatch.setattr(FileSystem, "publish_text", publish_or_fail)


@pytest.fixture
def stop_before(monkeypatch: pytest.MonkeyPatch) -> Callable[[str, int], None]:
    """Make a job fail once, after writing its data but before committing the given table version."""
    return partial(_inject_commit_failure, monkeypatch, False)


@pytest.fixture
def stop_after(monkeypatch: pytest.MonkeyPatch) -> Callable[[str, int], None]:
    """Make a job fail once, just after committing the given table version."""
    return partial(_inject_commit_failure, monkeypatch, True)
