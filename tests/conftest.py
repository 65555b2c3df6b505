"""Shared fixtures for the Spark session and test data directories."""

import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from tests.builders import write_tables
from tillbook.session import build_session
from tillbook.sinks.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.driver.memory": "4g",
            # The inputs are too small to justify the overhead of the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session config for a single test."""
    overridden_keys = []

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def failing_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Make one upcoming commit fail, simulating a job killed before or after the commit."""
    original_commit = Store.commit

    def inject_failure(skip: int = 0, after_writing: bool = False) -> None:
        call_counter = itertools.count()

        def patched_commit(store: Store, **progress: object) -> None:
            should_fail = next(call_counter) == skip
            if after_writing or not should_fail:
                original_commit(store, **progress)
            if should_fail:
                raise InterruptedError("the job was stopped")

        monkeypatch.setattr(Store, "commit", patched_commit)

    return inject_failure


@pytest.fixture
def opened(monkeypatch: pytest.MonkeyPatch) -> list[tuple[str, str]]:
    """Record the ``(table, partition)`` of every directory that the store subsequently scans."""
    scanned_partitions = []
    original_scan = Store._scan

    def patched_scan(store: Store, table: str, names: list[str]):
        scanned_partitions.extend((table, name.rpartition("=")[2]) for name in names)
        return original_scan(store, table, names)

    monkeypatch.setattr(Store, "_scan", patched_scan)
    return scanned_partitions


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_data.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
