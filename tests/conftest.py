"""Shared fixtures: a Spark session, three data directories and commit failure injection."""

import os
from contextlib import contextmanager

import pytest

from ductflow.session import build_session
from ductflow.sources.folder import Folder
from tests import odd_tables
from tests.support import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with a non-UTC time zone, to catch results that depend on the time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "ductflow-tests",
        "local[*]",
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            # Short jobs finish before the optimizing JIT compiler would pay off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def fleet_dir():
    """Data directory with one week of telemetry from a small fleet."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Data directory with small edge-case tables: ties, boundary values, nulls and duplicates."""
    return write_data_dir(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Data directory with the catalog of known tables but no telemetry."""
    known_tables = odd_tables.build_tables()["known_tables"]
    return write_data_dir(tmp_path_factory.mktemp("empty"), known_tables=known_tables)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Context manager that injects and expects a failure just before or ``after`` a table commit."""

    @contextmanager
    def inject_failure(table: str = "", *, after: bool = False):
        original_publish = Folder.publish_text

        def publish_or_fail(folder: Folder, name: str, text: str):
            if after or not folder.path.endswith(table):
                original_publish(folder, name, text)
            if folder.path.endswith(table):
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Folder, "publish_text", publish_or_fail)
            yield

    return inject_failure
