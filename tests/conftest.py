"""Shared fixtures for Spark sessions, test data directories and streaming fault injection."""

import itertools
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from filmloom.operators.lookup import BROADCAST_SETTING
from filmloom.session import build_session
from filmloom.sources.files import Location
from filmloom.sources.versions import VersionedTable
from filmloom.streaming import totals
from tests import made_up

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    # The suite runs thousands of jobs that are too short to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "8",
    # This zone has a DST transition within the feeds' date range, which exposes unintended time zone conversions.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("filmloom-tests", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with broadcast joins disabled, to exercise the shuffle join path used for large data."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def with_stops(monkeypatch):
    """Run and restart a stream, injecting failures just after its second commit and just before its third."""

    def run_with_failures(start_query):
        original_create = Location.create
        commit_counter = itertools.count(1)

        def flaky_create(location, text=""):
            commit_number = next(commit_counter) if location.name == "_COMPLETE" else 0
            if commit_number != 3:
                original_create(location, text)
            if commit_number in (2, 3):
                raise OSError("stopped by the test")

        monkeypatch.setattr(Location, "create", flaky_create)
        for attempt in range(3):
            try:
                start_query().awaitTermination()
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)
            else:
                assert attempt > 0
                return
        pytest.fail("the stream did not recover")

    return run_with_failures


@pytest.fixture
def eager_compaction(monkeypatch):
    """Treat tables as large and compact them after every append."""
    monkeypatch.setattr(
        VersionedTable, "is_fragmented", lambda table: len(table.current()) == 2
    )
    monkeypatch.setattr(totals, "MAX_REWRITE_BYTES", 0)
