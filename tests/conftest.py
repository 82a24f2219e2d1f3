"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from shelfwise.session import build_session
from tests import awkward_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[8]",
        {
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.default.parallelism": "3",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -Xmn700m",
            "spark.driver.memory": "6g",
            "spark.log.level": "OFF",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


class DataFolders(dict):
    """Data directories by name. Requesting external data without TEST_DATA_DIR skips the test."""

    SUPPLIED = {"tiny": "sf0.001", "small": "sf0.01", "medium": "sf0.1"}

    def __missing__(self, name):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR is not set")
        return str(Path(os.environ["TEST_DATA_DIR"], self.SUPPLIED[name]))


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the directories of the external, edge-case and empty datasets."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    awkward_tables.write(edge_case_dir, awkward_tables.build())
    awkward_tables.write(empty_dir, {})
    return DataFolders(awkward=str(edge_case_dir), empty=str(empty_dir))
