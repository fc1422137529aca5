from __future__ import annotations

import os

import pytest

from seriesmill.session import build_session
from tests.support.tables import (
    ALL_TABLES,
    read_tables,
    make_dirty_tables,
    make_edge_case_tables,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny tasks; small pages and a fixed young generation let them reuse memory.
            "spark.buffer.pageSize": "2m",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms1g -Xmn400m -XX:MetaspaceSize=512m",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone, so use one far from UTC with a DST change in the data's range.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    """The small tables shuffled across several files, with nulls, numeric edge cases, duplicates and a skewed key."""
    return write_tables(
        tmp_path_factory.mktemp("rough"),
        files=3,
        **make_dirty_tables(read_tables(small_dir)),
    )


@pytest.fixture(scope="session")
def extreme_dir(tiny_dir, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("extreme"),
        **make_edge_case_tables(read_tables(tiny_dir)),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(ALL_TABLES, [])
    )
