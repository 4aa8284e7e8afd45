"""Shared fixtures for the Spark session and test tables."""

import os
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from billstrata.session import BROADCAST_BYTES_KEY, BROADCAST_ROWS_KEY, build_session
from tests.builders import write_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose results that incorrectly depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths by disabling size-based broadcasts and shuffle partition coalescing."""
    conf = {
        BROADCAST_ROWS_KEY: "0",
        BROADCAST_BYTES_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in conf.items():
        spark.conf.set(name, value)
    yield
    for name in conf:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def answer(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., set[tuple]]:
    """Return a function that runs a query on a new warehouse of the given tables and returns its rows, asserting they are unique."""

    def run_query(query: Callable, tables: dict) -> set[tuple]:
        row_counts = Counter(
            map(
                tuple,
                query(
                    spark, write_tables(tmp_path_factory.mktemp("tables"), tables)
                ).collect(),
            )
        )
        assert set(row_counts.values()) <= {1}
        return set(row_counts)

    return run_query


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small warehouse of edge cases (ties, nulls, padding and hot keys) and return its path."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
