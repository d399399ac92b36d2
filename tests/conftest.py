"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tastemesh.session import build_session
from tastemesh.sources.location import Location
from tests import datasets

pytest.register_assert_rewrite("tests.support")

# Tune the JVM for thousands of tiny stages, each of which compiles its own generated code.
JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:TieredStopAtLevel=1"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "tastemesh-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "2",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the path to a sample dataset with enough similar pairs to measure recall."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def location(spark: SparkSession, tmp_path) -> Location:
    """Return a per-test output location that does not exist yet."""
    return Location(spark, tmp_path / "output")
