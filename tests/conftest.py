"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from signalmill import build_session
from signalmill.session import clone_session
from signalmill.sources.lake import FolderLake
from signalmill.sources.warehouse import Warehouse
from tests.builders import write_dataset
from tests.odd_dataset import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        # A half-hour UTC offset plus daylight saving exposes logic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class _Datasets(dict):
    def __missing__(self, scale: str) -> str:
        return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map dataset names to directories: ``odd`` (edge cases), ``empty``, or any dataset under ``TEST_DATA_DIR``."""
    edge_case_dir = write_dataset(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables()
    )
    return _Datasets(
        odd=edge_case_dir, empty=write_dataset(tmp_path_factory.mktemp("empty"))
    )


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a session without auto-broadcast joins (as on large tables) or the recommended skew join setting."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    return clone_session(spark, conf)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> FolderLake:
    return FolderLake(spark, str(tmp_path / "lake"))
