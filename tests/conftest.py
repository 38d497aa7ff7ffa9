from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clientbook.session import build_session
from clientbook.sources.store import Store
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # On tiny tables, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1 -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with a UTC offset and DST transitions to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the data folder {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))
