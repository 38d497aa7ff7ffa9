from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    yield
    spark.conf.set(name, original_value)


@pytest.fixture
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size so that groups of rows span multiple batches."""
    with _override_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        yield


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Use more shuffle partitions and prevent AQE from coalescing them on small inputs."""
    with _override_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        with _override_conf(spark, "spark.sql.shuffle.partitions", "23"):
            yield
