"""Spark session setup, tuned for these jobs. None of the settings affect results."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A single load or file can dominate a table, so split skewed partitions even if it costs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates more classes than the default 100-entry codegen cache holds, and a stream reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Compile identical code once, regardless of its position in a plan or which of a stream's sessions runs it.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM won't JIT-compile larger methods, so wide projections run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Tables have a directory per load or day. For a few hundred, a parallel listing job costs more than it saves.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Let sort-merge joins skip sorting buckets that were written as a single sorted file.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Recording the Python call site of every expression dominates planning time for wide reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Registration fails if another thread registers the same data source between Spark's two name checks.
_registration_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("clientbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def register_source(spark: SparkSession, source: type[DataSource]) -> None:
    """Register a Python data source for use in this thread. Spark looks it up in the thread's active session."""
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    with _registration_lock:
        spark.dataSource.register(source)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so the short stages of one overlap with the long stages of another."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
