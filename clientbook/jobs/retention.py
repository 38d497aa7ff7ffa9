"""Data retention: limit the store's size by expiring old events, on demand or after every load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientbook.jobs.snapshots import drop_snapshots
from clientbook.jobs.tables import (
    HISTORY,
    KEYED_TABLES,
    PLAIN_TABLES,
    RETENTION_LOG,
    RUNS,
)
from clientbook.layout import JOB_ID
from clientbook.operators.history import (
    RETENTION_DAYS,
    compute_retention_stats,
    is_unexpired,
)
from clientbook.operators.runs import DONE, jobs_with_status
from clientbook.operators.skew import number_rows
from clientbook.session import run_concurrently
from clientbook.sources.folders import Location
from clientbook.sources.store import Batch, Store, Table


def delete_rows(batch: Batch, table: Table, condition: Column) -> None:
    """Delete the rows matching `condition`, which must never be null. Only folders with matches are rewritten."""
    folder_name = F.concat_ws(
        f"/{table.folder_columns[-1]}=", *table.folder_columns
    ).alias("name")
    affected = (
        batch.scan(table, batch.folders(table))
        .filter(condition)
        .select(folder_name)
        .distinct()
    )
    # Collects at most one row per table folder to the driver.
    if folders := [row.name for row in affected.collect()]:
        batch.append(table, batch.scan(table, folders).filter(~condition))
        batch.release(table, folders)


def expire_history(
    store: Store, as_of: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Delete events more than `days` old and return the rest. Only the cutoff month's partition is rewritten."""
    with store.batch() as batch:
        delete_rows(batch, HISTORY, ~is_unexpired(as_of, days))
        return batch.read(HISTORY)


def apply_retention_after_loads(
    batch: Batch,
    loads: DataFrame,
    snapshots: DataFrame,
    events: DataFrame,
    latest_loaded_at: datetime | None,
    days: int,
) -> None:
    """Apply retention as if it had run after each numbered load. Their state and `events` must already be written.

    `latest_loaded_at` is the time of the last load that passed. The loads' `snapshots` are only counted, since they
    were never added to the store. Snapshots stored by earlier loads are dropped too.
    """
    history = batch.read(HISTORY)
    is_expired = (
        ~is_unexpired(latest_loaded_at, days) if latest_loaded_at else F.lit(False)
    )
    completed_jobs = (
        loads.filter("passed")
        .select(JOB_ID)
        .union(jobs_with_status(batch.read(RUNS), DONE))
    )

    def write_retention_log() -> None:
        stats = compute_retention_stats(
            loads, snapshots, events, history, history.filter(is_expired), days
        )
        batch.append(RETENTION_LOG, stats.withColumn("batch_no", F.lit(batch.number)))

    run_concurrently(
        batch.spark,
        write_retention_log,
        lambda: delete_rows(batch, HISTORY, is_expired),
        lambda: drop_snapshots(batch, completed_jobs),
    )


def retention_report(store: Store) -> DataFrame:
    """Return the retention statistics for each load, with loads numbered consecutively across batches."""
    numbered = number_rows(store.read(RETENTION_LOG), [], ["batch_no", "load_no"])
    return (
        numbered.withColumn("load_no", F.col("position"))
        .select(*RETENTION_LOG.schema)
        .drop("batch_no")
    )


def list_unused_folders(store: Store, *tables: Table) -> list[str]:
    """List folders orphaned by rewrites or failed jobs in `tables` (default: all). Safe to delete while no job runs."""
    tables = tables or (
        *PLAIN_TABLES,
        *(part for table in KEYED_TABLES for part in (table.settled, table.recent)),
    )

    def list_leaf_folders(path: str) -> list[str]:
        subfolders = [
            f"{path}/{name}"
            for name in sorted(Location(store.spark, path).names())
            if "=" in name
        ]
        return [
            leaf
            for folder in subfolders
            for leaf in list_leaf_folders(folder) or [folder]
        ]

    active_paths = {
        store.path(table, folder) for table in tables for folder in store.folders(table)
    }
    return [
        path
        for table in tables
        for path in list_leaf_folders(f"{store.root}/{table.name}")
        if path not in active_paths
    ]
