"""Stage, read and purge per-load snapshots.

Each load has a dedicated folder, so replacing or purging one neither reads nor rewrites the others. Loads share
folders only when many arrive at once, because opening a wide file costs more than writing a small load.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientbook.jobs.tables import SHARED_PREFIX, SHARED_SNAPSHOTS, SNAPSHOTS
from clientbook.layout import CLIENT_ID, JOB_ID, REPORT_DATE
from clientbook.operators.balance import evened_out, measure_tasks
from clientbook.operators.cleansing import clean_all_columns
from clientbook.operators.quality import (
    MAX_BAD_PCT,
    flag_blank_rows,
    quality_gate,
    drop_blank_rows,
)
from clientbook.operators.skew import lookup_join, row_bytes
from clientbook.sources.folders import materialize_with_metrics
from clientbook.sources.store import Batch, Store

# Writes with more loads than this use shared folders instead of one folder per load.
MAX_LOAD_FOLDERS = 100


def _drop_dedicated_folders(batch: Batch, folders: list[str], jobs: DataFrame) -> None:
    folder_names = batch.spark.createDataFrame(pa.table({"name": folders}))
    job_partitions = jobs.select(F.expr(SNAPSHOTS.subfolder[1]).alias("job")).distinct()
    affected = folder_names.join(
        job_partitions, F.substring_index("name", "=", -1) == F.col("job"), "left_semi"
    )
    batch.release(SNAPSHOTS, [folder.name for folder in affected.collect()])


def _drop_from_shared_folders(
    batch: Batch, folders: list[str], jobs: DataFrame
) -> None:
    jobs_to_drop = jobs.select(JOB_ID, F.lit(True).alias("goes")).distinct()
    folder_jobs = (
        batch.scan(SNAPSHOTS, folders)
        .select(F.concat_ws("/job=", "batch", "job").alias("name"), JOB_ID)
        .distinct()
    )
    by_folder = folder_jobs.join(jobs_to_drop, JOB_ID, "left").groupBy("name")
    affected = by_folder.agg(
        F.bool_or("goes").alias("loses"), F.expr("bool_or(goes IS NULL) AS keeps")
    ).filter("loses")
    # Collects at most one row per folder to the driver.
    has_other_loads = {folder.name: folder.keeps for folder in affected.collect()}
    if folders_to_rewrite := sorted(filter(has_other_loads.get, has_other_loads)):
        rows = lookup_join(
            batch.read_folders(SNAPSHOTS, folders_to_rewrite),
            jobs_to_drop,
            [JOB_ID],
            "row_no",
            "left",
        )
        batch.append(SHARED_SNAPSHOTS, rows.filter("goes IS NULL"))
    batch.release(SNAPSHOTS, has_other_loads)


def drop_snapshots(batch: Batch, jobs: DataFrame) -> None:
    """Drop the snapshots of the loads listed in `jobs`. A folder is rewritten only if it also contains other loads."""
    folders = batch.folders(SNAPSHOTS)
    shared_marker = f"={SHARED_PREFIX}"
    if dedicated := [folder for folder in folders if shared_marker not in folder]:
        _drop_dedicated_folders(batch, dedicated, jobs)
    if shared := [folder for folder in folders if shared_marker in folder]:
        _drop_from_shared_folders(batch, shared, jobs)


def stage_loads(
    batch: Batch, rows: DataFrame, loads: DataFrame, load_count: int
) -> DataFrame:
    """Write the rows of `load_count` loads, replacing any existing snapshots of those loads, and return the rows."""
    drop_snapshots(batch, loads)
    return batch.append(
        SNAPSHOTS if load_count <= MAX_LOAD_FOLDERS else SHARED_SNAPSHOTS, rows
    )


def stage_reports(
    store: Store, reports: DataFrame, max_bad_pct: float = MAX_BAD_PCT
) -> None:
    """Stage the cleaned, non-blank rows of every load that passes the quality gate."""
    gate_results = quality_gate(flag_blank_rows(reports), max_bad_pct)
    passed_loads, metrics = materialize_with_metrics(
        gate_results.filter("passed").select(JOB_ID),
        loads=F.count("*"),
        size=F.sum(row_bytes([JOB_ID])),
    )
    rows = lookup_join(
        drop_blank_rows(reports),
        passed_loads,
        [JOB_ID],
        "row_no",
        few_bytes=metrics.size or 0,
    )
    with store.batch() as batch:
        stage_loads(batch, clean_all_columns(rows), passed_loads, metrics.loads)


def import_snapshots(store: Store, reports: DataFrame) -> None:
    """Clean and stage all rows without running the quality gate, e.g. to migrate snapshots from another system."""
    loads = reports.select(JOB_ID).distinct()
    rows = evened_out(reports, *measure_tasks(reports))
    with store.batch() as batch:
        stage_loads(batch, clean_all_columns(rows), loads, loads.count())


def read_snapshots(store: Store) -> DataFrame:
    """Read the report rows of all staged loads, with their load metadata."""
    return store.read(SNAPSHOTS).drop("load_no", "file_id")


def summarize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the row counts, distinct client count and report date range of each staged load."""
    return snapshots.groupBy(JOB_ID).agg(
        F.count("*").alias("rows_staged"),
        F.count_distinct(CLIENT_ID).alias("clients"),
        F.count_if(F.col(CLIENT_ID).isNull()).alias("rows_without_id"),
        F.min(REPORT_DATE).alias("min_data_base"),
        F.max(REPORT_DATE).alias("max_data_base"),
    )


def purge_jobs(store: Store, jobs: DataFrame) -> None:
    """Delete all rows of the given jobs from the snapshot table, leaving other jobs' rows intact."""
    with store.batch() as batch:
        drop_snapshots(batch, jobs)
