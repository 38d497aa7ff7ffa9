"""Audit queries over a store's uploads, files, runs and registry mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientbook.jobs.merge import read_current_rows
from clientbook.jobs.tables import ALERTS, CATALOG, DIVERGENCES, HISTORY, RUNS, UPLOADS
from clientbook.layout import JOB_ID
from clientbook.operators.alerts import HASH_REPEAT
from clientbook.operators.catalog import NEW
from clientbook.operators.history import count_events
from clientbook.operators.paging import DEFAULT_LIST_SIZE, MAX_PAGE_SIZE, list_recent
from clientbook.operators.registry import DIVERGENCES_PER_PAGE
from clientbook.operators.skew import (
    first_per_key,
    lookup_join,
    number_rows,
    salted_join,
)
from clientbook.sources.store import Store


def _filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    for column, value in filters.items():
        df = df if value is None else df.filter(F.col(column) == value)
    return df


def get_latest_runs(store: Store) -> DataFrame:
    """Return the latest run for each load."""
    return first_per_key(store.read(RUNS), ["id"], [F.desc("batch_no")])


def list_files(
    store: Store, limit: int = DEFAULT_LIST_SIZE, offset: int = 0
) -> DataFrame:
    """Return a page of the file catalog, newest first."""
    return list_recent(
        read_current_rows(store, CATALOG), "downloaded_at", limit=limit, offset=offset
    )


def describe_file(store: Store, file_id: str) -> DataFrame:
    """Return a file's catalog entry. Raises LookupError if the id is not found."""
    file_df = _filter_by_values(read_current_rows(store, CATALOG), id=file_id)
    if file_df.isEmpty():
        raise LookupError(f"there is no file {file_id}")
    return file_df


def list_runs(
    store: Store,
    status: str | None = None,
    limit: int = DEFAULT_LIST_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return a page of runs, newest first, optionally filtered by status."""
    runs_df = _filter_by_values(store.read(RUNS).drop("steps"), status=status)
    return list_recent(
        runs_df,
        "started_at",
        [F.desc("batch_no"), F.desc("load_no")],
        limit=limit,
        offset=offset,
    )


def describe_run(store: Store, run_id: str) -> DataFrame:
    """Return a run with its counters and ordered `steps`. A load id resolves to that load's latest run.

    Raises LookupError if the id matches no run or load.
    """
    runs_df = store.read(RUNS).filter(
        (F.col("run_id") == run_id) | (F.col("id") == run_id)
    )
    if runs_df.isEmpty():
        raise LookupError(f"there is no run {run_id}")
    return runs_df.orderBy(F.desc("batch_no")).limit(1)


def get_run_steps(store: Store) -> DataFrame:
    """Return the steps of all runs in the `load_steps` input schema that the run operators expect."""
    return (
        store.read(RUNS)
        .selectExpr("run_id", "inline(steps)")
        .selectExpr(
            "concat(run_id, '/', step_no) AS id",
            "run_id AS job_id",
            "step_name",
            "step_status AS status",
            "step_started_at AS started_at",
            "step_finished_at AS finished_at",
            "step_error AS error_message",
        )
    )


def trace_uploads(store: Store) -> DataFrame:
    """Return one row per registered upload, run and started step. `pass_no` numbers the runs of each file."""
    tables = store.frozen()
    uploads_df = (
        tables.read(UPLOADS)
        .filter(F.col("outcome") == NEW)
        .select("upload_id", "file_id")
    )
    files_df = uploads_df.join(
        read_current_rows(tables, CATALOG).withColumnRenamed("id", "file_id"), "file_id"
    )
    runs_df = number_rows(
        tables.read(RUNS).filter("file_id IS NOT NULL"),
        ["file_id"],
        ["batch_no", "load_no"],
    )
    return (
        salted_join(runs_df, files_df, ["file_id"], spread_by="run_id")
        .select("*", F.inline("steps"))
        .selectExpr(
            "upload_id",
            "int(position) AS pass_no",
            "step_no",
            "file_id",
            "filename",
            "file_date",
            "hash_sha256",
            "run_id AS job_id",
            "status",
            "rows_total",
            "rows_ok",
            "rows_bad",
            "started_at",
            "finished_at",
            "step_name",
            "step_status",
            "step_started_at",
            "step_finished_at",
            "step_error",
        )
    )


def list_divergences(
    store: Store,
    cnpj: str | None = None,
    campo: str | None = None,
    limit: int = DIVERGENCES_PER_PAGE,
    offset: int = 0,
) -> DataFrame:
    """Return a page of recorded registry mismatches, newest first, optionally filtered by company or field."""
    divergences_df = _filter_by_values(store.read(DIVERGENCES), cnpj=cnpj, campo=campo)
    tiebreakers = ["cnpj", "campo", "job_id"]
    return list_recent(
        divergences_df,
        "found_at",
        tiebreakers,
        limit=limit,
        offset=offset,
        max_limit=MAX_PAGE_SIZE,
    )


def upload_ledger(store: Store) -> DataFrame:
    """Return all uploads ranked newest first: new ones with their file, run and event counts, others with their alert."""
    uploads_df = number_rows(
        store.read(UPLOADS), [], [F.desc("uploaded_at"), "upload_id", "hash_sha256"]
    )
    latest_runs_df = first_per_key(
        store.read(RUNS).filter("file_id IS NOT NULL"),
        ["file_id"],
        [F.desc("batch_no"), "id"],
    )
    counter_cols = [
        "retry_count",
        "rows_total",
        "rows_ok",
        "rows_bad",
        "insert_events",
        "update_events",
    ]
    loads_df = (
        latest_runs_df.withColumnRenamed("id", JOB_ID)
        .join(count_events(store.read(HISTORY), JOB_ID), JOB_ID, "left")
        .fillna(0, ["insert_events", "update_events"])
        .select(
            "file_id",
            F.col("run_id").alias("job_id"),
            "verdict",
            "status",
            *counter_cols,
        )
    )
    files_df = (
        read_current_rows(store, CATALOG)
        .selectExpr("id AS file_id", "is_processed")
        .join(loads_df, "file_id", "left")
    )
    duplicate_alerts_df = _filter_by_values(
        read_current_rows(store, ALERTS), event_type=HASH_REPEAT
    )
    alert_keys_df = duplicate_alerts_df.selectExpr(
        "file_date", "dedup_key AS alert_key"
    )

    new_uploads_df = uploads_df.filter(F.col("outcome") == NEW).join(
        files_df, "file_id", "left"
    )
    duplicates_df = lookup_join(
        uploads_df.filter(F.col("outcome") != NEW),
        alert_keys_df,
        ["file_date"],
        "upload_id",
        "left",
    )
    return new_uploads_df.unionByName(duplicates_df, allowMissingColumns=True).select(
        "upload_id",
        "position",
        "filename",
        "file_date",
        "outcome",
        "file_id",
        "job_id",
        "verdict",
        "status",
        "is_processed",
        *counter_cols,
        "alert_key",
    )
