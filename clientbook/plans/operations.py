"""Operational queries for monitoring the feed's files, runs and alerts."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from clientbook.jobs.alerts import record_alerts
from clientbook.operators import alerts, runs
from clientbook.operators.paging import DEFAULT_LIST_SIZE, list_recent
from clientbook.plans.shapes import AS_OF
from clientbook.sources.folders import materialize
from clientbook.sources.store import Store
from clientbook.sources.tables import read_table

# Default first date on which a file is expected.
FEED_START = date(2025, 12, 8)


def run_report(spark: SparkSession, data_dir: str, nested: bool = False) -> DataFrame:
    """Return each run's counters and ordered steps, with one row per step, or one row per run if `nested`."""
    report_df = runs.run_report(
        read_table(spark, data_dir, "load_runs"),
        read_table(spark, data_dir, "load_steps"),
    )
    return runs.nest_steps(report_df) if nested else report_df


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempt counts, failure counts and duration statistics for each load step."""
    return runs.step_durations(read_table(spark, data_dir, "load_steps"))


def recent_files(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIST_SIZE, offset: int = 0
) -> DataFrame:
    """Return a page of the most recent files in the catalog, with the total file count."""
    page_df = list_recent(
        read_table(spark, data_dir, "file_catalog"),
        "downloaded_at",
        limit=limit,
        offset=offset,
    )
    return page_df.select(
        "position",
        "total",
        "id",
        "file_date",
        "filename",
        "hash_sha256",
        "downloaded_at",
        "is_valid",
        "is_processed",
    )


def recent_runs(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIST_SIZE, offset: int = 0
) -> DataFrame:
    """Return a page of the most recent runs and the total run count for each status."""
    page_df = list_recent(
        read_table(spark, data_dir, "load_runs"),
        "started_at",
        per="status",
        limit=limit,
        offset=offset,
    )
    return page_df.select("status", "position", "total", "id", *runs.RUN_DETAILS)


def recent_alerts(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIST_SIZE, offset: int = 0
) -> DataFrame:
    """Return a page of the most recent deduplicated alerts and the total alert count for each severity."""
    alerts_df = alerts.get_earliest_alerts(
        alerts.signals_to_alerts(read_table(spark, data_dir, "alert_signals"))
    )
    page_df = list_recent(
        alerts_df,
        "created_at",
        ties=["signal_id"],
        per="severity",
        limit=limit,
        offset=offset,
    )
    return page_df.select("position", "total", *alerts.SIGNAL_COLUMNS)


def dedupe_alerts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Store the earliest signal for each deduplication key and return the newly inserted alerts."""
    deduped_df = alerts.dedupe_signals(read_table(spark, data_dir, "alert_signals"))
    return record_alerts(store or Store.scratch(spark), deduped_df).select(
        *alerts.SIGNAL_COLUMNS, "suppressed"
    )


def feed_alerts(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    as_of: datetime = AS_OF,
    since: date = FEED_START,
) -> DataFrame:
    """Store alerts for missing daily files, duplicate files and dead runs, and return the newly inserted alerts."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("report_uploads", "file_catalog", "load_runs")
    )
    alerts_df = alerts.feed_alerts(
        *tables, first_day=since, last_day=as_of.date() - timedelta(days=1)
    )
    return record_alerts(store or Store.scratch(spark), alerts_df).select(
        *alerts.FEED_ALERT_SCHEMA
    )


def stale_file_alerts(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Store and return a warning for each day on which the feed continued to deliver only stale reports."""
    uploads_df = read_table(spark, data_dir, "report_uploads")
    catalog_df = read_table(spark, data_dir, "file_catalog")
    alerts_df = materialize(alerts.stale_file_alerts(catalog_df, uploads_df))
    record_alerts(store or Store.scratch(spark), alerts_df)
    return alerts_df
