"""Jobs that maintain the alert table, deduplicated by alert key."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientbook.jobs.ledger import get_latest_runs
from clientbook.jobs.merge import read_current_rows, upsert_rows, lookup_rows_by_key
from clientbook.jobs.tables import ALERTS, CATALOG, UPLOADS
from clientbook.operators.alerts import (
    failed_run_alerts,
    get_earliest_alerts,
    signals_to_alerts,
    missing_file_alerts,
    duplicate_file_alerts,
    stale_file_alerts,
)
from clientbook.operators.columns import conform_to_schema
from clientbook.sources.folders import materialize_with_metrics
from clientbook.sources.store import Store


def record_alerts(store: Store, alerts_df: DataFrame) -> DataFrame:
    """Insert and return the alerts whose `dedup_key` is not already stored."""
    with store.batch() as batch:
        unmatched_df = conform_to_schema(alerts_df, ALERTS.schema).join(
            read_current_rows(batch, ALERTS), "dedup_key", "left_anti"
        )
        new_alerts_df, metrics = materialize_with_metrics(
            unmatched_df.select(*ALERTS.schema), rows=F.count("*")
        )
        if metrics.rows:
            upsert_rows(batch, ALERTS, new_alerts_df, metrics.rows)
    return new_alerts_df


def check_duplicate_uploads(store: Store) -> DataFrame:
    """Record an alert for each report date with a duplicate upload, and return the new alerts."""
    return record_alerts(store, duplicate_file_alerts(store.read(UPLOADS)))


def check_feed(store: Store, start_date: date, end_date: date) -> DataFrame:
    """Alert on missing daily files, duplicate or stale reports and failed loads, and return the new alerts."""
    catalog_df = read_current_rows(store, CATALOG)
    uploads_df = store.read(UPLOADS)
    arrivals_df = catalog_df.select("downloaded_at").union(
        uploads_df.select("uploaded_at")
    )
    alerts_df = (
        missing_file_alerts(arrivals_df, "downloaded_at", start_date, end_date)
        .unionByName(duplicate_file_alerts(uploads_df))
        .unionByName(failed_run_alerts(get_latest_runs(store), catalog_df))
        .unionByName(stale_file_alerts(catalog_df), allowMissingColumns=True)
    )
    return record_alerts(store, alerts_df)


def merge_signals(store: Store, signals_df: DataFrame) -> None:
    """Upsert signals as alerts, keeping the earliest per key even when signals arrive out of order."""
    incoming_df, metrics = materialize_with_metrics(
        get_earliest_alerts(signals_to_alerts(signals_df)), rows=F.count("*")
    )
    with store.batch() as batch:
        candidates_df = lookup_rows_by_key(batch, ALERTS, incoming_df).unionByName(
            incoming_df, allowMissingColumns=True
        )
        upsert_rows(batch, ALERTS, get_earliest_alerts(candidates_df), metrics.rows)
