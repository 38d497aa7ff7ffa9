"""Tests for alerts, indicators, lookups and nested output formats."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from clientbook.jobs.alerts import check_feed
from clientbook.jobs.merge import initialize_table, read_current_rows
from clientbook.jobs.tables import ALERTS, CATALOG, RUNS
from clientbook.layout import CLIENT_ID
from clientbook.operators.alerts import stale_file_alerts
from clientbook.operators.indicators import indicator_details, indicator_summary
from clientbook.operators.lookup import lookup_clients
from clientbook.plans import operations
from tests.builders import at, client, create_input_df, collect_sorted_rows, upload


@pytest.mark.parametrize("query", [operations.dedupe_alerts, operations.feed_alerts])
def test_rerun_does_not_duplicate_alerts(spark, store, odd_dir, query):
    alert_count = query(spark, odd_dir, store).count()
    assert query(spark, odd_dir, store).isEmpty()
    assert read_current_rows(store, ALERTS).count() == alert_count > 0


def test_check_feed_alerts_on_missing_files_and_dead_jobs(spark, store):
    files = [
        {
            "id": "f",
            "hash_sha256": "h",
            "file_date": date(2026, 2, 1),
            "downloaded_at": at(1.5),
        }
    ]
    initialize_table(store, CATALOG, create_input_df(spark, "file_catalog", files))
    for job_statuses in (
        {"dead": "DEAD", "recovered": "DEAD"},
        {"dead": "DEAD", "recovered": "DONE"},
    ):
        with store.batch() as batch:
            runs = [
                {"id": job_id, "file_id": "f", "status": status}
                for job_id, status in job_statuses.items()
            ]
            batch.append(
                RUNS,
                create_input_df(spark, "load_runs", runs).withColumn(
                    "batch_no", F.lit(batch.number)
                ),
            )
    period = date(2026, 2, 1), date(2026, 2, 2)
    alert_keys = collect_sorted_rows(check_feed(store, *period), "dedup_key")
    assert alert_keys == [
        ("file_date:2026-02-02:FILE_MISSING",),
        ("job:dead:ETL_DEAD",),
    ]
    assert check_feed(store, *period).isEmpty()


def test_stale_file_alert_requires_consecutive_stale_reports(spark):
    deliveries = [
        (5, b"a", "01.02.26"),
        (6, b"b", "05.02.26"),
        (9, b"c", "02.02.26"),
        (10, b"a", "10.02.26"),
        (11, b"d", "03.02.26"),
        (11, b"e", "11.02.26"),
    ]
    uploads = [
        upload(i, content, name, day)
        for i, (day, content, name) in enumerate(deliveries)
    ]
    alerts_df = stale_file_alerts(
        create_input_df(spark, "file_catalog", []),
        create_input_df(spark, "report_uploads", uploads),
    )
    assert collect_sorted_rows(
        alerts_df, "dedup_key", "age_days", "stale_in_a_row"
    ) == [("file_date:2026-02-10:FILE_STALE", 9, 2)]


def test_indicators_aggregate_over_periods_containing_reference_date(spark):
    values = [
        (date(2026, 2, 19), 2142),
        (date(2026, 2, 21), 3107),
        (date(2026, 3, 1), 1),
    ]
    snapshots_df = spark.createDataFrame(values, "reference_date date, total bigint")
    snapshots_df = snapshots_df.withColumns(
        dict.fromkeys(("indicator", "job_id", "file_id", "loaded_at"), F.lit("x"))
    )
    assert collect_sorted_rows(
        indicator_summary(snapshots_df, date(2026, 2, 21)),
        "period",
        "period_start",
        "period_end",
        "total",
    ) == [
        ("daily", date(2026, 2, 21), date(2026, 2, 21), 3107),
        ("monthly", date(2026, 2, 1), date(2026, 2, 28), 5249),
        ("weekly", date(2026, 2, 16), date(2026, 2, 22), 5249),
    ]
    monthly_df = indicator_details(snapshots_df, date(2026, 2, 2), page_size=1)
    assert collect_sorted_rows(monthly_df, "page_no", "total", "period_total") == [
        (1, 3107, 5249),
        (2, 2142, 5249),
    ]


def test_lookup_falls_back_to_formatted_ids_only_without_exact_match(spark):
    state = [
        client("11", "2020-01-01"),
        client("1-1"),
        client("2-2", "2020-01-01"),
        client("2.2"),
        client("2/2", None),
    ]
    lookups = [("1.1", None), ("22", 2), ("33", None), ("abc", None), ("11", 501)]
    requests = [
        {"request_id": i, "documento": tax_id, "page_limit": limit}
        for i, (tax_id, limit) in enumerate(lookups)
    ]
    result_df = lookup_clients(
        create_input_df(spark, "client_state", state),
        create_input_df(spark, "lookup_requests", requests),
    )
    assert collect_sorted_rows(
        result_df, "request_id", "position", "outcome", "total", CLIENT_ID
    ) == [
        (0, 1, "EXACT", 1, "11"),
        (1, 1, "FALLBACK", 3, "2.2"),
        (1, 2, "FALLBACK", 3, "2-2"),
        (2, 0, "NOT_FOUND", 0, None),
        (3, 0, "INVALID", None, None),
        (4, 0, "INVALID", None, None),
    ]


def test_nested_run_report_matches_flat_steps_in_order(spark, odd_dir):
    nested = collect_sorted_rows(
        operations.run_report(spark, odd_dir, nested=True), "job_id", "steps"
    )
    flattened = [
        (job_id, step_no, step.step_name)
        for job_id, steps in nested
        for step_no, step in enumerate(steps, start=1)
    ]
    flat_df = operations.run_report(spark, odd_dir)
    assert flattened == collect_sorted_rows(
        flat_df.filter("step_no > 0"), "job_id", "step_no", "step_name"
    )
    assert len(nested) == flat_df.select("job_id").distinct().count()
