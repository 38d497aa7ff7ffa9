"""Queries that merge reports into the client state and manage report snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientbook.jobs import load
from clientbook.jobs.history import last_event_id, rebuild_history
from clientbook.jobs.merge import initialize_table, read_current_rows
from clientbook.jobs.retention import retention_report
from clientbook.jobs.snapshots import (
    import_snapshots,
    purge_jobs,
    read_snapshots,
    stage_reports,
    summarize_snapshots,
)
from clientbook.jobs.state import (
    initialize_state,
    dedupe_state,
    upgrade_state,
    upsert_clients,
)
from clientbook.jobs.tables import HISTORY, RUNS, SOURCE_STATE, STATE
from clientbook.layout import (
    CLIENT_ID,
    EVENT_SCHEMA,
    JOB_ID,
    REPORT_DATE,
    SOURCE_FIELDS,
    STAMP_COLUMNS,
)
from clientbook.operators import merge
from clientbook.operators.audit import audit_freshness, reconcile_logs
from clientbook.operators.cleansing import filter_client_rows
from clientbook.operators.history import RETENTION_DAYS
from clientbook.operators.quality import flag_blank_rows, quality_gate
from clientbook.operators.runs import (
    DONE,
    jobs_with_status,
    merged_jobs,
    filter_by_jobs,
)
from clientbook.operators.skew import lookup_join, number_rows
from clientbook.plans.shapes import (
    AS_OF,
    LEADING_COLUMNS,
    format_client_report,
    with_source_cells,
)
from clientbook.session import run_concurrently
from clientbook.sources.folders import materialize, materialize_with_metrics
from clientbook.sources.store import Store
from clientbook.sources.tables import read_clients, read_reports, read_table, table_path


def _init_store_and_read_reports(
    spark: SparkSession, data_dir: str, store: Store | None
) -> tuple[Store, DataFrame]:
    """Return a store seeded with the clients in `data_dir`, along with that directory's report rows."""
    store = store or Store.scratch(spark)
    reports, _ = run_concurrently(
        spark,
        lambda: read_reports(spark, data_dir, reused=True),
        lambda: initialize_state(store, read_clients(spark, data_dir)),
    )
    return store, reports


def _run_consolidation(
    spark: SparkSession,
    data_dir: str,
    store: Store | None,
    runs: DataFrame | None = None,
) -> Store:
    store, reports = _init_store_and_read_reports(spark, data_dir, store)
    load.load_reports(store, reports, runs)
    return store


def consolidate_reports(
    spark: SparkSession, data_dir: str, store: Store | None = None, packed: bool = True
) -> DataFrame:
    """Run the load job over all reports and return the current, enriched row for each client."""
    return format_client_report(
        read_current_rows(_run_consolidation(spark, data_dir, store), STATE), packed
    )


def consolidate_change_events(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Run the load job over all reports and return the change log of client inserts and field updates."""
    store = _run_consolidation(
        spark, data_dir, store, read_table(spark, data_dir, "load_runs")
    )
    return store.read(HISTORY).select(*EVENT_SCHEMA)


def load_outcomes(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Run the load job over all reports and return each load's read, rejected and merged counts."""
    runs = (
        _run_consolidation(spark, data_dir, store)
        .read(RUNS)
        .withColumnRenamed("id", JOB_ID)
    )
    return runs.select(
        JOB_ID,
        "load_no",
        "rows_total",
        "rows_bad",
        "rows_ok",
        "passed",
        "clients",
        *merge.OUTCOMES,
    )


def load_with_retention(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Run all loads on the existing change log, applying retention after each, and report what was purged and expired."""
    store, reports = _init_store_and_read_reports(spark, data_dir, store)
    store.initialize(HISTORY, read_table(spark, data_dir, "change_history"))
    load.load_reports(
        store, reports, read_table(spark, data_dir, "load_runs"), retention_days=days
    )
    return retention_report(store)


def audit_state_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Audit client freshness after all loads: blocked by a bad date, never or no longer reported, or ignored."""
    reports = read_table(spark, data_dir, "report_rows")
    quality_results = quality_gate(
        flag_blank_rows(reports), extra=[F.min("loaded_at").alias("began")]
    )
    passed_df, metrics = materialize_with_metrics(
        quality_results.filter("passed"), loads=F.count("*")
    )
    loads = number_rows(passed_df, [], ["began", JOB_ID], row_count=metrics.loads)
    rows = lookup_join(
        filter_client_rows(reports),
        loads.selectExpr(JOB_ID, "position AS load_no"),
        [JOB_ID],
        "row_no",
    )
    return audit_freshness(read_clients(spark, data_dir), rows, metrics.loads, as_of)


def reprocess_reports(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load and then reprocess all reports, and return the second-pass outcomes of each passing load."""
    store, reports = _init_store_and_read_reports(spark, data_dir, store)
    load.load_reports(store, reports)
    reprocess_result = load.reprocess_reports(store, reports, as_of)
    source_changes = reprocess_result.events.filter(
        F.col("field_name").isin(*SOURCE_FIELDS)
    )
    change_counts = source_changes.groupBy(JOB_ID).agg(
        F.count("*").alias("changed_fields")
    )
    runs = reprocess_result.runs.filter("passed").select(
        F.col("id").alias(JOB_ID), *merge.OUTCOMES
    )
    return runs.join(change_counts, JOB_ID, "left").fillna(0, ["changed_fields"])


def ordered_change_log(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load and reprocess all reports, appending to the existing log, then number the changes per client and field."""
    store, reports = _init_store_and_read_reports(spark, data_dir, store)
    runs = read_table(spark, data_dir, "load_runs")
    store.initialize(HISTORY, read_table(spark, data_dir, "change_history"))
    last_id_before_load = last_event_id(store)
    load.load_reports(store, reports, runs)
    last_id_after_load = last_event_id(store)
    load.reprocess_reports(store, reports, as_of, runs)

    pass_no = (
        F.when(F.col("id") <= last_id_before_load, 0)
        .when(F.col("id") <= last_id_after_load, 1)
        .otherwise(2)
    )
    keys = ["documento", "field_name"]
    detail_cols = [name for name in EVENT_SCHEMA if name not in keys]
    change_log = store.read(HISTORY)
    numbered_df = number_rows(change_log, keys, ["id"], row_count=change_log.count())
    return numbered_df.select(
        *keys,
        F.col("position").alias("change_no"),
        "id",
        pass_no.alias("pass_no"),
        *detail_cols,
    )


def reconcile_rebuilt_history(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Load all reports, rebuild the change log from their snapshots, and count the events kept, lost and added."""
    store = store or Store.scratch(spark)
    store.initialize(HISTORY, read_table(spark, data_dir, "change_history"))
    original_log = _run_consolidation(
        spark, data_dir, store, read_table(spark, data_dir, "load_runs")
    ).read(HISTORY)
    rebuild_history(store, replace=True)
    return reconcile_logs(original_log, store.read(HISTORY))


def resume_interrupted_loads(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Restore the state by replaying the loads recorded as merged, then resume the interrupted loads."""
    store, reports = _init_store_and_read_reports(spark, data_dir, store)
    runs = read_table(spark, data_dir, "load_runs")
    steps = read_table(spark, data_dir, "load_steps")
    merged_reports = filter_by_jobs(reports, materialize(merged_jobs(steps)))
    # These loads were accepted when they first ran, so bypass the quality gate.
    load.load_reports(store, merged_reports, runs, max_bad_pct=100)
    resumed_runs = load.resume_loads(store, reports, runs, steps)
    return resumed_runs.select(
        F.col("id").alias(JOB_ID), "resume_step", "passed", *merge.OUTCOMES
    )


def latest_per_client(
    spark: SparkSession, data_dir: str, packed: bool = True
) -> DataFrame:
    """Return the latest cleaned report row for each client."""
    return with_source_cells(
        merge.latest_per_client(read_reports(spark, data_dir)),
        packed,
        before=STAMP_COLUMNS + LEADING_COLUMNS,
    )


def merge_latest(
    spark: SparkSession, data_dir: str, store: Store | None = None, packed: bool = True
) -> DataFrame:
    """Upsert each client's latest report row into the client state and return the merged table."""
    store = store or Store.scratch(spark)
    initialize_table(store, SOURCE_STATE, read_clients(spark, data_dir))
    return with_source_cells(
        upsert_clients(store, merge.latest_per_client(read_reports(spark, data_dir))),
        packed,
    )


def dedupe_legacy_state(
    spark: SparkSession, data_dir: str, store: Store | None = None, packed: bool = True
) -> DataFrame:
    """Deduplicate the client state by normalized tax ID, keeping the latest row."""
    deduped_df = dedupe_state(
        store or Store.scratch(spark), read_clients(spark, data_dir)
    )
    return with_source_cells(deduped_df, packed, after=("stored_id", "merged_rows"))


def upgrade_state_layout(
    spark: SparkSession, data_dir: str, store: Store | None = None, packed: bool = True
) -> DataFrame:
    """Migrate the client state from any schema version to the current 108-column schema."""
    clients = spark.read.parquet(table_path(data_dir, "client_state"))
    return format_client_report(
        upgrade_state(store or Store.scratch(spark), clients), packed
    )


def stage_snapshots(
    spark: SparkSession, data_dir: str, store: Store | None = None, attempts: int = 2
) -> DataFrame:
    """Stage every passing load `attempts` times to simulate retries, then summarise the stored snapshots."""
    store = store or Store.scratch(spark)
    reports = read_reports(spark, data_dir, reused=True)
    for _ in range(attempts):
        stage_reports(store, reports)
    return summarize_snapshots(read_snapshots(store))


def purge_snapshots(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Store all report rows as snapshots, purge those of completed jobs, and return the remaining rows."""
    store = store or Store.scratch(spark)
    import_snapshots(store, read_reports(spark, data_dir, reused=True))
    purge_jobs(store, jobs_with_status(read_table(spark, data_dir, "load_runs"), DONE))
    return read_snapshots(store).select(*STAMP_COLUMNS, CLIENT_ID, REPORT_DATE)
