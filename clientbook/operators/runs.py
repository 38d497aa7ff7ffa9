"""Queries and reports over load job runs and their steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientbook.layout import JOB_ID
from clientbook.operators.columns import column_names_array
from clientbook.operators.skew import (
    lookup_join,
    fits_broadcast_limit,
    measure,
    number_rows,
    salted_join,
)
from clientbook.sources.folders import materialize

# Load steps in execution order.
STEPS = ("extract", "clean", "enrich", "validate", "stage", "upsert")

DONE, DEAD, FAILED = "DONE", "DEAD", "FAILED"
UNFINISHED = ("QUEUED", "RUNNING", "RETRYING")

RUN_DETAILS = (
    "triggered_by",
    "rows_total",
    "rows_ok",
    "rows_bad",
    "retry_count",
    "started_at",
    "finished_at",
)
_STEP_COLUMNS = {
    "step_name": "step_name",
    "status": "step_status",
    "started_at": "step_started_at",
    "finished_at": "step_finished_at",
    "error_message": "step_error",
}


def with_file_id(
    df: DataFrame, runs: DataFrame, spread_by: str = "row_no"
) -> DataFrame:
    """Add the `file_id` of each row's run, or null if the run is unknown."""
    return lookup_join(
        df,
        runs.select(F.col("id").alias(JOB_ID), "file_id"),
        [JOB_ID],
        spread_by,
        "left",
    )


def filter_by_jobs(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the rows whose job ID appears in `jobs`.

    If the job list is too large to broadcast, it is first reduced to the IDs present in `df` to avoid shuffling `df`.
    """
    job_ids = jobs.select(JOB_ID)
    if not fits_broadcast_limit(size := measure(job_ids)[1]):
        job_ids = materialize(
            df.select(JOB_ID).distinct().join(job_ids, JOB_ID, "left_semi")
        )
        size = None
    return lookup_join(df, job_ids, [JOB_ID], "row_no", "left_semi", size)


def jobs_with_status(runs: DataFrame, *statuses: str) -> DataFrame:
    return runs.filter(F.col("status").isin(*statuses)).select(
        F.col("id").alias(JOB_ID)
    )


def _completed_merge_steps(steps: DataFrame) -> DataFrame:
    return steps.filter((F.col("step_name") == STEPS[-1]) & (F.col("status") == DONE))


def merged_jobs(steps: DataFrame) -> DataFrame:
    """Return the IDs of jobs whose rows were upserted into the client state."""
    return (
        _completed_merge_steps(steps).select(F.col("job_id").alias(JOB_ID)).distinct()
    )


def interrupted_jobs(runs: DataFrame, steps: DataFrame) -> DataFrame:
    """Return unfinished, unmerged jobs, each with its first incomplete step as `resume_step`."""
    completed_steps = (
        steps.filter((F.col("status") == DONE) & F.col("step_name").isin(*STEPS))
        .groupBy(F.col("job_id").alias(JOB_ID))
        .agg(F.collect_set("step_name").alias("done"))
    )
    remaining = F.coalesce(
        F.array_except(column_names_array(STEPS), F.col("done")),
        column_names_array(STEPS),
    )
    unfinished = jobs_with_status(runs, *UNFINISHED).join(
        completed_steps, JOB_ID, "left"
    )
    return unfinished.filter(F.array_contains(remaining, STEPS[-1])).select(
        JOB_ID, remaining[0].alias("resume_step")
    )


def replayable_jobs(
    runs: DataFrame, steps: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return merged jobs that still have snapshots, numbered by their best available run timestamp."""
    merge_time = F.coalesce("finished_at", "started_at")
    merges = (
        _completed_merge_steps(steps)
        .groupBy("job_id")
        .agg(
            F.min(merge_time).alias("merged_at"),
            F.bool_or(merge_time.isNull()).alias("has_untimed_merge"),
        )
    )
    snapshot_jobs = snapshots.select(F.col(JOB_ID).alias("job_id")).distinct()
    sort_ts = F.coalesce(
        "started_at",
        F.least("merged_at", F.when(F.col("has_untimed_merge"), F.col("finished_at"))),
    )
    eligible = (
        runs.withColumnRenamed("id", "job_id")
        .join(merges, "job_id")
        .join(snapshot_jobs, "job_id", "left_semi")
    )
    jobs = materialize(eligible.select("job_id", sort_ts.alias("sort_ts"), "file_id"))
    numbered = number_rows(jobs, [], [F.asc_nulls_last("sort_ts"), "job_id"])
    return numbered.select(
        "job_id", F.col("position").alias("replay_no"), "sort_ts", "file_id"
    )


def run_report(runs: DataFrame, steps: DataFrame) -> DataFrame:
    """Return one row per run and step, with steps numbered by start time. A run without steps has `step_no` 0."""
    numbered = number_rows(
        steps, ["job_id"], [F.asc_nulls_last("started_at"), "id"]
    ).select(
        "job_id",
        "id",
        F.col("position").cast("int").alias("step_no"),
        F.col("total").cast("int").alias("step_count"),
        *(
            F.col(name).alias(output_name)
            for name, output_name in _STEP_COLUMNS.items()
        ),
    )
    runs = runs.select(F.col("id").alias("job_id"), "status", *RUN_DETAILS)
    empty_runs = runs.join(steps.select("job_id").distinct(), "job_id", "left_anti")
    report = salted_join(numbered, runs, ["job_id"], spread_by="id").unionByName(
        empty_runs, allowMissingColumns=True
    )
    report = report.fillna(0, ["step_no", "step_count"])
    return report.select(
        "job_id",
        "step_no",
        "status",
        *RUN_DETAILS,
        "step_count",
        *_STEP_COLUMNS.values(),
    )


def nest_steps(report: DataFrame) -> DataFrame:
    """Aggregate a `run_report` into one record per run, with its `steps` as an ordered array."""
    step = F.when(F.col("step_no") > 0, F.struct("step_no", *_STEP_COLUMNS.values()))
    return report.groupBy("job_id", "status", *RUN_DETAILS, "step_count").agg(
        F.sort_array(F.collect_list(step)).alias("steps")
    )


def step_durations(steps: DataFrame) -> DataFrame:
    """Return attempt and failure counts per step name, with duration statistics in seconds for successful attempts."""
    micros = F.when(
        F.col("status") == DONE,
        F.timestamp_diff("MICROSECOND", "started_at", "finished_at"),
    )
    seconds = F.when(micros >= 0, micros / 1e6)
    return steps.groupBy("step_name").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == FAILED).alias("failures"),
        F.count(seconds).alias("timed"),
        F.avg(seconds).alias("mean_seconds"),
        F.max(seconds).alias("max_seconds"),
    )
