"""Load job: validate, clean, enrich and merge any number of reports into the client state.

Quarantined rows, snapshots, events, state and run records are committed atomically. A job that fails
midway therefore publishes nothing, and a rerun skips exactly the loads whose rows were already processed.
All counts used for control flow are observed metrics on writes that the job performs anyway.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime
from types import SimpleNamespace
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientbook.functions.dates import timestamp_ntz_literal
from clientbook.jobs.history import last_event_id, log_changes
from clientbook.jobs.merge import read_current_rows, upsert_rows
from clientbook.jobs.retention import delete_rows, apply_retention_after_loads
from clientbook.jobs.snapshots import stage_loads
from clientbook.jobs.steps import StepTimer
from clientbook.jobs.tables import HISTORY, QUARANTINE, RUNS, STATE
from clientbook.layout import (
    CLIENT_ID,
    JOB_ID,
    REPORT_DATE,
    REPORT_FIELDS,
    REPORT_SCHEMA,
    ROW_KEY,
    SOURCE_COLUMNS,
    SOURCE_SCHEMA,
    STAMP_SCHEMA,
)
from clientbook.operators.balance import evened_out, observe_tasks
from clientbook.operators.catalog import stable_id
from clientbook.operators.cleansing import clean_all_columns
from clientbook.operators.columns import columns_to_array, conform_to_schema
from clientbook.operators.enrichment import enrich
from clientbook.operators.history import MaterializedChanges, materialize_changes
from clientbook.operators.merge import (
    OUTCOMES,
    count_outcomes,
    final_steps,
    replay_loads,
)
from clientbook.operators.quality import (
    MAX_BAD_PCT,
    TOO_MANY_BAD_ROWS,
    blank_rows,
    flag_blank_rows,
    quality_gate,
    drop_blank_rows,
)
from clientbook.operators.runs import DEAD, DONE, interrupted_jobs, filter_by_jobs
from clientbook.operators.skew import lookup_join, number_rows, row_bytes
from clientbook.operators.workbooks import OK
from clientbook.session import run_concurrently
from clientbook.sources.folders import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from clientbook.sources.store import Batch, Store

_log = logging.getLogger(__name__)

LOAD_ORDER = ("loaded_at", "arrival_no", JOB_ID)

_NUMBER_FIELDS = [name for name in REPORT_FIELDS if REPORT_SCHEMA[name] != "string"]


class StateCache(Protocol):
    """A cache of the client state that lets a load skip reading the state table."""

    def recall(self, batch: Batch, staged: DataFrame) -> DataFrame:
        """Return the pre-batch state of the clients in the staged rows."""

    def remember(self, batch: Batch, merged: DataFrame) -> None:
        """Update the cache with the rows that the same batch merged into the state table."""


class LoadResult(NamedTuple):
    """The run records and events that one call added to the store."""

    runs: DataFrame
    events: DataFrame


class ValidatedLoads(NamedTuple):
    """Raw `rows` with load metadata, their `flagged` version, and `loads` with one row per `etl_job_id`.

    `loads` holds the `LOAD_ORDER` columns, the `passed` flag, and any other run record columns known so far.
    """

    rows: DataFrame
    flagged: DataFrame
    loads: DataFrame

    def union(self, other: ValidatedLoads) -> ValidatedLoads:
        return ValidatedLoads(
            *(
                left.unionByName(right, allowMissingColumns=True)
                for left, right in zip(self, other)
            )
        )


@dataclass(frozen=True)
class RunContext:
    """The trigger and settings of a run. Events are timestamped with `at`, defaulting to their rows' load time."""

    triggered_by: str
    at: datetime | None = None
    retention_days: int | None = None
    memory: StateCache | None = None
    clock: StepTimer = field(default_factory=StepTimer)


def load_reports(
    store: Store,
    reports: DataFrame,
    runs: DataFrame | None = None,
    max_bad_pct: float = MAX_BAD_PCT,
    triggered_by: str = "scheduler",
    retention_days: int | None = None,
    memory: StateCache | None = None,
) -> LoadResult:
    """Apply the unprocessed loads in `reports` (raw rows with load metadata), in load order.

    `runs` optionally maps each load to its file, which is recorded on its events. A load is skipped only if
    identical rows were already recorded. Different rows under a recorded id replace a rejected attempt, but raise
    an error if the load was applied: a load must be submitted in full, or be reprocessed.

    With `retention_days`, a load that passes keeps no snapshot and expires events over that many days older than it.
    """
    context = RunContext(triggered_by, retention_days=retention_days, memory=memory)
    with scratch_scope(), store.batch() as batch:
        return apply_loads(
            batch,
            validate_reports(reports, runs, max_bad_pct, context),
            context,
            only=_is_unseen(),
        )


def reprocess_reports(
    store: Store,
    reports: DataFrame,
    at: datetime,
    runs: DataFrame | None = None,
    max_bad_pct: float = MAX_BAD_PCT,
    retention_days: int | None = None,
) -> LoadResult:
    """Apply loads even if already processed, timestamping their changes with `at`. No client reverts to older data."""
    context = RunContext("reprocess", at, retention_days)
    with scratch_scope(), store.batch() as batch:
        return apply_loads(
            batch, validate_reports(reports, runs, max_bad_pct, context), context
        )


def resume_loads(
    store: Store,
    reports: DataFrame,
    runs: DataFrame,
    steps: DataFrame,
    retention_days: int | None = None,
) -> DataFrame:
    """Complete the loads that the `runs` and `steps` logs show as interrupted.

    Returns their run records with the `resume_step` at which each had stopped.
    """
    interrupted = materialize(interrupted_jobs(runs, steps))
    pending = filter_by_jobs(reports, interrupted)
    result = load_reports(
        store, pending, runs, triggered_by="resume", retention_days=retention_days
    )
    return result.runs.join(interrupted.withColumnRenamed(JOB_ID, "id"), "id")


def validate_reports(
    reports: DataFrame, runs: DataFrame | None, max_bad_pct: float, context: RunContext
) -> ValidatedLoads:
    """Conform raw report rows to the declared schema, then hash each load and run the quality gate on it."""
    schema = STAMP_SCHEMA | SOURCE_SCHEMA
    if missing := [name for name in schema if name not in reports.columns]:
        raise ValueError(f"the reports lack required columns: {', '.join(missing)}")
    rows = conform_to_schema(reports, schema)
    row_hash = F.xxhash64(
        "row_no",
        F.array_join(columns_to_array(SOURCE_COLUMNS), "\x1f", null_replacement="\x00"),
    )
    observed, task_metrics = observe_tasks(
        flag_blank_rows(rows.withColumn("row_hash", row_hash))
    )
    with context.clock.during("extract"):
        flagged = materialize(observed)
    rows = evened_out(rows, **task_metrics.get)
    load_aggs = [
        F.min("loaded_at").alias("loaded_at"),
        F.bit_xor("row_hash").alias("content_hash"),
    ]
    rejection_reason = F.when(~F.col("passed"), TOO_MANY_BAD_ROWS)
    loads = quality_gate(flagged, max_bad_pct, extra=load_aggs).withColumns(
        {
            "error_message": rejection_reason,
            "verdict": rejection_reason.otherwise(OK),
            "arrival_no": F.lit(None).cast("bigint"),
        }
    )
    if runs is None:
        return ValidatedLoads(
            rows, flagged, loads.withColumn("file_id", F.lit(None).cast("string"))
        )
    return ValidatedLoads(
        rows,
        flagged,
        loads.join(runs.select(F.col("id").alias(JOB_ID), "file_id"), JOB_ID, "left"),
    )


def _with_attempts(loads: DataFrame, runs: DataFrame) -> DataFrame:
    """Add each load's previous `attempts`, their count, and whether any of them was `applied`."""
    previous_attempts = runs.groupBy(F.col("id").alias(JOB_ID)).agg(
        F.collect_set(F.struct("rows_total", "content_hash", "passed")).alias(
            "attempts"
        ),
        F.count("*").alias("retry_count"),
        F.bool_or("passed").alias("applied"),
    )
    return loads.join(previous_attempts, JOB_ID, "left").fillna({"retry_count": 0})


def _is_unseen() -> Column:
    def is_duplicate_of(attempt: Column) -> Column:
        same_content = (attempt["rows_total"] == F.col("rows_total")) & (
            attempt["content_hash"] == F.col("content_hash")
        )
        return same_content & (attempt["passed"] | ~F.col("passed"))

    error_message = F.format_string(
        "load %s was recorded with other rows; reprocess it whole", JOB_ID
    )
    already_processed = F.exists("attempts", is_duplicate_of)
    return (
        F.when(already_processed, False)
        .when(F.col("applied"), F.raise_error(error_message))
        .otherwise(True)
    )


def _select_loads(
    batch: Batch, loads: DataFrame, only: Column | str
) -> tuple[DataFrame, SimpleNamespace]:
    """Return the loads to apply, each with its `load_no`, and their aggregate metrics."""
    selected, metrics = materialize_with_metrics(
        _with_attempts(loads, batch.read(RUNS)).filter(only).drop("attempts"),
        loads=F.count("*"),
        passed=F.count_if("passed"),
        repeated=F.count_if("applied"),
        corrected=F.count_if(~F.col("applied")),
        rows=F.coalesce(F.sum("rows_ok"), F.lit(0)),
        blank_rows=F.sum("rows_bad"),
        key_bytes=F.sum(row_bytes([JOB_ID, "file_id"])),
        newest=F.max(F.when(F.col("passed"), F.col("loaded_at"))).cast("string"),
    )
    numbered = number_rows(selected, [], LOAD_ORDER, row_count=metrics.loads)
    return numbered.withColumnRenamed("position", "load_no"), metrics


def _quarantine(
    batch: Batch, flagged: DataFrame, loads: DataFrame, metrics: SimpleNamespace
) -> None:
    """Quarantine the loads' blank rows, replacing those from earlier rejected attempts."""
    if metrics.corrected:
        corrected_ids = materialize(
            loads.filter(~F.col("applied")).select(F.col(JOB_ID).alias("corrected"))
        )
        delete_rows(
            batch,
            QUARANTINE,
            corrected_ids.filter(F.col("corrected") == F.col(JOB_ID).outer()).exists(),
        )
    if metrics.blank_rows:
        bad_rows = lookup_join(
            blank_rows(flagged),
            loads.select(JOB_ID),
            [JOB_ID],
            "row_no",
            "left_semi",
            metrics.key_bytes,
        )
        batch.append_unseen(QUARANTINE, bad_rows, ROW_KEY)


def _stage(
    batch: Batch,
    rows: DataFrame,
    loads: DataFrame,
    metrics: SimpleNamespace,
    context: RunContext,
) -> DataFrame:
    """Write snapshots of the loads that passed. With retention enabled, they go to job-scoped scratch space."""
    passed_loads = loads.filter("passed").select(JOB_ID, "load_no", "file_id")
    valid_rows = lookup_join(
        drop_blank_rows(rows),
        passed_loads,
        [JOB_ID],
        "row_no",
        few_bytes=metrics.key_bytes,
    )
    enriched = enrich(clean_all_columns(valid_rows), keep_extra=True)
    if context.retention_days is not None:
        return materialize(enriched, dense=True)
    return stage_loads(batch, enriched, passed_loads, metrics.passed)


def replay_on_state(
    batch: Batch,
    staged: DataFrame,
    loads: int,
    rows: int,
    memory: StateCache | None = None,
    repeated: int = 0,
) -> DataFrame:
    """Replay staged loads on the client state, given the counts of `loads`, `rows` and already applied (`repeated`) loads."""
    state = memory.recall(batch, staged) if memory else read_current_rows(batch, STATE)
    plan_hints = {
        "buckets": batch.buckets(STATE.settled),
        "row_count": rows,
        "mostly_late": 2 * repeated > loads,
    }
    return replay_loads(
        staged,
        loads,
        state,
        REPORT_FIELDS,
        carry=[_exact_numeric_values().alias("numbers")],
        **plan_hints,
    )


def _exact_numeric_values() -> Column:
    """Build a struct of the exact numeric values that `cells` may round. Values exact at two decimals need no copy."""

    def null_if_lossless(name: str) -> str:
        # The reciprocal rules out negative values and negative zero.
        is_lossless = f"{name} = rint({name} * 100) / 100 AND {name} < 1e12 AND pow({name}, -1) > 0"
        return f"IF({is_lossless}, NULL, {name}) AS {name}"

    return F.expr(f"struct({', '.join(map(null_if_lossless, _NUMBER_FIELDS))})")


def _store_replay(steps: DataFrame) -> MaterializedChanges:
    """Materialize the replay steps, keeping the full row as `final` on the step that sets a client's final state."""
    final_row = F.when(F.col("stands"), F.struct("cells", "numbers"))
    return materialize_changes(
        steps.withColumn("final", final_row).drop("numbers"), REPORT_FIELDS
    )


def _update_state(
    batch: Batch,
    changes: MaterializedChanges,
    load_count: int,
    memory: StateCache | None,
) -> None:
    field_exprs = {
        name: f"final.cells[{index}]" for index, name in enumerate(REPORT_FIELDS)
    }
    for name in _NUMBER_FIELDS:
        field_exprs[name] = (
            f"coalesce(final.numbers.{name}, CAST({field_exprs[name]} AS {REPORT_SCHEMA[name]}))"
        )
    columns = (f"{expr} AS {name}" for name, expr in field_exprs.items())
    rows = final_steps(changes.steps, load_count).selectExpr(
        CLIENT_ID, REPORT_DATE, *columns
    )
    upsert_rows(batch, STATE, rows, changes.standing)
    if memory:
        memory.remember(batch, rows)


def _record_runs(
    batch: Batch, loads: DataFrame, changes: MaterializedChanges, context: RunContext
) -> DataFrame:
    loads_with_counts = loads.join(
        count_outcomes(changes.steps), JOB_ID, "left"
    ).fillna(0, ["clients", *OUTCOMES])
    run_metadata = {
        "id": F.col(JOB_ID),
        "run_id": stable_id(JOB_ID, F.lit(batch.number)),
        "status": F.when(F.col("passed"), DONE).otherwise(DEAD),
        "triggered_by": F.lit(context.triggered_by),
        "batch_no": F.lit(batch.number),
    }
    return batch.append(
        RUNS, loads_with_counts.withColumns(run_metadata | context.clock.run_columns())
    )


def apply_loads(
    batch: Batch,
    validated: ValidatedLoads,
    context: RunContext,
    only: Column | str = "true",
) -> LoadResult:
    """Apply validated loads in order and write all outputs. `only` can filter the loads by their previous attempts."""
    timer = context.clock
    with timer.during("validate"):
        loads, metrics = _select_loads(batch, validated.loads, only)
    if not metrics.loads:
        return LoadResult(batch.read_folders(RUNS, []), batch.read_folders(HISTORY, []))
    if metrics.passed < metrics.loads:
        _log.warning(
            "rejecting %d of %d loads; their run records say why",
            metrics.loads - metrics.passed,
            metrics.loads,
        )

    def quarantine() -> None:
        with timer.during("validate"):
            _quarantine(batch, validated.flagged, loads, metrics)

    def stage_and_replay() -> tuple[DataFrame, MaterializedChanges]:
        with timer.during("clean", "enrich", "stage"):
            rows = _stage(batch, validated.rows, loads, metrics, context)
        with timer.during("upsert"):
            state_cache = context.memory if metrics.passed else None
            return rows, _store_replay(
                replay_on_state(
                    batch,
                    rows,
                    metrics.loads,
                    metrics.rows,
                    state_cache,
                    metrics.repeated,
                )
            )

    _, last_id, (staged, changes) = run_concurrently(
        batch.spark, quarantine, lambda: last_event_id(batch), stage_and_replay
    )
    if context.at:
        changes = changes._replace(
            steps=changes.steps.withColumn(
                "loaded_at", timestamp_ntz_literal(context.at)
            )
        )
        loads = loads.withColumn("loaded_at", timestamp_ntz_literal(context.at))
    with timer.during("upsert"):
        state_tasks = (
            [lambda: _update_state(batch, changes, metrics.loads, context.memory)]
            if metrics.passed
            else []
        )
        events, *_ = run_concurrently(
            batch.spark, lambda: log_changes(batch, changes, last_id), *state_tasks
        )
    if context.retention_days is not None:
        latest_loaded_at = metrics.newest and (
            context.at or datetime.fromisoformat(metrics.newest)
        )
        apply_retention_after_loads(
            batch, loads, staged, events, latest_loaded_at, context.retention_days
        )
    return LoadResult(_record_runs(batch, loads, changes, context), events)
