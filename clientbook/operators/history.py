"""Build and query the change log, which has one event per new client and per changed field."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientbook.functions.dates import timestamp_ntz_literal, month_start
from clientbook.layout import (
    CLIENT_ID,
    EVENT_SCHEMA,
    JOB_ID,
    REPORT_DATE,
    SOURCE_FIELDS,
)
from clientbook.operators.cleansing import clean_all_columns, filter_client_rows
from clientbook.operators.columns import (
    columns_to_array,
    conform_to_schema,
    column_names_array,
    aggregate_by_level,
)
from clientbook.operators.merge import INSERTED, REPLACED, replay_loads, version_of
from clientbook.operators.skew import (
    first_per_key,
    lookup_join,
    number_rows,
    with_running_total,
)
from clientbook.sources.folders import materialize, materialize_with_metrics

INSERT, UPDATE = "INSERT", "UPDATE"
RETENTION_DAYS = 180

_EVENT_COLUMN_RENAMES = {CLIENT_ID: "documento", "loaded_at": "changed_at"}


def changed_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per field that differs between the `previous` and `cells` arrays, using null-safe comparison.

    The arrays are replaced by `field_name`, `old_value` and `new_value`. A row with no previous
    version or no changes appears once, with those three columns null.
    """
    has_changes = F.col("_differs")
    field_index = F.col("_field")
    candidates = F.when(has_changes, F.col("cells")).otherwise(F.array(F.lit(None)))
    old_value = F.when(has_changes, F.col("previous")[field_index])
    # Whole-stage codegen fuses the filter with the explode, so unchanged fields are never materialized as rows.
    return (
        df.withColumn(
            "_differs",
            F.col("previous").isNotNull() & (F.col("previous") != F.col("cells")),
        )
        .select("*", F.posexplode(candidates).alias("_field", "new_value"))
        .filter(~has_changes | ~old_value.eqNullSafe(F.col("new_value")))
        .withColumns(
            {
                "field_name": F.when(
                    has_changes, column_names_array(fields)[field_index]
                ),
                "old_value": old_value,
            }
        )
        .drop("_differs", "_field", "previous", "cells")
    )


def oldest_first() -> list[Column]:
    """Return the chronological sort order for a client's events."""
    return [F.asc_nulls_last("changed_at"), F.asc("id")]


def with_changes(
    replayed: DataFrame, fields: Sequence[str] = SOURCE_FIELDS
) -> DataFrame:
    """Add a `changes` array to each `replay_loads` step: one null entry for a new client, no entries for a late row."""
    old = F.col("previous")
    new = F.col("cells")
    outcome = F.col("outcome")

    def build_change(index: Column) -> Column:
        arrays = {
            "field_name": column_names_array(fields),
            "old_value": old,
            "new_value": new,
        }
        return F.struct(*(values[index].alias(name) for name, values in arrays.items()))

    indices = F.sequence(F.lit(0), F.lit(len(fields) - 1))
    updates = F.transform(
        F.filter(indices, lambda index: ~old[index].eqNullSafe(new[index])),
        build_change,
    )
    changes = F.when(outcome == REPLACED, updates).when(
        outcome == INSERTED, F.array(F.lit(None))
    )
    return replayed.withColumn("changes", changes)


def _explode_change_events(steps: DataFrame) -> DataFrame:
    changes = steps.select(
        "*", F.posexplode("changes").alias("change_no", "change")
    ).select("*", "change.*")
    change_type = F.when(F.col("outcome") == INSERTED, INSERT).otherwise(UPDATE)
    return changes.withColumn("change_type", change_type).withColumnsRenamed(
        _EVENT_COLUMN_RENAMES
    )


def change_events(
    replayed: DataFrame, fields: Sequence[str] = SOURCE_FIELDS
) -> DataFrame:
    """Convert `replay_loads` output to an INSERT per new client and an UPDATE per changed field, skipping late rows."""
    return conform_to_schema(
        _explode_change_events(with_changes(replayed, fields)), EVENT_SCHEMA
    )


class MaterializedChanges(NamedTuple):
    """Materialized replay `steps`, the count flagged `stands` (`standing`), and the bounds used to build event ids."""

    steps: DataFrame
    standing: int
    loads: int
    tasks: int
    rows_per_task: int
    changes_per_row: int


def _partition_and_row_index() -> tuple[Column, Column]:
    """Split a `monotonically_increasing_id` into its partition id (upper bits) and row index (lower 33 bits)."""
    return F.shiftright("serial", 33), F.col("serial") % (1 << 33)


def materialize_changes(
    replayed: DataFrame, fields: Sequence[str] = SOURCE_FIELDS
) -> MaterializedChanges:
    """Materialize a replay, replacing each step's cells with `changes` and recording its partition and row index."""
    partition_id, row_index = _partition_and_row_index()
    steps, metrics = materialize_with_metrics(
        with_changes(replayed, fields)
        .drop("cells", "previous")
        .withColumn("serial", F.monotonically_increasing_id()),
        dense=True,
        standing=F.count_if("stands"),
        loads=F.max("load_no"),
        tasks=F.max(partition_id) + 1,
        rows_per_task=F.max(row_index) + 1,
        changes_per_row=F.max(F.array_size("changes")),
    )
    return MaterializedChanges(
        steps, **{name: value or 0 for name, value in vars(metrics).items()}
    )


def assign_event_ids(
    changes: MaterializedChanges, last_id: int
) -> tuple[DataFrame, int]:
    """Return the events with unique ids above `last_id`, increasing by load, and the last id reserved.

    Each id is a mixed-radix number built from the load, task, row and change indices, which avoids a sort.
    Ids are not consecutive.
    """
    task, row = _partition_and_row_index()
    steps, _, loads, tasks, rows, per_row = changes
    event_id = (
        last_id
        + 1
        + (((F.col("load_no") - 1) * tasks + task) * rows + row) * per_row
        + F.col("change_no")
    )
    events = _explode_change_events(steps).withColumn("id", event_id)
    return (
        conform_to_schema(events, {"id": "bigint", **EVENT_SCHEMA}),
        last_id + loads * tasks * rows * per_row,
    )


def new_client_events(batch: DataFrame, state: DataFrame) -> DataFrame:
    """Return an INSERT event for each batch client missing from the state. Expects one row per client."""
    new_clients = batch.join(state, CLIENT_ID, "left_anti").withColumn(
        "change_type", F.lit(INSERT)
    )
    return conform_to_schema(
        new_clients.withColumnsRenamed(_EVENT_COLUMN_RENAMES), EVENT_SCHEMA
    )


def field_change_events(batch: DataFrame, state: DataFrame) -> DataFrame:
    """Return an UPDATE event for each source field the batch would change in the state. Expects one row per client."""
    cells = columns_to_array(SOURCE_FIELDS)
    incoming = batch.select(
        CLIENT_ID, REPORT_DATE, JOB_ID, "file_id", "loaded_at", cells.alias("cells")
    )
    stored = state.select(
        CLIENT_ID, version_of().alias("stored_version"), cells.alias("previous")
    )
    # Force a sort-merge join: Spark estimates an array's size as one element and would broadcast a large side.
    accepted = incoming.join(stored.hint("merge"), CLIENT_ID).filter(
        version_of() >= F.col("stored_version")
    )
    return change_events(accepted.withColumn("outcome", F.lit(REPLACED)))


def with_replay_order(snapshots: DataFrame, jobs: DataFrame) -> DataFrame:
    """Join snapshot rows to the numbered `jobs`, adding each job's `load_no` and `file_id`."""
    job_order = jobs.select(
        F.col("job_id").alias(JOB_ID), F.col("replay_no").alias("load_no"), "file_id"
    )
    return lookup_join(snapshots, job_order, [JOB_ID], spread_by="row_no")


def replay_snapshots(snapshots: DataFrame, jobs: DataFrame) -> DataFrame:
    """Replay the raw snapshots of `replayable_jobs` from an empty state, without a quality gate."""
    rows = with_replay_order(filter_client_rows(snapshots), jobs)
    return replay_loads(
        clean_all_columns(rows, SOURCE_FIELDS),
        jobs.count(),
        ties=("loaded_at", "row_no"),
    )


def count_events(events: DataFrame, *keys: str) -> DataFrame:
    """Count INSERT and UPDATE events, overall or grouped by `keys`."""
    return events.groupBy(*keys).agg(
        F.count_if(F.col("change_type") == INSERT).alias("insert_events"),
        F.count_if(F.col("change_type") == UPDATE).alias("update_events"),
    )


def replay_summary(snapshots: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count clients and events per replayed job, with a grand total row at `replay_no` 0."""
    outcome = F.col("outcome")
    counts = (
        with_changes(replay_snapshots(snapshots, jobs))
        .groupBy(JOB_ID)
        .agg(
            F.count("*").alias("source_rows"),
            F.count_if(outcome == INSERTED).alias("insert_events"),
            F.sum(F.when(outcome == REPLACED, F.array_size("changes"))).alias(
                "update_events"
            ),
        )
    )
    per_job = jobs.select("job_id", "replay_no").join(
        counts.withColumnRenamed(JOB_ID, "job_id"), "job_id", "left"
    )
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("source_rows", "insert_events", "update_events")
    ]
    summary = aggregate_by_level(
        per_job, {"job": "job_id"}, [F.max("replay_no").alias("replay_no"), *sums]
    )
    replay_no = F.when(F.col("level") == "job", F.col("replay_no")).otherwise(0)
    return summary.select(
        replay_no.alias("replay_no"),
        "job_id",
        "source_rows",
        "insert_events",
        "update_events",
    )


def is_unexpired(as_of: datetime, days: int = RETENTION_DAYS) -> Column:
    """Return whether an event is at most `days` old or has no timestamp."""
    changed_at = F.col("changed_at")
    return changed_at.isNull() | (
        changed_at >= timestamp_ntz_literal(as_of - timedelta(days=days))
    )


def compute_retention_stats(
    loads: DataFrame,
    snapshots: DataFrame,
    new_events: DataFrame,
    history: DataFrame,
    expired: DataFrame,
    days: int,
) -> DataFrame:
    """Compute per-load retention stats as if retention had run after each load. Loads must be numbered chronologically.

    A load that passed purges its `snapshots` and expires the events before its `cutoff`. `history` contains the loads'
    `new_events` and all earlier events; `expired` is the subset removed by the last cutoff. Cutoffs and expired event
    timestamps are sorted into one timeline, where events between two cutoffs are attributed to the later one.
    """
    loads = loads.select(
        JOB_ID,
        "load_no",
        "passed",
        F.expr(f"IF(passed, loaded_at - make_dt_interval({days}), NULL) AS cutoff"),
    )
    cutoffs = loads.filter("passed").selectExpr(
        JOB_ID, "load_no", "cutoff AS changed_at", "0L AS events"
    )
    expired_counts = expired.groupBy("changed_at").agg(F.count("*").alias("events"))
    timeline, metrics = materialize_with_metrics(
        cutoffs.unionByName(expired_counts, allowMissingColumns=True),
        rows=F.count("*"),
        cutoffs=F.count("load_no"),
    )
    ranked = number_rows(
        timeline,
        [],
        ["changed_at", F.asc_nulls_last("load_no")],
        row_count=metrics.rows,
    )
    cumulative = with_running_total(
        ranked, "position", F.col("events"), "so_far"
    ).filter("load_no IS NOT NULL")
    cutoff_totals = materialize(
        cumulative.selectExpr(JOB_ID, "position AS place", "so_far")
    )
    intervals = number_rows(
        cutoff_totals, [], ["place"], carry="so_far", row_count=metrics.cutoffs
    )

    count_columns = ["rows_purged", "events_logged", "events_expired"]
    load_stats, totals = materialize_with_metrics(
        loads.join(
            snapshots.groupBy(JOB_ID).agg(F.count("*").alias("rows_purged")),
            JOB_ID,
            "left",
        )
        .join(
            new_events.groupBy(JOB_ID).agg(F.count("*").alias("events_logged")),
            JOB_ID,
            "left",
        )
        .join(
            intervals.selectExpr(
                JOB_ID, "so_far - coalesce(previous, 0) AS events_expired"
            ),
            JOB_ID,
            "left",
        )
        .fillna(0, count_columns),
        logged=F.sum("events_logged"),
    )
    with_growth = with_running_total(
        load_stats, "load_no", F.expr("events_logged - events_expired"), "growth"
    )
    return with_growth.withColumn(
        "events_kept", F.col("growth") + (history.count() - totals.logged)
    ).drop("growth")


def state_as_of(state: DataFrame, history: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct every client's source fields at `as_of` by rolling back later events."""
    later = history.filter(
        F.col("changed_at") > timestamp_ntz_literal(as_of)
    ).withColumnRenamed("documento", CLIENT_ID)
    inserted_ids = (
        later.filter(F.col("change_type") == INSERT).select(CLIENT_ID).distinct()
    )
    updates = later.filter(
        (F.col("change_type") == UPDATE)
        & F.array_contains(column_names_array(SOURCE_FIELDS), F.col("field_name"))
    )
    # Only a field's first change after `as_of` matters, so a client's map has at most one entry per field.
    old_values = (
        first_per_key(updates, [CLIENT_ID, "field_name"], ["changed_at", "id"])
        .groupBy(CLIENT_ID)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("field_name", "old_value"))
            ).alias("old")
        )
    )
    restored = [
        f"IF(map_contains_key(old, '{name}'), old['{name}'], {name}) AS {name}"
        for name in SOURCE_FIELDS
    ]
    existing = state.join(inserted_ids, CLIENT_ID, "left_anti")
    return existing.join(old_values, CLIENT_ID, "left").selectExpr(CLIENT_ID, *restored)


def field_change_activity(history: DataFrame) -> DataFrame:
    """Count updates, affected clients and filled or cleared values per month and field, and rank fields per month."""
    old, new = F.col("old_value"), F.col("new_value")
    activity = (
        history.filter(F.col("change_type") == UPDATE)
        .groupBy(month_start(F.col("changed_at")).alias("month_start"), "field_name")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("documento").alias("clients"),
            F.count_if(old.isNull() & new.isNotNull()).alias("filled"),
            F.count_if(old.isNotNull() & new.isNull()).alias("cleared"),
        )
    )
    return activity.withColumn(
        "month_rank",
        F.rank().over(Window.partitionBy("month_start").orderBy(F.desc("events"))),
    )
