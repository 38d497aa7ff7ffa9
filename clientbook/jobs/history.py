"""Jobs that write and rebuild the stored change log."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientbook.jobs.snapshots import read_snapshots
from clientbook.jobs.tables import HISTORY, LAST_EVENT, RUNS, SNAPSHOTS
from clientbook.layout import JOB_ID, REPORT_FIELDS
from clientbook.operators.history import (
    MaterializedChanges,
    count_events,
    with_replay_order,
    assign_event_ids,
    replay_snapshots,
    materialize_changes,
)
from clientbook.operators.merge import replay_loads
from clientbook.operators.skew import first_per_key, number_rows
from clientbook.session import run_concurrently
from clientbook.sources.folders import materialize
from clientbook.sources.store import Batch, Store, Tables

_log = logging.getLogger(__name__)


class HistoryNotEmptyError(RuntimeError):
    """Raised when a rebuild would overwrite existing events and `replace` is not set."""


def last_event_id(tables: Tables) -> int:
    """Return the high-water mark of event ids, including those of expired events."""
    source_table = next(
        (table for table in (LAST_EVENT, HISTORY) if tables.folders(table)), None
    )
    return (
        max(tables.read(source_table).agg(F.max("id")).first()[0] or 0, 0)
        if source_table
        else 0
    )


def log_changes(
    batch: Batch, changes: MaterializedChanges, after_id: int, replace: bool = False
) -> DataFrame:
    """Write change events to the history with ids above `after_id` (from `last_event_id`), and return them."""
    events_df, last_id = assign_event_ids(changes, after_id)
    last_id_df = batch.spark.range(last_id, last_id + 1, numPartitions=1)
    write = batch.replace if replace else batch.append
    return run_concurrently(
        batch.spark,
        lambda: write(HISTORY, events_df),
        lambda: batch.replace(LAST_EVENT, last_id_df),
    )[0]


def get_merged_jobs(store: Store) -> DataFrame:
    """Return the store's merged loads that still have snapshots, numbered in the order they were first merged."""
    merged_df = first_per_key(store.read(RUNS).filter("passed"), ["id"], ["batch_no"])
    staged_ids_df = store.read(SNAPSHOTS).select(F.col(JOB_ID).alias("id")).distinct()
    numbered_df = number_rows(
        materialize(merged_df.join(staged_ids_df, "id", "left_semi")),
        [],
        ["batch_no", "load_no"],
    )
    return numbered_df.selectExpr(
        "id AS job_id", "position AS replay_no", "started_at AS sort_ts", "file_id"
    )


def _rebuild(
    store: Store,
    jobs_df: DataFrame,
    compute_changes: Callable[[], MaterializedChanges],
    replace: bool,
) -> DataFrame:
    if jobs_df.isEmpty():
        _log.warning("no job can be replayed, so the history stays as it is")
        return count_events(store.read_folders(HISTORY, []))
    with store.batch() as batch:
        if not replace and not batch.read(HISTORY).isEmpty():
            raise HistoryNotEmptyError(
                "the history already holds events; rebuild with `replace` to discard them"
            )
        return count_events(
            log_changes(batch, compute_changes(), last_event_id(batch), replace=True)
        )


def backfill_history(
    store: Store,
    snapshots_df: DataFrame,
    jobs_df: DataFrame,
    replace: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Backfill the change log for source fields by replaying external raw snapshots, and return event counts.

    `jobs_df` comes from `replayable_jobs`. A dry run only returns it. If it is empty, the history is unchanged.
    """
    return (
        jobs_df
        if dry_run
        else _rebuild(
            store,
            jobs_df,
            lambda: materialize_changes(replay_snapshots(snapshots_df, jobs_df)),
            replace,
        )
    )


def rebuild_history(
    store: Store, replace: bool = False, dry_run: bool = False
) -> DataFrame:
    """Like `backfill_history`, but replay the store's enriched snapshots, which include the derived fields."""
    jobs_df = get_merged_jobs(store)

    def compute_changes() -> MaterializedChanges:
        snapshots_df = with_replay_order(read_snapshots(store), jobs_df)
        return materialize_changes(
            replay_loads(snapshots_df, jobs_df.count(), fields=REPORT_FIELDS),
            REPORT_FIELDS,
        )

    return jobs_df if dry_run else _rebuild(store, jobs_df, compute_changes, replace)
