"""Tests for the load job and related jobs: merge rules, reruns, failures, backfill and retention."""

from __future__ import annotations

import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clientbook.jobs import load as load_job
from clientbook.jobs import snapshots
from clientbook.jobs.history import HistoryNotEmptyError, rebuild_history
from clientbook.jobs.load import load_reports, reprocess_reports, resume_loads
from clientbook.jobs.merge import read_current_rows
from clientbook.jobs.retention import expire_history, list_unused_folders
from clientbook.jobs.state import initialize_state, upsert_clients
from clientbook.jobs.tables import (
    HISTORY,
    QUARANTINE,
    RUNS,
    SNAPSHOTS,
    SOURCE_STATE,
    STATE,
)
from clientbook.jobs.workbooks import reprocess_files
from clientbook.layout import CLIENT_ID, JOB_ID, REPORT_DATE
from clientbook.operators.merge import final_steps, merge_latest
from clientbook.operators.quality import (
    find_bad_rows,
    flag_blank_rows,
    quality_gate,
    row_validation_rules,
)
from clientbook.plans.consolidation import ordered_change_log
from clientbook.plans.consolidation_sql import NUMBERED_CHANGES
from clientbook.sources.store import Store
from tests.builders import at, client, create_input_df, load, collect_sorted_rows
from tests.comparison import assert_matches_sql

# Six loads for one client: an insert, two late arrivals, a correction, a date-only change and an update to null.
SIX_LOADS = [
    row
    for load_no, (day, uf) in enumerate(
        [(10, "a"), (1, "b"), (5, "c"), (10, "d"), (20, "d"), (21, None)], start=1
    )
    for row in load(f"job-{load_no}", load_no, client("1", f"{day}/02/2026", uf=uf))
]
EXPECTED_EVENTS = [
    ("job-1", "INSERT", None, None),
    ("job-4", "UPDATE", "a", "d"),
    ("job-6", "UPDATE", "d", None),
]


def read_history_events(store: Store) -> list[tuple]:
    return collect_sorted_rows(
        store.read(HISTORY), JOB_ID, "change_type", "old_value", "new_value"
    )


def count_versions(store: Store) -> int:
    return len(list(Path(store.root, "versions").glob("*.json")))


@pytest.fixture(scope="module")
def loaded_once(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("loaded"))
    load_reports(Store(spark, root), create_input_df(spark, "report_rows", SIX_LOADS))
    return root


@pytest.fixture
def loaded(store, loaded_once) -> Store:
    shutil.copytree(loaded_once, store.root)
    return store


def test_late_rows_do_not_affect_state_or_history_old_values(loaded):
    assert read_history_events(loaded) == EXPECTED_EVENTS
    assert collect_sorted_rows(
        read_current_rows(loaded, STATE), REPORT_DATE, "uf", "status_maq"
    ) == [("2026-02-21 00:00:00", None, "NAO ELEGIVEL")]
    merge_counts = [
        row[1:]
        for row in collect_sorted_rows(
            loaded.read(RUNS), "load_no", "inserted", "replaced", "late"
        )
    ]
    assert merge_counts == [
        (1, 0, 0),
        (0, 0, 1),
        (0, 0, 1),
        (0, 1, 0),
        (0, 1, 0),
        (0, 1, 0),
    ]
    assert (
        snapshots.read_snapshots(loaded).filter(F.col("status_maq").isNotNull()).count()
        == 6
    )


def test_overlapping_batches_apply_each_load_once(spark, store):
    load_reports(store, create_input_df(spark, "report_rows", SIX_LOADS[:2]))
    second_result = load_reports(
        store, create_input_df(spark, "report_rows", SIX_LOADS)
    )
    assert second_result.runs.count() == 4
    assert read_history_events(store) == EXPECTED_EVENTS


def test_small_load_into_large_state_updates_only_incoming_clients(spark, store):
    initial_state = {f"{n:02d}": "old" for n in range(40)}
    initialize_state(
        store,
        create_input_df(
            spark,
            "client_state",
            [client(key, uf=uf) for key, uf in initial_state.items()],
        ),
    )
    rows = load(
        "job",
        1,
        client("01", uf="new"),
        client("02", "2020-01-01"),
        client("99", uf="new"),
        client(None),
    )
    result = load_reports(store, create_input_df(spark, "report_rows", rows))
    assert collect_sorted_rows(result.runs, "inserted", "replaced", "late") == [
        (1, 1, 1)
    ]
    assert read_history_events(store) == [
        ("job", "INSERT", None, None),
        ("job", "UPDATE", "old", "new"),
    ]
    assert collect_sorted_rows(
        read_current_rows(store, STATE), CLIENT_ID, "uf"
    ) == list((initial_state | {"01": "new", "99": "new"}).items())
    assert [store.read(table).count() for table in (STATE.settled, STATE.recent)] == [
        40,
        2,
    ]


def test_rerun_writes_nothing(spark, loaded):
    assert load_reports(
        loaded, create_input_df(spark, "report_rows", SIX_LOADS)
    ).runs.isEmpty()
    assert count_versions(loaded) == 1


@pytest.mark.parametrize(
    "changes",
    [
        [{"row_no": 1}],
        [{"row_no": -1}, {}],
        [{"uf": "other"}],
        [{"uf": None, "cidade": "a"}],
    ],
)
def test_reusing_applied_job_id_with_different_rows_raises(spark, loaded, changes):
    with pytest.raises(Exception, match="job-1 was recorded with other rows"):
        load_reports(
            loaded,
            create_input_df(
                spark, "report_rows", [SIX_LOADS[0] | change for change in changes]
            ),
        )


def test_rejected_load_is_applied_after_correction(spark, store):
    rejected_df = create_input_df(
        spark, "report_rows", [*load("job", 1, client("1"), {}), *load("other", 2, {})]
    )
    load_reports(store, rejected_df)
    assert load_reports(store, rejected_df).runs.isEmpty()
    retry_result = load_reports(
        store,
        create_input_df(spark, "report_rows", load("job", 1, client("1"), client("2"))),
    )
    assert collect_sorted_rows(
        retry_result.runs, "status", "retry_count", "inserted"
    ) == [("DONE", 1, 2)]
    assert collect_sorted_rows(store.read(QUARANTINE), JOB_ID) == [("other",)]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_change_ids_order_existing_history_then_loads_then_reprocessing(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    change_log_df = ordered_change_log(spark, data_dir)
    assert_matches_sql(change_log_df.drop("id"), NUMBERED_CHANGES, data_dir)
    assert change_log_df.select(F.count_distinct("id") == F.count("*")).first()[0]


def test_rejects_reports_with_missing_columns(spark, store):
    with pytest.raises(ValueError, match="tpv_m0"):
        load_reports(
            store, create_input_df(spark, "report_rows", SIX_LOADS).drop("tpv_m0")
        )


def test_reprocessing_preserves_latest_state_and_replaces_snapshots(spark, loaded):
    state_before = collect_sorted_rows(read_current_rows(loaded, STATE))
    result = reprocess_reports(
        loaded, create_input_df(spark, "report_rows", SIX_LOADS), at(9)
    )
    assert collect_sorted_rows(
        result.runs.agg(F.sum("inserted"), F.sum("replaced"), F.sum("late"))
    ) == [(0, 1, 5)]
    assert (
        collect_sorted_rows(read_current_rows(loaded, STATE)),
        read_history_events(loaded),
    ) == (state_before, EXPECTED_EVENTS)
    assert snapshots.read_snapshots(loaded).count() == 6


def test_failed_load_commits_nothing_and_can_be_retried(spark, loaded, monkeypatch):
    new_reports_df = create_input_df(
        spark, "report_rows", load("job-7", 7, client("1", "2026-03-01", uf="e"))
    )

    def fail_final_steps(*args):
        return final_steps(*args).withColumn(
            REPORT_DATE, F.raise_error("disk full").cast("string")
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(load_job, "final_steps", fail_final_steps)
        load_reports(loaded, new_reports_df)
    assert (
        read_history_events(loaded),
        collect_sorted_rows(read_current_rows(loaded, STATE), "uf"),
    ) == (EXPECTED_EVENTS, [(None,)])
    assert len(list_unused_folders(loaded, HISTORY)) == 1

    load_reports(loaded, new_reports_df)
    assert read_history_events(loaded) == [
        *EXPECTED_EVENTS,
        ("job-7", "UPDATE", None, "e"),
    ]
    assert snapshots.read_snapshots(loaded).count() == 7


def test_quality_gate_allows_at_most_five_percent_blank_rows(spark, store):
    rows = [
        *load("six", 1, *[client("6")] * 94, *[{"uf": " nan "}] * 6),
        *load("five", 2, *[client("5")] * 94, client(None), *[{CLIENT_ID: "***"}] * 5),
    ]
    reports_df = create_input_df(spark, "report_rows", rows)
    assert collect_sorted_rows(
        quality_gate(flag_blank_rows(reports_df)), JOB_ID, "bad_pct", "passed"
    ) == [("five", 5, True), ("six", 6, False)]
    assert collect_sorted_rows(
        load_reports(store, reports_df).runs, "id", "status", "clients"
    ) == [("five", "DONE", 1), ("six", "DEAD", 0)]
    assert collect_sorted_rows(read_current_rows(store, STATE), CLIENT_ID) == [("5",)]
    assert collect_sorted_rows(
        snapshots.read_snapshots(store).groupBy(JOB_ID).count()
    ) == [("five", 95)]
    assert collect_sorted_rows(store.read(QUARANTINE)) == collect_sorted_rows(
        find_bad_rows(reports_df, row_validation_rules()).filter(
            "reason = 'all_null_row'"
        )
    )


def test_resume_processes_only_interrupted_loads_and_is_idempotent(spark, store):
    runs = [
        {"id": f"job-{load_no}", "file_id": "file", "status": status}
        for load_no, status in [(1, "DEAD"), (4, "RETRYING")]
    ]
    steps = [
        {"job_id": "job-4", "step_name": name, "status": "DONE"}
        for name in ("extract", "extract", "enrich")
    ]
    inputs = (
        create_input_df(spark, "report_rows", SIX_LOADS),
        create_input_df(spark, "load_runs", runs),
        create_input_df(spark, "load_steps", steps),
    )
    assert collect_sorted_rows(
        resume_loads(store, *inputs), "id", "resume_step", "status"
    ) == [("job-4", "clean", "DONE")]
    assert resume_loads(store, *inputs).isEmpty()
    assert collect_sorted_rows(store.read(HISTORY), JOB_ID, "file_id") == [
        ("job-4", "file")
    ]


def test_backfill_reproduces_history_and_requires_replace_to_overwrite(loaded):
    jobs_df = rebuild_history(loaded, dry_run=True)
    assert collect_sorted_rows(jobs_df, "replay_no", "job_id") == [
        (n, f"job-{n}") for n in range(1, 7)
    ]
    with pytest.raises(HistoryNotEmptyError):
        rebuild_history(loaded)
    assert count_versions(loaded) == 1
    assert collect_sorted_rows(rebuild_history(loaded, replace=True)) == [(1, 2)]
    assert read_history_events(loaded) == EXPECTED_EVENTS


def test_backfill_without_jobs_is_noop(spark, store):
    store.initialize(HISTORY, create_input_df(spark, "change_history", [{"id": 7}]))
    assert collect_sorted_rows(rebuild_history(store, replace=True)) == [(0, 0)]
    assert (collect_sorted_rows(store.read(HISTORY), "id"), count_versions(store)) == (
        [(7,)],
        1,
    )


def test_retention_keeps_rows_at_cutoff_and_rewrites_only_cutoff_partition(
    spark, store
):
    timestamps = [at(-40), at(5) - timedelta(microseconds=1), at(5), at(40), None]
    store.initialize(
        HISTORY,
        create_input_df(
            spark, "change_history", [{"changed_at": ts} for ts in timestamps]
        ),
    )
    folders_before = set(store.folders(HISTORY))
    for _ in range(2):
        assert collect_sorted_rows(expire_history(store, at(185)), "changed_at") == [
            (None,),
            (at(5),),
            (at(40),),
        ]
    assert count_versions(store) == 2
    assert {
        Path(name).name for name in folders_before & set(store.folders(HISTORY))
    } == {"month=0", "month=202603"}
    assert [Path(path).name for path in list_unused_folders(store, HISTORY)] == [
        "month=202512",
        "month=202602",
    ]


def test_purge_removes_rows_without_rewriting_data_files(spark, store):
    job_ids = ["kept", "KEPT", "", "a/b=c kept", "007", "purged", "Also: purged"]
    reports_df = create_input_df(
        spark,
        "report_rows",
        [row for job_id in job_ids for row in load(job_id, 1, client("1"))],
    )
    snapshots.stage_reports(store, reports_df)
    files_before = set(Path(store.root, "snapshots").rglob("*.parquet"))

    snapshots.purge_jobs(store, reports_df.filter(F.col(JOB_ID).endswith("purged")))
    expected_jobs = [(job_id,) for job_id in sorted(job_ids[:5])]
    assert collect_sorted_rows(store.read(SNAPSHOTS), JOB_ID) == expected_jobs
    assert set(Path(store.root, "snapshots").rglob("*.parquet")) == files_before

    unused_folders = list_unused_folders(store, SNAPSHOTS)
    vacuumed_store = Store(spark, f"{store.root}-without")
    shutil.copytree(
        store.root,
        vacuumed_store.root,
        ignore=lambda path, names: [
            n for n in names if f"{path}/{n}" in unused_folders
        ],
    )
    assert (
        len(unused_folders) == 2
        and collect_sorted_rows(vacuumed_store.read(SNAPSHOTS), JOB_ID) == expected_jobs
    )


def test_restaging_job_replaces_only_its_rows(spark, store):
    initial_rows = [
        *load("a", 1, client("1", uf="old"), client("2", uf="old")),
        *load("b", 1, client("1", uf="old")),
    ]
    snapshots.stage_reports(store, create_input_df(spark, "report_rows", initial_rows))
    snapshots.stage_reports(
        store,
        create_input_df(spark, "report_rows", load("a", 2, client("1", uf="new"))),
    )
    assert collect_sorted_rows(store.read(SNAPSHOTS), JOB_ID, "uf") == [
        ("a", "new"),
        ("b", "old"),
    ]


def test_merge_latest_supports_arbitrary_schemas(spark):
    state_df = spark.createDataFrame(
        [("equal", "2", "old"), ("late", "2", "old"), ("unversioned", None, "old")],
        "k string, v string, x string",
    )
    batch_df = spark.createDataFrame(
        [
            ("equal", "2", None),
            ("late", "1", "new"),
            ("unversioned", None, "new"),
            (None, "9", "new"),
        ],
        state_df.schema,
    )
    assert collect_sorted_rows(
        merge_latest(batch_df, state_df, "k", "v"), "k", "x"
    ) == [("equal", None), ("late", "old"), ("unversioned", "new")]
    assert collect_sorted_rows(merge_latest(batch_df, state_df, "k", None), "k", "x")[
        1
    ] == ("late", "new")
    assert (
        merge_latest(batch_df.select("k"), state_df.select("k"), "k", None).count() == 3
    )


def test_failed_upsert_leaves_previous_state_readable(spark, store):
    upsert_clients(
        store, create_input_df(spark, "client_state", [client("1", uf="SP")])
    )
    with pytest.raises(Exception, match="disk full"):
        upsert_clients(
            store,
            create_input_df(spark, "client_state", [client("1")]).withColumn(
                "uf", F.raise_error("disk full")
            ),
        )
    assert collect_sorted_rows(read_current_rows(store, SOURCE_STATE), "uf") == [
        ("SP",)
    ]
