"""Tests for the load job's run tracking, retention reporting and lookups served from its store."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import groupby

from clientbook.jobs.ledger import describe_file, describe_run
from clientbook.jobs.load import load_reports
from clientbook.jobs.merge import initialize_table, read_current_rows
from clientbook.jobs.retention import retention_report
from clientbook.jobs.serving import serve_clients
from clientbook.jobs.state import initialize_state
from clientbook.jobs.steps import utc_now
from clientbook.jobs.tables import (
    HISTORY,
    QUARANTINE,
    REGISTRY_CACHE,
    RUNS,
    SNAPSHOTS,
    STATE,
)
from clientbook.jobs.workbooks import load_workbooks, reprocess_files
from clientbook.layout import CLIENT_ID, SOURCE_COLUMNS
from clientbook.operators.runs import STEPS
from clientbook.plans.workbooks import trace_load_steps
from tests.builders import (
    at,
    client,
    client_sheet,
    create_input_df,
    load,
    collect_sorted_rows,
    upload,
    workbook,
    write_tables,
)


def test_each_run_records_steps_with_wall_clock_timestamps(spark, store, tmp_path):
    # (file content, last step reached, expected row count)
    files = [
        (workbook({"Dados": client_sheet(client("1"))}), "upsert", 1),
        (b"junk", "extract", None),
        (workbook({"Outra": []}), "extract", None),
        (
            workbook({"Dados": client_sheet(columns=(*SOURCE_COLUMNS, "uf"))}),
            "clean",
            None,
        ),
        (
            workbook({"Dados": client_sheet(columns=SOURCE_COLUMNS[1:])}),
            "validate",
            None,
        ),
        (workbook({"Dados": client_sheet({}, client("2"))}), "validate", 2),
    ]
    uploads = [
        upload(upload_id, content)
        for upload_id, (content, *_) in enumerate(files, start=1)
    ]
    data_dir = write_tables(
        tmp_path, report_uploads=[*uploads, uploads[0] | {"upload_id": 9}]
    )
    start_time = utc_now()
    trace = (
        trace_load_steps(spark, data_dir, store)
        .orderBy("upload_id", "pass_no", "step_no")
        .collect()
    )
    runs = {
        key: list(steps)
        for key, steps in groupby(trace, lambda row: (row.upload_id, row.pass_no))
    }

    assert list(runs) == [
        (upload_id, pass_no) for upload_id in range(1, 7) for pass_no in (1, 2)
    ]
    assert (
        len({row.job_id for row in trace}) == 12
        and len({row.file_id for row in trace}) == 6
    )
    for (upload_id, pass_no), steps in runs.items():
        (_, last_step, row_count), failed = files[upload_id - 1], upload_id > 1
        assert [step.step_name for step in steps] == list(
            STEPS[: STEPS.index(last_step) + 1]
        )
        step_outcomes = [(step.step_status, bool(step.step_error)) for step in steps]
        assert (
            step_outcomes
            == [("DONE", False)] * (len(steps) - failed) + [("FAILED", True)] * failed
        )
        for step in steps:
            assert (step.status, step.rows_total) == (
                "DEAD" if failed else "DONE",
                row_count,
            )
            assert (
                start_time
                < step.started_at
                <= step.step_started_at
                < step.step_finished_at
                <= step.finished_at
            )
        assert (
            runs[upload_id, 1][0].finished_at
            < runs[upload_id, 2][0].started_at
            < utc_now()
        )

    first_step = runs[4, 1][0]
    assert [
        step.step_name for step in describe_run(store, first_step.job_id).first().steps
    ] == ["extract", "clean"]
    assert collect_sorted_rows(
        describe_file(store, first_step.file_id), "validation_error"
    ) == [("HEADER_CLASH",)]


def test_mixed_source_reprocess_uses_one_batch_in_arrival_order_and_preserves_counts(
    spark, store
):
    content = workbook({"Dados": client_sheet(client("1", uf="from bytes"))})
    (workbook_run,) = load_workbooks(
        store, create_input_df(spark, "report_uploads", [upload(1, content)])
    ).runs.collect()
    rows = load("later", 2, *[client("1", uf="from rows")] * 31, {})
    load_reports(
        store,
        create_input_df(spark, "report_rows", rows),
        create_input_df(spark, "load_runs", [{"id": "later", "file_id": "f"}]),
    )

    reruns_df = reprocess_files(store, ["f", workbook_run.file_id], at(9)).runs
    assert collect_sorted_rows(
        reruns_df, "batch_no", "load_no", "file_id", "rows_total", "rows_bad"
    ) == [
        (4, 1, workbook_run.file_id, 1, 0),
        (4, 2, "f", 32, 1),
    ]
    assert collect_sorted_rows(read_current_rows(store, STATE), "uf") == [
        ("from rows",)
    ]
    assert [store.read(table).count() for table in (RUNS, QUARANTINE, SNAPSHOTS)] == [
        4,
        1,
        32,
    ]


def test_rows_are_expired_by_first_load_with_later_retention_cutoff(spark, store):
    timestamps = [at(-30), at(-9) - timedelta(microseconds=1), at(-9), at(3), None]
    existing_history = [
        {"id": i, "changed_at": timestamp} for i, timestamp in enumerate(timestamps)
    ]
    store.initialize(
        HISTORY, create_input_df(spark, "change_history", existing_history)
    )
    load_reports(
        store,
        create_input_df(spark, "report_rows", load("before", 0, client(None, uf="SP"))),
    )
    rows = [
        *load("a", 1, client("1"), client("2"), client("2")),
        *load("same time", 1, client("3")),
        *load("failed", 14, {}),
        *load("b", 12, client("1", uf="SP")),
    ]
    load_reports(store, create_input_df(spark, "report_rows", rows), retention_days=10)

    assert sorted(
        collect_sorted_rows(retention_report(store)), key=lambda row: row[1]
    ) == [
        ("a", 1, True, at(-9), 3, 2, 2, 5),
        ("same time", 2, True, at(-9), 1, 1, 0, 6),
        ("b", 3, True, at(2), 1, 1, 4, 3),
        ("failed", 4, False, None, 0, 0, 0, 3),
    ]
    assert collect_sorted_rows(store.read(HISTORY), "changed_at") == [
        (None,),
        (at(3),),
        (at(12),),
    ]
    assert [store.read(table).count() for table in (SNAPSHOTS, RUNS, QUARANTINE)] == [
        0,
        5,
        1,
    ]
    assert read_current_rows(store, STATE).count() == 3


def test_lookups_fall_back_to_fresh_registry_data_unless_disabled(spark, store):
    # Synthetic CNPJs: a client, then companies that are fresh, just past the cache TTL, not found and never checked.
    client_cnpj, fresh_cnpj, stale_cnpj, not_found_cnpj, unchecked_cnpj = (
        str(digit) * 14 for digit in range(1, 6)
    )
    requested_ids = [
        client_cnpj,
        fresh_cnpj,
        stale_cnpj,
        not_found_cnpj,
        unchecked_cnpj,
        "123",
        "x",
    ]
    requests_df = create_input_df(
        spark,
        "lookup_requests",
        [
            {"request_id": i, "documento": tax_id}
            for i, tax_id in enumerate(requested_ids)
        ],
    )
    now = datetime(2026, 4, 1)
    cutoff = datetime(2026, 3, 2)

    def run_lookups(**options) -> list[tuple]:
        result_df = serve_clients(store, requests_df, now, **options)
        return [
            row[1:]
            for row in collect_sorted_rows(
                result_df, "request_id", "outcome", "nome_cliente", "rf_uf"
            )
        ]

    initialize_state(
        store,
        create_input_df(
            spark, "client_state", [{CLIENT_ID: client_cnpj, "nome_cliente": "LOJA"}]
        ),
    )
    check_due, not_found, invalid = (
        (outcome, None, None) for outcome in ("CHECK_DUE", "NOT_FOUND", "INVALID")
    )
    assert run_lookups() == [
        ("CLIENT", "LOJA", None),
        *[check_due] * 4,
        not_found,
        invalid,
    ]

    last_checked = {
        client_cnpj: None,
        fresh_cnpj: cutoff,
        stale_cnpj: cutoff - timedelta(microseconds=1),
        not_found_cnpj: now,
        "123": now,
    }
    cache = [
        {"cnpj": cnpj, "razao_social": "LTDA", "uf": "BA", "last_checked_at": timestamp}
        for cnpj, timestamp in last_checked.items()
    ]
    cache[3]["situacao_cadastral"] = "NAO_ENCONTRADO"
    initialize_table(
        store, REGISTRY_CACHE, create_input_df(spark, "registry_cache", cache)
    )
    listing_before = store.listing()
    assert run_lookups() == [
        ("CLIENT", "LOJA", "BA"),
        ("REGISTRY", "LTDA", "BA"),
        check_due,
        not_found,
        check_due,
        not_found,
        invalid,
    ]
    assert run_lookups(registry_fallback=False) == [
        ("CLIENT", "LOJA", "BA"),
        *[not_found] * 5,
        invalid,
    ]
    assert store.listing() == listing_before
