"""Tests for decoding, validating, loading and processing workbooks."""

from __future__ import annotations

import csv
import re
from collections import Counter
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clientbook.functions.display import display_header
from clientbook.jobs import workbooks as jobs
from clientbook.jobs.indicators import update_indicators_from_files
from clientbook.jobs.merge import read_current_rows
from clientbook.jobs.tables import (
    CATALOG,
    HISTORY,
    QUARANTINE,
    RAW_FILES,
    RUNS,
    STATE,
    UNREADABLE_FILES,
)
from clientbook.layout import (
    CLIENT_ID,
    DERIVED_COLUMNS,
    REQUIRED_COLUMNS,
    REPORT_COLUMNS,
    REPORT_DATE,
    SOURCE_COLUMNS,
)
from clientbook.operators.enrichment import enrich
from clientbook.operators.workbooks import (
    check_headers,
    extract_rows,
    find_client_sheet,
    list_sheets,
    sheet_cells,
)
from clientbook.plans import workbooks as plans
from clientbook.plans.workbooks_sql import REGISTER_UPLOADS
from clientbook.sources import xlsx
from clientbook.sources.folders import materialize
from clientbook.sources.tables import read_table, table_path
from clientbook.sources.xlsx import read_outlines
from tests import brute_force
from tests.builders import (
    RawCell,
    client,
    client_sheet,
    create_input_df,
    collect_sorted_rows,
    sheet_xml,
    upload,
    workbook,
)
from tests.comparison import assert_same_rows, run_sql


class ExpectedUpload(NamedTuple):
    """Expected results for one upload, computed by the pure-Python reference implementation."""

    upload: dict
    sheets: list | None
    index: int | None

    @property
    def id(self) -> int:
        return self.upload["upload_id"]

    @property
    def sheet(self) -> dict:
        return {} if self.index is None else self.sheets[self.index][1]

    @property
    def names(self) -> Counter:
        return Counter(
            map(brute_force.column_name, brute_force.headers(self.sheet).values())
        )

    @property
    def rows(self) -> list[dict]:
        return brute_force.data_rows(self.sheet)

    @property
    def judgement(self) -> tuple:
        errors = {
            "UNREADABLE": self.sheets is None,
            "NO_SHEET": self.index is None,
            "HEADER_CLASH": self.names.total() > len(self.names),
            "MISSING_COLUMNS": set(SOURCE_COLUMNS) - set(self.names),
        }
        if error_code := next(filter(errors.get, errors), None):
            return error_code, None, None, None
        total = len(self.rows)
        invalid = sum(not any(brute_force.clean_row(row).values()) for row in self.rows)
        return (
            "TOO_MANY_BAD_ROWS" if invalid * 20 > total else "OK",
            total,
            invalid,
            total - invalid,
        )


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def files(data_dir) -> list[ExpectedUpload]:
    uploads = pq.read_table(table_path(data_dir, "report_uploads")).to_pylist()
    workbooks = [brute_force.read_workbook(row["content"]) for row in uploads]
    return [
        ExpectedUpload(row, book, book and brute_force.client_sheet_index(book))
        for row, book in zip(uploads, workbooks)
    ]


def test_decoded_cells_match_reference(spark, store, data_dir, files):
    expected = [
        (file.id, index, row_no, col_no, name, text)
        for file in files
        for index, (name, cells) in enumerate(file.sheets or [])
        for (row_no, col_no), text in cells.items()
    ]
    assert_same_rows(
        collect_sorted_rows(plans.workbook_cells(spark, data_dir, store)), expected
    )
    assert collect_sorted_rows(store.read(UNREADABLE_FILES), "upload_id") == sorted(
        (file.id,) for file in files if not file.sheets
    )


def test_sheet_selection_matches_reference(spark, data_dir, files):
    def get_expected_selection(file: ExpectedUpload) -> tuple:
        if file.index is None:
            return (
                file.id,
                file.judgement[0],
                None,
                None,
                file.sheets and len(file.sheets),
            )
        return file.id, "OK", file.index, file.sheets[file.index][0], len(file.sheets)

    assert_same_rows(
        collect_sorted_rows(plans.select_sheet(spark, data_dir)),
        list(map(get_expected_selection, files)),
    )


def test_normalized_headers_match_reference(spark, data_dir, files):
    expected = [
        (file.id, col_no, header, name, file.names[name] > 1)
        for file in files
        for col_no, header in brute_force.headers(file.sheet).items()
        for name in [brute_force.column_name(header)]
    ]
    assert_same_rows(
        collect_sorted_rows(plans.normalize_headers(spark, data_dir)), expected
    )


def test_missing_columns_match_reference(spark, data_dir, files):
    files_with_sheet = [file for file in files if file.index is not None]
    expected = [
        (file.id, name, name in REQUIRED_COLUMNS)
        for file in files_with_sheet
        for name in set(SOURCE_COLUMNS) - set(file.names)
    ]
    assert_same_rows(
        collect_sorted_rows(plans.missing_columns(spark, data_dir)), expected
    )


def test_extracted_rows_match_reference(spark, data_dir, files):
    expected = [
        (
            file.id,
            row_no,
            row[REPORT_DATE],
            row[CLIENT_ID],
            brute_force.pack(row.values()),
        )
        for file in files
        if file.judgement[0] != "HEADER_CLASH"
        for row_no, row in enumerate(file.rows)
    ]
    assert_same_rows(
        collect_sorted_rows(plans.extract_client_rows(spark, data_dir)), expected
    )


def test_validation_results_match_reference(spark, data_dir, files):
    assert_same_rows(
        collect_sorted_rows(plans.validate_workbooks(spark, data_dir)),
        [(file.id, *file.judgement) for file in files],
    )


def test_load_matches_sequential_merge_of_valid_new_files(
    spark, store, data_dir, files
):
    columns, registered = run_sql(REGISTER_UPLOADS, data_dir)
    registrations = {row[0]: dict(zip(columns, row)) for row in registered}
    new_ids = {
        upload_id for upload_id, row in registrations.items() if row["outcome"] == "NEW"
    }
    new_files = sorted(
        (file for file in files if file.id in new_ids),
        key=lambda file: (file.upload["uploaded_at"], file.id),
    )
    initial_rows = pq.read_table(table_path(data_dir, "client_state")).to_pylist()
    state = {row[CLIENT_ID]: row for row in initial_rows if row[CLIENT_ID] is not None}
    events_by_file = {
        file.id: list(brute_force.merge_load(state, file.rows))
        for file in new_files
        if file.judgement[0] == "OK"
    }
    expected_events = [
        event for file_events in events_by_file.values() for event in file_events
    ]

    result_df = plans.load_workbooks(spark, data_dir, store, packed=False)

    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        enrich(create_input_df(spark, "client_state", state.values()))
    )
    history_rows = collect_sorted_rows(
        store.read(HISTORY), "documento", "field_name", "old_value", "new_value"
    )
    assert_same_rows(
        [event for event in history_rows if event[1] not in DERIVED_COLUMNS],
        expected_events,
    )
    verdict = F.coalesce(F.substring_index("error_message", ":", 1), F.lit("OK"))
    run_rows = collect_sorted_rows(
        store.read(RUNS), verdict, "rows_total", "rows_bad", "rows_ok"
    )
    assert_same_rows(run_rows, [file.judgement for file in new_files])
    assert store.read(QUARANTINE).count() == sum(
        file.judgement[2] or 0 for file in new_files
    )

    def get_expected_ledger_fields(file: ExpectedUpload) -> tuple:
        if file.id not in new_ids:
            return (
                *[None] * 7,
                f"file_date:{registrations[file.id]['file_date']}:HASH_REPEAT",
            )
        is_processed = file.id in events_by_file
        insert_count = sum(
            event[1] is None for event in events_by_file.get(file.id, [])
        )
        return (
            *file.judgement,
            "DONE" if is_processed else "DEAD",
            is_processed,
            insert_count,
            None,
        )

    ledger_df = materialize(plans.upload_ledger(spark, data_dir, store))
    newest_first = sorted(
        files, key=lambda file: (file.upload["uploaded_at"], -file.id), reverse=True
    )
    ledger_columns = "verdict rows_total rows_bad rows_ok status is_processed insert_events alert_key".split()
    assert collect_sorted_rows(
        ledger_df, "position", "upload_id", "outcome", *ledger_columns
    ) == [
        (
            position,
            file.id,
            registrations[file.id]["outcome"],
            *get_expected_ledger_fields(file),
        )
        for position, file in enumerate(newest_first, start=1)
    ]
    assert ledger_df.selectExpr("sum(insert_events + update_events)").first()[0] == len(
        history_rows
    )


def test_processing_derives_columns_for_every_eligible_file(spark, data_dir, files):
    def select_sheet_by_exact_name(file: ExpectedUpload) -> ExpectedUpload:
        return file._replace(
            index={
                name: index for index, (name, _) in enumerate(file.sheets or [])
            }.get("Visão Cliente")
        )

    eligible_files = [
        file
        for file in map(select_sheet_by_exact_name, files)
        if set(REQUIRED_COLUMNS) <= set(file.names)
    ]
    rows = [
        row | {"etl_job_id": str(file.id), "row_no": row_no}
        for file in eligible_files
        if file.judgement[0] != "HEADER_CLASH"
        for row_no, row in enumerate(file.rows)
    ]
    expected_df = enrich(create_input_df(spark, "report_rows", rows)).withColumn(
        "upload_id", F.col("etl_job_id").cast("bigint")
    )
    result_df = plans.process_workbooks(spark, data_dir)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        expected_df, *result_df.columns
    )


def decode(spark, content: bytes) -> list[tuple]:
    uploads_df = create_input_df(spark, "report_uploads", [upload(1, content)])
    return collect_sorted_rows(
        sheet_cells(uploads_df, list_sheets(read_outlines(uploads_df))),
        "row_no",
        "col_no",
        "cell_text",
    )


def test_decodes_all_cell_types(spark):
    expected_by_cell = {
        " kept & <padded> ": " kept & <padded> ",
        RawCell("><v>1.5E-5</v>"): "0.000015",
        RawCell("><v>7.0</v>"): "7",
        RawCell("><v>1.2345678000190E13</v>"): "12345678000190",
        RawCell("><v>0.10000000000000001</v>"): "0.1",
        RawCell('s="1"><v>46074</v>'): "2026-02-21 00:00:00",
        RawCell('s="2"><v>46074.499999999</v>'): "2026-02-21 12:00:00",
        RawCell('s="3"><f>1+1</f><v>-2.50</v>'): "-2.5",
        RawCell('t="d"><v>2026-02-21T08:00:00</v>'): "2026-02-21 08:00:00",
        RawCell('t="b"><v>0</v>'): "False",
        RawCell('t="str"><f>A1</f><v>result</v>'): "result",
        RawCell(
            't="inlineStr"><is><r><t>two </t></r><r><t>runs</t></r><rPh><t>hint</t></rPh></is>'
        ): "two runs",
        RawCell('t="e"><v>#DIV/0!</v>'): None,
        RawCell('t="s"><v>99</v>'): None,
        RawCell('s="1">'): None,
        "N/A": None,
        "na": "na",
    }
    expected = [
        (0, col_no, text)
        for col_no, text in enumerate(expected_by_cell.values())
        if text
    ]
    assert decode(spark, workbook({"Dados": [[], list(expected_by_cell)]})) == expected


def test_decodes_cells_without_addresses_and_1904_date_system(spark):
    xml = sheet_xml([], {}).replace(
        "<sheetData>",
        '<sheetData><row><c/><c><v>5</v></c></row><row><c s="1"><v>1</v></c></row>',
    )
    content = workbook({"Dados": xml}, properties='<workbookPr date1904="1"/>')
    assert decode(spark, content) == [(-1, 1, "5"), (0, 0, "1904-01-02 00:00:00")]


def test_rejects_file_with_invalid_cell_address_without_failing_batch(spark):
    def build_workbook_with_cell(row: str, address: str) -> bytes:
        body = f'<row r="2"><c r="A2"><v>1</v></c></row><row r="{row}"><c s="0" r="{address}"><v>2</v></c></row>'
        return workbook(
            {"Dados": sheet_xml([], {}).replace("<sheetData>", f"<sheetData>{body}")}
        )

    # Five deliberately invalid addresses, then a valid one: the last worksheet column, with a duplicate row number.
    cells = [
        ("3", "XFE3"),
        ("3", "$B$3"),
        ("9" * 5000, "C1"),
        ("1048577", "A1"),
        ("0", "A0"),
        ("2", "XFD2"),
    ]
    uploads_df = create_input_df(
        spark,
        "report_uploads",
        [upload(i, build_workbook_with_cell(*cell)) for i, cell in enumerate(cells)],
    )
    outlines_df = read_outlines(uploads_df)
    rejected = [
        error and "lies outside any worksheet" in error
        for _, error in collect_sorted_rows(outlines_df, "upload_id", "error")
    ]
    assert rejected == [True] * 5 + [None]
    assert collect_sorted_rows(
        sheet_cells(uploads_df, list_sheets(outlines_df)), "row_no", "col_no"
    ) == [(0, 0), (1, 16383)]


def test_decodes_multiple_workbooks_without_shuffling_content(
    spark, medium_dir, capsys
):
    uploads_df = read_table(spark, medium_dir, "report_uploads")
    extract_rows(
        uploads_df,
        materialize(check_headers(find_client_sheet(read_outlines(uploads_df)))),
    ).explain("formatted")
    exchange_inputs = re.findall(r"Exchange\nInput.*", capsys.readouterr().out)
    assert exchange_inputs and "content" not in "".join(exchange_inputs)


@pytest.mark.parametrize("held_bytes", [0, 6_000])
def test_shared_strings_over_memory_limit_are_resolved_by_join(
    spark, data_dir, held_bytes
):
    uploads_df = read_table(spark, data_dir, "report_uploads")
    in_memory_df, joined_df = (
        materialize(read_outlines(uploads_df, held_string_bytes=limit))
        for limit in (10**9, held_bytes)
    )
    assert list_sheets(in_memory_df).filter("string_limit IS NOT NULL").isEmpty()
    assert (
        not list_sheets(joined_df).filter(F.col("string_limit") == held_bytes).isEmpty()
    )
    assert collect_sorted_rows(
        list_sheets(joined_df).drop("string_limit")
    ) == collect_sorted_rows(list_sheets(in_memory_df).drop("string_limit"))
    assert collect_sorted_rows(
        sheet_cells(uploads_df, list_sheets(joined_df))
    ) == collect_sorted_rows(sheet_cells(uploads_df, list_sheets(in_memory_df)))


def test_decodes_string_heavy_sheet_in_parts_with_bounded_string_memory(spark):
    rows = [[f"loja {n}", "SP" if n > 2000 else "N/A"] for n in range(5000)]
    content = workbook({"Dados": [["NOME_CLIENTE", "UF"], *rows, [], ["nan", "NULL"]]})
    assert len(xlsx._Workbook(content, string_limit=1_000).strings) < 25
    uploads_df = create_input_df(spark, "report_uploads", [upload(1, content)])
    sheet_df = check_headers(
        find_client_sheet(
            read_outlines(uploads_df, part_bytes=1, held_string_bytes=1_000)
        )
    )
    expected = [(n, f"loja {n}", "SP" if n > 2000 else None) for n in range(5000)]
    assert (
        collect_sorted_rows(
            extract_rows(uploads_df, materialize(sheet_df)),
            "row_no",
            "nome_cliente",
            "uf",
        )
        == expected
    )


def test_one_corrupt_sheet_makes_the_whole_file_unreadable(spark):
    # Deliberately truncate the sheet XML well after its first rows.
    truncated_xml = sheet_xml([[n] for n in range(5000)], {})[:-50]
    assert (
        decode(spark, workbook({"Dados": [["a"], ["b"]], "Resto": truncated_xml})) == []
    )


def test_decodes_large_sheet_in_parts_preserving_interior_blank_rows(spark):
    populated_indices = {*range(0, 900), *range(1500, 2400, 2), *range(6000, 6100)}
    rows = [
        (
            [n, f"loja {n}"]
            if n in populated_indices
            else [] if n < 3000 else [RawCell('s="1">')] * 9
        )
        for n in range(8000)
    ]
    uploads_df = create_input_df(
        spark,
        "report_uploads",
        [upload(1, workbook({"Dados": [["NUM_CONTA", "NOME_CLIENTE"], *rows]}))],
    )
    sheet_df = check_headers(find_client_sheet(read_outlines(uploads_df, part_bytes=1)))
    assert len(sheet_df.first().parts) > 10
    expected = [
        (n, str(n), f"loja {n}") if n in populated_indices else (n, None, None)
        for n in range(6100)
    ]
    assert (
        collect_sorted_rows(
            extract_rows(uploads_df, sheet_df), "row_no", "num_conta", "nome_cliente"
        )
        == expected
    )


def test_load_interrupted_after_registration_completes_exactly_once(spark, store):
    valid_content = workbook({"Visão Cliente": client_sheet(client("1", uf="SP"))})
    uploads_df = create_input_df(
        spark,
        "report_uploads",
        [upload(1, valid_content, "a 01.02.26.xlsx"), upload(2, b"junk")],
    )
    assert collect_sorted_rows(jobs.register_uploads(store, uploads_df), "outcome") == [
        ("NEW",),
        ("NEW",),
    ]
    assert (
        collect_sorted_rows(
            read_current_rows(store, CATALOG), "is_valid", "is_processed"
        )
        == [(True, False)] * 2
    )
    assert collect_sorted_rows(store.read(RAW_FILES), "minio_path", "content")[0] == (
        "2026/02/01/a 01.02.26.xlsx",
        valid_content,
    )

    assert collect_sorted_rows(
        jobs.load_workbooks(store, uploads_df).runs, "status", "inserted"
    ) == [("DEAD", 0), ("DONE", 1)]
    assert jobs.load_workbooks(store, uploads_df).runs.isEmpty()

    rejected_row, loaded_row = collect_sorted_rows(
        read_current_rows(store, CATALOG),
        "is_valid",
        "is_processed",
        "validation_error",
    )
    assert rejected_row[:2] == (False, False) and rejected_row[2].startswith(
        "UNREADABLE: "
    )
    assert loaded_row == (True, True, None)
    assert (
        store.read(RAW_FILES).count(),
        store.read(RUNS).count(),
        store.read(HISTORY).count(),
    ) == (2, 2, 1)
    assert collect_sorted_rows(read_current_rows(store, STATE), CLIENT_ID, "uf") == [
        ("1", "SP")
    ]


def test_reloaded_report_replaces_its_indicators(spark, store):
    def build_report_upload(upload_id: int, *opened_counts: object) -> dict:
        summary = [
            ["Consultor", "Total de Contas Abertas"],
            *(["x", count] for count in opened_counts),
        ]
        return upload(
            upload_id,
            workbook({"Dados": client_sheet(), "ABERTURA ": summary}),
            "r 21.02.26.xlsx",
        )

    jobs.load_workbooks(
        store,
        create_input_df(
            spark,
            "report_uploads",
            [
                build_report_upload(1, 100),
                build_report_upload(2, 12.9, "3 contas", "-"),
            ],
        ),
    )
    assert collect_sorted_rows(
        update_indicators_from_files(store), "indicator", "total"
    ) == [("contas-abertas", 15)]
    assert update_indicators_from_files(store).count() == 1


def test_processed_report_preserves_raw_cells_and_unknown_columns(spark, tmp_path):
    columns = ("Observação", *REQUIRED_COLUMNS, "total_tpv", "nome_cliente")
    rows = [
        {"tpv_m0": " 1.234,50", "total_tpv": "stale", "Observação": 'a "b",\nc'},
        {},
        {"nome_cliente": "LOJA"},
    ]
    uploads = [
        upload(1, workbook({"Visão Cliente": client_sheet(*rows, columns=columns)})),
        upload(2, workbook({"Dados": []})),
    ]

    result = jobs.process_workbooks(
        create_input_df(spark, "report_uploads", uploads), str(tmp_path)
    )

    assert collect_sorted_rows(result.refused, "upload_id", "reason") == [
        (2, "NO_SHEET")
    ]
    (path,) = Path(tmp_path, "reports").glob("upload_id=*/report.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        first, blank, last = output_rows = list(csv.DictReader(csv_file))
    assert list(first) == [*map(display_header, REPORT_COLUMNS), "OBSERVAÇÃO"]
    assert (first["TPV_M0"], first["OBSERVAÇÃO"], blank["OBSERVAÇÃO"]) == (
        " 1.234,50",
        'a "b",\nc',
        "",
    )
    assert [row["TOTAL_TPV"] for row in output_rows] == ["1234.50", "0.00", "0.00"]
    assert last["NOME_CLIENTE"] == "LOJA"


def test_parses_standard_cell_addresses_without_regex(monkeypatch):
    column_letters = ["A", "Z", "AA", "ZZ", "AAA", "XFD", "XFE", "", "a", "A1", "AAAA"]
    assert list(map(xlsx._parse_column_number, column_letters)) == [
        0,
        25,
        26,
        701,
        702,
        16383,
        *[None] * 5,
    ]
    cell_values = [f"text {number}" for number in range(702)]
    book = xlsx._Workbook(workbook({"sheet": [cell_values]}), None)
    ((_, path),) = book.sheets
    monkeypatch.setattr(xlsx, "re", None)
    monkeypatch.setattr(xlsx, "_UNUSUAL_ADDRESS", None)
    assert list(book.rows(path)) == [(xlsx.HEADER_ROW, dict(enumerate(cell_values)))]
    assert len(book.parts(path, xlsx.PART_BYTES)) == 1
