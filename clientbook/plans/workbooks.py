"""Queries on uploaded workbooks, from cell extraction to the end-to-end load."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientbook.jobs import ledger
from clientbook.jobs import workbooks as jobs
from clientbook.jobs.alerts import check_duplicate_uploads
from clientbook.jobs.merge import initialize_table, read_current_rows
from clientbook.jobs.state import initialize_state
from clientbook.jobs.tables import CATALOG, EXTRACTED_ROWS, STATE, UNREADABLE_FILES
from clientbook.layout import CLIENT_ID, DERIVED_COLUMNS, REPORT_DATE
from clientbook.operators.quality import flag_blank_rows
from clientbook.operators.workbooks import (
    OK,
    check_headers,
    extract_rows,
    find_client_sheet,
    judge_workbooks,
    list_headers,
    list_missing_columns,
    list_sheets,
    sheet_cells,
)
from clientbook.plans.shapes import (
    AS_OF,
    LEADING_COLUMNS,
    format_client_report,
    with_source_cells,
)
from clientbook.sources.folders import materialize, scratch_folder
from clientbook.sources.store import Store
from clientbook.sources.tables import read_clients, read_table, read_uploads
from clientbook.sources.xlsx import read_outlines

_log = logging.getLogger(__name__)


def workbook_cells(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Return the text of each upload's non-empty cells. Unreadable files are recorded in the store and skipped."""
    store = store or Store.scratch(spark)
    uploads = read_uploads(spark, data_dir)
    outlines = materialize(read_outlines(uploads))
    with store.batch() as batch:
        if unreadable := batch.replace(
            UNREADABLE_FILES, outlines.filter(F.col("error").isNotNull())
        ).count():
            _log.warning(
                "%d upload(s) are not workbooks; see %s in %s",
                unreadable,
                UNREADABLE_FILES.name,
                store.root,
            )
    return sheet_cells(uploads, list_sheets(outlines))


def select_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's client sheet, or the reason none was selected."""
    sheets = find_client_sheet(read_outlines(read_uploads(spark, data_dir)))
    return sheets.select(
        "upload_id", "outcome", "sheet_index", "sheet_name", "sheet_count"
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client sheet's headers with their normalized names, flagging collisions."""
    return list_headers(
        check_headers(find_client_sheet(read_outlines(read_uploads(spark, data_dir))))
    )


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source columns missing from each client sheet."""
    return list_missing_columns(
        check_headers(find_client_sheet(read_outlines(read_uploads(spark, data_dir))))
    )


def extract_client_rows(
    spark: SparkSession, data_dir: str, store: Store | None = None, packed: bool = True
) -> DataFrame:
    """Write the raw rows of every client sheet with unambiguous headers to one table, and return it."""
    uploads = read_uploads(spark, data_dir)
    checked_sheets = materialize(
        check_headers(find_client_sheet(read_outlines(uploads)))
    )
    usable_sheets = checked_sheets.filter(F.col("verdict").isin(OK, "MISSING_COLUMNS"))
    with (store or Store.scratch(spark)).batch() as batch:
        rows = batch.replace(EXTRACTED_ROWS, extract_rows(uploads, usable_sheets))
    return with_source_cells(
        rows, packed, before=("upload_id", "row_no", *LEADING_COLUMNS)
    )


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation result with its valid and invalid row counts."""
    uploads = read_uploads(spark, data_dir)
    checked_sheets = materialize(
        check_headers(find_client_sheet(read_outlines(uploads)))
    )
    rows = extract_rows(uploads, checked_sheets.filter(F.col("verdict") == OK))
    validation_results = judge_workbooks(checked_sheets, flag_blank_rows(rows))
    return validation_results.select(
        "upload_id", "verdict", "rows_total", "rows_bad", "rows_ok"
    )


def register_uploads(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Add the new uploads to the catalog, and return each upload's hash, date, path and outcome."""
    store = store or Store.scratch(spark)
    initialize_table(store, CATALOG, read_table(spark, data_dir, "file_catalog"))
    return jobs.register_uploads(store, read_uploads(spark, data_dir))


def load_workbooks(
    spark: SparkSession, data_dir: str, store: Store | None = None, packed: bool = True
) -> DataFrame:
    """Register, validate and merge all uploads into the stored clients, and return the client state."""
    store = store or Store.scratch(spark)
    initialize_table(store, CATALOG, read_table(spark, data_dir, "file_catalog"))
    initialize_state(store, read_clients(spark, data_dir))
    jobs.load_workbooks(store, read_uploads(spark, data_dir))
    return format_client_report(read_current_rows(store, STATE), packed)


def upload_ledger(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Load all uploads, and return the lineage of each: its file, run, events or duplicate alert."""
    store = store or Store.scratch(spark)
    load_workbooks(spark, data_dir, store)
    check_duplicate_uploads(store)
    return ledger.upload_ledger(store)


def trace_load_steps(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load and then reprocess all uploads, and return every step each run started, with wall-clock times."""
    store = store or Store.scratch(spark)
    load_workbooks(spark, data_dir, store)
    jobs.reprocess_catalogued(store, read_current_rows(store, CATALOG), as_of)
    return ledger.trace_uploads(store)


def archive_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive each upload as a separate file under its arrival date, and return the result of reading them back."""
    folder = output or f"{scratch_folder(spark, 'uploads')}/archive"
    return jobs.archive_uploads(read_table(spark, data_dir, "report_uploads"), folder)


def process_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a processed report per valid upload, and return the derived columns of all processed rows."""
    processed = jobs.process_workbooks(
        read_uploads(spark, data_dir), output or scratch_folder(spark, "processed")
    )
    return processed.rows.selectExpr(
        "upload_id", "row_no", CLIENT_ID, REPORT_DATE, *DERIVED_COLUMNS
    )
