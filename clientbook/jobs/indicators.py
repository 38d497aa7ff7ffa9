"""Jobs that maintain the sales indicator table."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientbook.functions.text import standard_name
from clientbook.jobs.merge import read_current_rows
from clientbook.jobs.tables import CATALOG, INDICATORS, RUNS
from clientbook.jobs.workbooks import read_stored_uploads
from clientbook.operators.indicators import (
    SUMMARY_SHEETS,
    indicator_snapshots,
    latest_snapshots,
)
from clientbook.operators.workbooks import sheet_cells_with_headers, list_sheets
from clientbook.sources.folders import materialize
from clientbook.sources.store import Store
from clientbook.sources.xlsx import read_outlines

_log = logging.getLogger(__name__)


def update_indicators(
    store: Store, cells_df: DataFrame, catalog_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Upsert indicators from summary cells, keyed by indicator and date, and return the full table."""
    with store.batch() as batch:
        candidates_df = batch.read(INDICATORS).unionByName(
            indicator_snapshots(cells_df, catalog_df, runs_df)
        )
        indicators_df = batch.replace(INDICATORS, latest_snapshots(candidates_df))
    if overflow_row := indicators_df.filter(F.col("total").isNull()).first():
        _log.warning(
            "totals too large to store are null, such as %s in file %s",
            overflow_row.indicator,
            overflow_row.file_id,
        )
    return indicators_df


def update_indicators_from_files(store: Store, since: date | None = None) -> DataFrame:
    """Run `update_indicators` on the store's loaded workbooks, optionally only those received on or after `since`."""
    files_df = read_current_rows(store, CATALOG).filter("is_processed")
    uploads_df = read_stored_uploads(
        store,
        files_df.filter(F.col("downloaded_at") >= F.lit(since)) if since else files_df,
    )
    uploads_df = uploads_df.selectExpr("file_id AS upload_id", "content")
    is_summary = standard_name(F.col("sheet_name")).isin(*SUMMARY_SHEETS)
    sheets_df = materialize(list_sheets(read_outlines(uploads_df)).filter(is_summary))
    cells_df = sheet_cells_with_headers(uploads_df, sheets_df).withColumnRenamed(
        "upload_id", "file_id"
    )
    # Files loaded in the same batch share a finish time, so use arrival time to determine the latest.
    return update_indicators(
        store,
        cells_df,
        files_df,
        store.read(RUNS).withColumn("finished_at", F.col("loaded_at")),
    )
