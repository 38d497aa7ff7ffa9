"""Jobs for uploaded workbooks: register them, load them into the state, or only add the derived columns.

`uploads` is any DataFrame with `upload_id`, `filename`, `uploaded_at` and `content` columns;
`clientbook.sources.landing.read_folder` builds one from a folder of files.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clientbook.jobs.load import (
    ValidatedLoads,
    LoadResult,
    StateCache,
    RunContext,
    apply_loads,
    validate_reports,
)
from clientbook.jobs.merge import read_current_rows, repartition_like_table, upsert_rows
from clientbook.jobs.tables import (
    CATALOG,
    QUARANTINE,
    RAW_FILES,
    RUNS,
    SNAPSHOTS,
    UPLOADS,
)
from clientbook.layout import REQUIRED_COLUMNS, JOB_ID, ROW_KEY
from clientbook.operators.catalog import (
    FILE_KEY,
    NEW,
    build_catalog_entries,
    classify_uploads,
    stable_id,
)
from clientbook.operators.enrichment import enrich
from clientbook.operators.quality import BLANK_ROW, MAX_BAD_PCT, flag_blank_rows
from clientbook.operators.skew import lookup_join, row_bytes
from clientbook.operators.workbooks import (
    OK,
    check_headers,
    extract_rows,
    find_client_sheet,
    find_sheet_named,
    judge_workbooks,
    rejection_reason,
    unknown_headers,
)
from clientbook.session import run_concurrently
from clientbook.sources.exports import write_report, write_report_per_upload
from clientbook.sources.folders import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from clientbook.sources.landing import read_folder
from clientbook.sources.named_files import write_named_files
from clientbook.sources.store import Batch, Store, Tables
from clientbook.sources.xlsx import read_outlines

# File systems limit file names to 255 bytes.
_ARCHIVED_NAME_CHARS = 200

_ID_BYTES = 36


class ProcessedWorkbooks(NamedTuple):
    """The enriched rows of the accepted files, and the rejected files with their rejection `reason`."""

    rows: DataFrame
    refused: DataFrame


class UploadsChangedError(RuntimeError):
    """An upload was modified or deleted after it was hashed but before it was stored. Nothing was registered."""


def _store_raw_files(
    batch: Batch,
    uploads: DataFrame,
    entries: DataFrame,
    entry_count: int,
    entry_bytes: int,
) -> None:
    """Store the raw content of `entry_count` new catalog entries, verifying that it still matches their hashes."""
    file_metadata = entries.select(
        "upload_id", F.col("id").alias("file_id"), "minio_path", "hash_sha256"
    )
    incoming = uploads.select("upload_id", "filename", "uploaded_at", "content")
    files = lookup_join(
        incoming, file_metadata, ["upload_id"], "upload_id", few_bytes=entry_bytes
    )
    observation = Observation()
    intact_count = F.count_if(F.sha2("content", 256) == F.col("hash_sha256"))
    batch.append(RAW_FILES, files.observe(observation, intact_count.alias("intact")))
    if (changed_count := entry_count - observation.get["intact"]) > 0:
        raise UploadsChangedError(
            f"{changed_count} of {entry_count} new uploads changed while they were being registered"
        )


def register_uploads(store: Store, uploads: DataFrame) -> DataFrame:
    """Record every upload, add new files to the catalog and store their content. Return each upload's `outcome`.

    An upload that is resubmitted, as in a rerun, is classified as KNOWN but not recorded as a duplicate. Raises
    `UploadsChangedError` rather than cataloging a file without its content, which would block every later copy.
    """
    with store.batch() as batch:
        join_keys = ["upload_id", "uploaded_at", *FILE_KEY]
        recorded = (
            batch.read(UPLOADS)
            .select(*join_keys, F.lit(True).alias("recorded"))
            .distinct()
        )
        outcomes = classify_uploads(uploads, read_current_rows(batch, CATALOG))
        is_new = F.col("outcome") == NEW
        classified, metrics = materialize_with_metrics(
            outcomes.join(recorded, join_keys, "left"),
            unrecorded=F.count_if(F.col("recorded").isNull()),
            new=F.count_if(is_new),
            new_bytes=F.sum(
                F.when(
                    is_new,
                    row_bytes(["upload_id", "hash_sha256", "minio_path"]) + _ID_BYTES,
                )
            ),
        )
        entries = build_catalog_entries(classified)
        writes = []
        if metrics.unrecorded:
            unrecorded = classified.filter("recorded IS NULL").withColumn(
                "file_id", F.when(is_new, stable_id(*FILE_KEY))
            )
            writes.append(lambda: batch.append(UPLOADS, unrecorded))
        if metrics.new:
            writes.append(lambda: upsert_rows(batch, CATALOG, entries, metrics.new))
            writes.append(
                lambda: _store_raw_files(
                    batch, uploads, entries, metrics.new, metrics.new_bytes
                )
            )
        run_concurrently(store.spark, *writes)
    return classified.select(*outcomes.columns)


def read_stored_uploads(tables: Tables, catalog_rows: DataFrame) -> DataFrame:
    """Read the stored content of the given catalog rows as uploads, scanning only their arrival date partitions.

    Upload ids can collide across deliveries, so `upload_id` is replaced with the id of the file's
    load. The original is kept as `arrival_no` and serves only as a tiebreaker.
    """
    file_ids, metrics = materialize_with_metrics(
        catalog_rows.selectExpr("id AS file_id", "downloaded_at"),
        days=F.concat_ws(
            " ", F.collect_set(F.col("downloaded_at").cast("date").cast("string"))
        ),
        size=F.sum(row_bytes(["file_id"])),
    )
    arrival_dates = list(map(date.fromisoformat, metrics.days.split()))
    raw_files = tables.read(RAW_FILES).filter(F.col("arrival_date").isin(arrival_dates))
    matched = lookup_join(
        raw_files,
        file_ids.select("file_id"),
        ["file_id"],
        "file_id",
        "left_semi",
        metrics.size or 0,
    )
    return matched.withColumns(
        {
            "arrival_no": F.col("upload_id"),
            "upload_id": stable_id(F.lit("load"), "file_id"),
        }
    )


def load_workbooks(
    store: Store,
    uploads: DataFrame,
    max_bad_pct: float = MAX_BAD_PCT,
    retention_days: int | None = None,
    state_cache: StateCache | None = None,
) -> LoadResult:
    """Register uploads, then load every registered file that is still pending, in arrival order.

    An unreadable or invalid file gets a DEAD run and an error in the catalog, and changes nothing else.
    `retention_days` works as in `load_reports`.
    """
    with scratch_scope():
        register_uploads(store, uploads)
        context = RunContext(
            "upload", retention_days=retention_days, memory=state_cache
        )
        with store.batch() as batch:
            pending = read_current_rows(batch, CATALOG).filter(
                F.col("is_valid") & ~F.col("is_processed")
            )
            return _apply_files(
                batch,
                _validate_files(
                    read_stored_uploads(batch, pending), max_bad_pct, context
                ),
                context,
            )


def _validate_files(
    uploads: DataFrame, max_bad_pct: float, context: RunContext
) -> ValidatedLoads:
    """Parse the workbooks returned by `read_stored_uploads` and validate each one as a load."""
    with context.clock.during("extract", "clean"):
        sheets = check_headers(find_client_sheet(read_outlines(uploads)))
        checked, metrics = materialize_with_metrics(
            sheets.join(uploads.drop("content"), "upload_id"),
            size=F.sum(row_bytes(["upload_id", "uploaded_at"])),
        )
        rows = materialize(
            extract_rows(uploads, checked.filter(F.col("verdict") == OK)), dense=True
        )
    loads = judge_workbooks(checked, flag_blank_rows(rows), max_bad_pct).select(
        F.col("upload_id").alias(JOB_ID),
        "file_id",
        "arrival_no",
        "verdict",
        "rows_total",
        "rows_bad",
        "rows_ok",
        F.col("uploaded_at").alias("loaded_at"),
        (F.col("verdict") == OK).alias("passed"),
        rejection_reason().alias("error_message"),
    )
    load_times = checked.select("upload_id", F.col("uploaded_at").alias("loaded_at"))
    timestamped_rows = lookup_join(
        rows, load_times, ["upload_id"], "row_no", few_bytes=metrics.size or 0
    )
    timestamped_rows = timestamped_rows.withColumnRenamed("upload_id", JOB_ID)
    return ValidatedLoads(timestamped_rows, flag_blank_rows(timestamped_rows), loads)


def _apply_files(
    batch: Batch, validated: ValidatedLoads, context: RunContext
) -> LoadResult:
    """Apply the validated loads and update each file's catalog entry with the result of its latest run."""
    run_folders_before = batch.folders(RUNS)
    result = apply_loads(batch, validated, context)
    if batch.folders(RUNS) != run_folders_before:
        latest_run = F.max_by(F.struct("passed", "error_message"), "load_no").alias(
            "run"
        )
        statuses = repartition_like_table(
            batch,
            CATALOG,
            result.runs.groupBy(F.col("file_id").alias("id")).agg(latest_run),
        )
        passed = F.col("run.passed")
        error = F.col("run.error_message")
        updates = {
            "is_valid": passed,
            "is_processed": passed,
            "validation_error": error,
        }
        upsert_rows(
            batch,
            CATALOG,
            read_current_rows(batch, CATALOG).join(statuses, "id").withColumns(updates),
        )
    return result


def _file_ids(df: DataFrame) -> set[str]:
    return {row.file_id for row in df.select("file_id").distinct().collect()}


def _validate_snapshots(
    batch: Batch, staged: DataFrame, max_bad_pct: float, context: RunContext
) -> ValidatedLoads:
    """Revalidate staged rows as loads, restoring their quarantined blank rows so the row counts stay correct."""
    loads = staged.groupBy(JOB_ID).agg(
        F.min("file_id").alias("file_id"), F.min("loaded_at").alias("loaded_at")
    )
    quarantined = (
        batch.read(QUARANTINE).filter(F.col("reason") == BLANK_ROW).select(*ROW_KEY)
    )
    blank_rows = lookup_join(quarantined, loads, [JOB_ID], "row_no").join(
        staged, list(ROW_KEY), "left_anti"
    )
    all_rows = staged.unionByName(blank_rows, allowMissingColumns=True)
    return validate_reports(
        all_rows, loads.withColumnRenamed(JOB_ID, "id"), max_bad_pct, context
    )


def reprocess_files(
    store: Store,
    file_ids: Collection[str],
    run_at: datetime,
    max_bad_pct: float = MAX_BAD_PCT,
    retention_days: int | None = None,
) -> LoadResult:
    """Reload the given files with timestamp `run_at`, from their stored content or, if missing, their snapshot rows.

    All files are applied in one batch, in arrival order. Raises LookupError, before changing anything, if any file
    has neither stored content nor snapshot rows.
    """
    context = RunContext("reprocess", run_at, retention_days)
    with scratch_scope(), store.batch() as batch:
        uploads = read_stored_uploads(
            batch,
            read_current_rows(batch, CATALOG).filter(F.col("id").isin(list(file_ids))),
        )
        ids_without_content = set(file_ids) - _file_ids(uploads)
        staged = batch.read(SNAPSHOTS).filter(
            F.col("file_id").isin(ids_without_content)
        )
        if missing_ids := ids_without_content - _file_ids(staged):
            raise LookupError(
                f"the store has neither bytes nor rows of: {', '.join(sorted(missing_ids))}"
            )
        validated = _validate_files(uploads, max_bad_pct, context)
        if ids_without_content:
            validated = validated.union(
                _validate_snapshots(batch, staged, max_bad_pct, context)
            )
        return _apply_files(batch, validated, context)


def reprocess_catalogued(
    store: Store, files: DataFrame, run_at: datetime, max_bad_pct: float = MAX_BAD_PCT
) -> LoadResult:
    """Like `reprocess_files`, but for any number of catalog rows. Files without stored content are skipped."""
    context = RunContext("reprocess", run_at)
    with scratch_scope(), store.batch() as batch:
        return _apply_files(
            batch,
            _validate_files(read_stored_uploads(batch, files), max_bad_pct, context),
            context,
        )


def archive_uploads(uploads: DataFrame, folder: str) -> DataFrame:
    """Write each upload to a file under `<folder>/files/YYYY/MM/DD`, then read it back and return its size and hash.

    Each file is named after its `upload_id`, which must be unique, followed by the end of its sanitized filename.
    """
    safe_name = F.right(
        F.regexp_replace("filename", "[^A-Za-z0-9._-]", "_"),
        F.lit(_ARCHIVED_NAME_CHARS),
    )
    date_path = F.date_format(F.col("uploaded_at").cast("date"), "yyyy/MM/dd")
    archive_path = F.format_string("files/%s/%s_%s", date_path, "upload_id", safe_name)
    write_named_files(
        uploads.select(
            archive_path.alias("name"), F.lit(0).alias("position"), "content"
        ),
        folder,
    )
    return (
        read_folder(uploads.sparkSession, folder)
        .filter("filename != '_SUCCESS'")
        .selectExpr(
            "bigint(substring_index(filename, '_', 1)) AS upload_id",
            "filename AS archived_as",
            "bigint(octet_length(content)) AS size",
            "sha2(content, 256) AS hash_sha256",
        )
    )


def process_workbooks(uploads: DataFrame, output_dir: str) -> ProcessedWorkbooks:
    """Write a report with the derived columns for each valid workbook, without using a store.

    Reports go to `<output_dir>/reports/upload_id=<id>/report.csv`, with source cells and unknown columns
    unchanged. `<output_dir>/files` lists every upload with its filename and rejection reason, if any.
    """
    checked = materialize(
        check_headers(find_sheet_named(read_outlines(uploads)), REQUIRED_COLUMNS)
    )
    statuses = uploads.select("upload_id", "filename").join(
        checked.select("upload_id", rejection_reason().alias("reason")), "upload_id"
    )
    write_report(statuses, f"{output_dir}/files")

    accepted = checked.filter(F.col("verdict") == OK)
    rows = materialize(
        enrich(extract_rows(uploads, accepted, keep_unknown=True), keep_extra=True)
    )
    write_report_per_upload(
        rows,
        accepted.select("upload_id", unknown_headers()["header"].alias("headers")),
        f"{output_dir}/reports",
    )
    return ProcessedWorkbooks(rows, statuses.filter(F.col("reason").isNotNull()))
