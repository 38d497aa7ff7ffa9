"""Readers for the input tables in a data directory, each stored as `<name>.parquet` with an explicit schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientbook.layout import (
    CLIENT_ID,
    EVENT_SCHEMA,
    JOB_ID,
    REGISTRY_FIELDS,
    SOURCE_COLUMNS,
    SOURCE_SCHEMA,
    STAMP_COLUMNS,
    STAMP_SCHEMA,
    to_ddl,
    texts,
)
from clientbook.sources.folders import Location, materialize
from clientbook.sources.splits import read_with_small_splits

SCHEMAS = {
    "report_rows": STAMP_SCHEMA | SOURCE_SCHEMA,
    "report_uploads": {
        "upload_id": "bigint",
        "filename": "string",
        "uploaded_at": "timestamp_ntz",
        "content": "binary",
    },
    "summary_cells": {
        **texts("file_id", "sheet_name"),
        "row_no": "bigint",
        "col_no": "bigint",
        **texts("header", "cell_text"),
    },
    "client_state": SOURCE_SCHEMA,
    "change_history": {"id": "bigint", **EVENT_SCHEMA},
    "file_catalog": {
        "id": "string",
        "file_date": "date",
        **texts("source_url", "filename", "hash_sha256", "minio_path"),
        "downloaded_at": "timestamp_ntz",
        "is_valid": "boolean",
        "is_processed": "boolean",
        "validation_error": "string",
    },
    "load_runs": {
        **texts("id", "file_id", "status", "triggered_by"),
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        **dict.fromkeys(
            ("rows_total", "rows_ok", "rows_bad", "retry_count", "max_retries"), "int"
        ),
        "last_retry_at": "timestamp_ntz",
        "error_message": "string",
    },
    "load_steps": {
        **texts("id", "job_id", "step_name", "status"),
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "error_message": "string",
    },
    "lookup_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        **texts("endpoint", "documento"),
        "page_limit": "int",
        "page_offset": "int",
    },
    "registry_cache": {
        **texts("cnpj", *REGISTRY_FIELDS),
        "last_checked_at": "timestamp_ntz",
    },
    "registry_replies": {
        "reply_id": "bigint",
        "cnpj": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "alert_signals": {
        "signal_id": "bigint",
        "raised_at": "timestamp_ntz",
        **texts("event_type", "severity", "message", "metadata"),
    },
}

# Below this size per core, a table may have too few row groups to use all cores.
_BYTES_PER_CORE = 16 * 1024 * 1024

# Minimum input size that justifies the overhead of a separate task.
_BYTES_PER_TASK = 96 * 1024

# Maximum number of tasks that each scan the full table. Applies only to tables of at most `_BYTES_PER_CORE`.
_MAX_SHARES = 16


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _row_range_id(df: DataFrame, num_partitions: int) -> Column:
    """Assign partition ids by contiguous row range, so a load stays together and its snapshot spans few files."""
    row_index_col = "_metadata.row_index"
    max_file_rows = (df.agg(F.max(row_index_col)).first()[0] or 0) + 1
    return F.expr(f"int({row_index_col} * {num_partitions} div {max_file_rows})")


def _partition_without_shuffle(
    df: DataFrame, partition_id: Column, num_partitions: int
) -> DataFrame:
    """Partition without a shuffle: each task scans the full table and filters on its own partition id."""
    # Compare as strings: codegen inlines numeric literals, so each union branch would compile a separate class.
    union_df = reduce(
        DataFrame.union,
        (
            df.filter(partition_id.cast("string") == str(i))
            for i in range(num_partitions)
        ),
    )
    # This coalesce merges no partitions. It stops Catalyst from pushing later projections into every union branch.
    return union_df.coalesce(
        num_partitions * df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(
    df: DataFrame,
    path: str,
    keys: Sequence[Column | str],
    reused: bool = False,
    wide: bool = False,
) -> DataFrame:
    """Repartition a small table read from `path` by `keys`, or by row range and materialize it if `reused`.

    A large table already has enough splits and is returned unchanged. Shuffling `wide` rows from a single task is
    slower than decoding them, so a very small wide table is scanned by every task instead.
    """
    spark = df.sparkSession
    size_bytes = Location(spark, path).size()
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _BYTES_PER_TASK)
    if (
        size_bytes >= num_cores * _BYTES_PER_CORE
        or len(df.inputFiles()) >= num_partitions
    ):
        return df
    partition_id = (
        _row_range_id(df, num_partitions)
        if reused
        else F.pmod(F.hash(*keys), F.lit(num_partitions))
    )
    if wide and size_bytes <= _BYTES_PER_CORE and num_partitions <= _MAX_SHARES:
        result_df = _partition_without_shuffle(df, partition_id, num_partitions)
    else:
        result_df = (
            df.repartitionById(num_partitions, partition_id)
            if reused
            else df.repartition(num_partitions, *keys)
        )
    return materialize(result_df) if reused else result_df


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Read an input table. Pass `spread_by` keys when per-row work is expensive; see `repartition_if_small`."""
    path = table_path(data_dir, name)
    df = spark.read.schema(to_ddl(SCHEMAS[name])).parquet(path)
    return repartition_if_small(df, path, spread_by) if spread_by else df


def read_reports(
    spark: SparkSession,
    data_dir: str,
    columns: Iterable[str] = SOURCE_COLUMNS,
    reused: bool = False,
    every_cell: bool = False,
) -> DataFrame:
    """Read raw report rows with load metadata and the given columns. Set `every_cell` if the job uses all cells."""
    raw_df = read_table(spark, data_dir, "report_rows")
    path = table_path(data_dir, "report_rows")
    df = repartition_if_small(
        raw_df,
        path,
        [JOB_ID, F.expr("row_no div 64")],
        reused,
        wide=reused or every_cell,
    )
    if df is raw_df:
        size_bytes = Location(spark, path).size()
        df = read_with_small_splits(
            spark,
            lambda session: read_table(session, data_dir, "report_rows"),
            [size_bytes],
        )
    return df.selectExpr(*dict.fromkeys([*STAMP_COLUMNS, *columns]))


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read uploaded files, including their binary content."""
    return read_table(spark, data_dir, "report_uploads", spread_by=["upload_id"])


def read_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source columns of the stored clients, dropping rows with a null client id."""
    return read_table(spark, data_dir, "client_state", spread_by=[CLIENT_ID]).filter(
        F.col(CLIENT_ID).isNotNull()
    )
