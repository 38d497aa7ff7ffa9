"""Definitions of the tables that the jobs maintain in a store."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from clientbook.layout import (
    CLIENT_ID,
    ID_DIGITS,
    JOB_ID,
    REPORT_SCHEMA,
    SOURCE_SCHEMA,
    STAMP_SCHEMA,
    Schema,
    texts,
)
from clientbook.operators.alerts import FEED_ALERT_SCHEMA
from clientbook.operators.merge import OUTCOMES
from clientbook.operators.registry import REGISTRY_COLUMNS, VERSIONED_CACHE_SCHEMA
from clientbook.sources.store import Table
from clientbook.sources.tables import SCHEMAS


class KeyedTable:
    """A table with one row per `key`, stored by `clientbook.jobs.merge` as base (`settled`) and change (`recent`) tables.

    `search_keys` are additional stored columns, each derived from the key by a SQL expression. Each has a Parquet
    Bloom filter, so point lookups skip row groups that do not contain the requested values.
    """

    def __init__(
        self,
        name: str,
        schema: Schema,
        key: str,
        search_keys: Mapping[str, str] | None = None,
    ):
        self.name = name
        self.schema = schema
        self.key = key
        self.search_keys = search_keys or {}
        storage_schema = {**schema, **texts(*self.search_keys)}
        options = {
            f"parquet.bloom.filter.enabled#{column}": "true"
            for column in self.search_keys
        }
        options["parquet.bloom.filter.adaptive.enabled"] = "true"
        self.settled = Table(name, storage_schema, bucket_by=key, write_options=options)
        self.recent = Table(
            f"{name}_changes", storage_schema, sort_by=(key,), write_options=options
        )


# One enriched row per client.
STATE = KeyedTable(
    "state",
    REPORT_SCHEMA,
    CLIENT_ID,
    search_keys={ID_DIGITS: f"nullif(regexp_replace({CLIENT_ID}, '[^0-9]', ''), '')"},
)

# One row per client, for users who keep only the source columns.
SOURCE_STATE = KeyedTable("source_state", SOURCE_SCHEMA, key=CLIENT_ID)

# The rows of every load, partitioned by load. Ids that are unsuitable as folder names are hashed.
SNAPSHOTS = Table(
    "snapshots",
    {**STAMP_SCHEMA, **REPORT_SCHEMA, "load_no": "bigint", "file_id": "string"},
    subfolder=(
        "job",
        rf"IF({JOB_ID} RLIKE r'^[a-z0-9-]{{1,60}}\z', {JOB_ID}, sha2({JOB_ID}, 256))",
    ),
    dense=True,
)

# The same table, written with one shared folder per Spark task. The prefix cannot collide with a per-load folder name.
SHARED_PREFIX = "_part"
SHARED_SNAPSHOTS = replace(
    SNAPSHOTS, subfolder=("job", f"concat('{SHARED_PREFIX}', spark_partition_id())")
)

# Change events, partitioned by month for retention and sorted by client for lookups.
HISTORY = Table(
    "history",
    SCHEMAS["change_history"],
    subfolder=("month", "coalesce(year(changed_at) * 100 + month(changed_at), 0)"),
    sort_by=("documento",),
    dense=True,
)

# A single row holding the highest event id assigned so far.
LAST_EVENT = Table("last_event", {"id": "bigint"})

QUARANTINE = Table(
    "quarantine", {JOB_ID: "string", "row_no": "bigint", **texts("reason", "raw_data")}
)

# One run per load (`id`) and attempt. Attempts are ordered by `batch_no`, and loads within a batch by `load_no`.
# `loaded_at` comes from the load's data; all other timestamps are wall-clock times in UTC.
RUNS = Table(
    "runs",
    {
        **texts(
            "id",
            "run_id",
            "file_id",
            "status",
            "verdict",
            "triggered_by",
            "error_message",
        ),
        **dict.fromkeys(("loaded_at", "started_at", "finished_at"), "timestamp_ntz"),
        "passed": "boolean",
        "retry_count": "int",
        **dict.fromkeys(("batch_no", "load_no", "content_hash"), "bigint"),
        **dict.fromkeys(
            ("rows_total", "rows_bad", "rows_ok", "clients", *OUTCOMES), "bigint"
        ),
        "steps": (
            "array<struct<step_no:int,step_name:string,step_status:string,"
            "step_started_at:timestamp_ntz,step_finished_at:timestamp_ntz,step_error:string>>"
        ),
    },
)

# Retention statistics for each load that ran with retention enabled.
RETENTION_LOG = Table(
    "retention_log",
    {
        JOB_ID: "string",
        **dict.fromkeys(("batch_no", "load_no"), "bigint"),
        "passed": "boolean",
        "cutoff": "timestamp_ntz",
        **dict.fromkeys(
            ("rows_purged", "events_logged", "events_expired", "events_kept"), "bigint"
        ),
    },
)

# Every upload received, including duplicates. Only new uploads have a `file_id`.
UPLOADS = Table(
    "uploads",
    {
        "upload_id": "bigint",
        "uploaded_at": "timestamp_ntz",
        "file_date": "date",
        **texts("filename", "hash_sha256", "outcome", "file_id"),
    },
)

CATALOG = KeyedTable("catalog", SCHEMAS["file_catalog"], key="id")

# Binary content of registered files, partitioned by arrival date. Small splits limit the input of each decoding task.
RAW_FILES = Table(
    "raw_files",
    {
        **texts("file_id", "minio_path"),
        **SCHEMAS["report_uploads"],
        "arrival_date": "date",
    },
    subfolder=("arrival_date", "date(uploaded_at)"),
    # By default Parquet buffers at least 100 rows before checking their size, and each row here is an entire file.
    write_options={
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "1",
    },
    dense=True,
)

# Outputs of decoding workbooks without loading them: the raw rows, and the files that are not valid workbooks.
EXTRACTED_ROWS = Table(
    "extracted_rows", {"upload_id": "bigint", "row_no": "bigint", **SOURCE_SCHEMA}
)
UNREADABLE_FILES = Table("unreadable_files", {"upload_id": "bigint", "error": "string"})

INDICATORS = Table(
    "indicators",
    {
        "indicator": "string",
        "reference_date": "date",
        "total": "bigint",
        **texts("job_id", "file_id"),
        "loaded_at": "timestamp_ntz",
    },
)

ALERTS = KeyedTable(
    "alerts",
    FEED_ALERT_SCHEMA
    | {"signal_id": "bigint", "created_at": "timestamp_ntz", "suppressed": "bigint"},
    key="dedup_key",
)

REGISTRY_CACHE = KeyedTable("registry_cache", VERSIONED_CACHE_SCHEMA, key="cnpj")

# The bank's row for each company found in the registry, joined with the registry columns.
VERIFIED_CLIENTS = KeyedTable(
    "verified_clients", SOURCE_SCHEMA | texts(*REGISTRY_COLUMNS), key=CLIENT_ID
)

DIVERGENCES = Table(
    "divergences",
    {
        **texts("job_id", "cnpj", "campo", "valor_banco", "valor_rf"),
        "found_at": "timestamp_ntz",
    },
)

KEYED_TABLES = (STATE, SOURCE_STATE, CATALOG, ALERTS, REGISTRY_CACHE, VERIFIED_CLIENTS)
PLAIN_TABLES = (
    SNAPSHOTS,
    HISTORY,
    LAST_EVENT,
    QUARANTINE,
    RUNS,
    RETENTION_LOG,
    UPLOADS,
    RAW_FILES,
    EXTRACTED_ROWS,
    UNREADABLE_FILES,
    INDICATORS,
    DIVERGENCES,
)
