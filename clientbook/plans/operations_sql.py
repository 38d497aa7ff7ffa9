"""Reference SQL for the file, run and alert queries."""

from __future__ import annotations

from clientbook.plans.sql_parts import build_query
from clientbook.plans.workbooks_sql import REGISTER_UPLOADS

RUN_REPORT = """
    SELECT r.id AS job_id,
        CAST(count(s.id) OVER (PARTITION BY r.id ORDER BY s.started_at NULLS LAST, s.id) AS INTEGER) AS step_no,
        r.status, triggered_by, rows_total, rows_ok, rows_bad, retry_count, r.started_at, r.finished_at,
        CAST(count(s.id) OVER (PARTITION BY r.id) AS INTEGER) AS step_count, step_name, s.status AS step_status,
        s.started_at AS step_started_at, s.finished_at AS step_finished_at, s.error_message AS step_error
    FROM load_runs r LEFT JOIN load_steps s ON s.job_id = r.id"""

STEP_DURATIONS = """
    SELECT step_name, count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failures, count(took) AS timed,
        avg(took) AS mean_seconds, max(took) AS max_seconds
    FROM (
        SELECT *, if(status = 'DONE' AND finished_at >= started_at, epoch(finished_at - started_at), NULL) AS took
        FROM load_steps)
    GROUP BY step_name"""

RECENT_FILES = """
    SELECT CAST(row_number() OVER (ORDER BY downloaded_at DESC NULLS FIRST, id) AS INTEGER) AS position,
        count(*) OVER () AS total, id, file_date, filename, hash_sha256, downloaded_at, is_valid, is_processed
    FROM file_catalog QUALIFY position <= 20"""

RECENT_RUNS = """
    SELECT status,
        CAST(row_number() OVER (PARTITION BY status ORDER BY started_at DESC NULLS FIRST, id) AS INTEGER) AS position,
        count(*) OVER (PARTITION BY status) AS total,
        id, triggered_by, rows_total, rows_ok, rows_bad, retry_count, started_at, finished_at
    FROM load_runs QUALIFY position <= 20"""

_ALERT_CTES = (
    """keyed AS (
        SELECT *, if(json_valid(metadata), metadata, NULL) AS facts, CASE
            WHEN json_extract_string(facts, '$.job_id') <> ''
                THEN 'job:' || json_extract_string(facts, '$.job_id') || ':' || event_type
            ELSE 'file_date:' || coalesce(json_extract_string(facts, '$.file_date'), 'None') || ':' || event_type
                || coalesce(':' || nullif(json_extract_string(facts, '$.schema_version'), ''), '') END AS dedup_key
        FROM alert_signals)""",
    """alerts AS (
        SELECT dedup_key, signal_id, event_type, severity, message, raised_at AS created_at,
            count(DISTINCT signal_id) OVER (PARTITION BY dedup_key) - 1 AS suppressed
        FROM keyed QUALIFY row_number() OVER (PARTITION BY dedup_key ORDER BY raised_at, signal_id) = 1)""",
)

DEDUPE_ALERTS = build_query("SELECT * FROM alerts", _ALERT_CTES)

FIRST_SIGNALS = build_query("SELECT * EXCLUDE (suppressed) FROM alerts", _ALERT_CTES)

RECENT_ALERTS = build_query(
    """
    SELECT CAST(row_number() OVER (PARTITION BY severity ORDER BY created_at DESC, signal_id) AS INTEGER) AS position,
        count(*) OVER (PARTITION BY severity) AS total, * EXCLUDE (suppressed)
    FROM alerts QUALIFY position <= 20""",
    _ALERT_CTES,
)

FEED_ALERTS = f"""
    SELECT if(job_id IS NULL, 'file_date:' || file_date, 'job:' || job_id) || ':' || event_type AS dedup_key, *
    FROM (
        SELECT 'FILE_MISSING' AS event_type, 'CRITICAL' AS severity, CAST(watched AS DATE) AS file_date,
            CAST(NULL AS VARCHAR) AS job_id, 1 AS occurrences, 'No file arrived on ' || file_date || '.' AS message
        FROM generate_series(DATE '2025-12-08', DATE '2026-03-31', INTERVAL 1 DAY) days (watched)
        WHERE file_date NOT IN (SELECT CAST(uploaded_at AS DATE) FROM report_uploads)
        UNION ALL
        SELECT 'HASH_REPEAT', 'WARNING', file_date, NULL, count(*),
            count(*) || ' upload(s) repeated a file that was already received.'
        FROM ({REGISTER_UPLOADS}) WHERE outcome <> 'NEW' GROUP BY file_date
        UNION ALL
        SELECT 'ETL_DEAD', 'CRITICAL', file_date, r.id, 1, 'Run ' || r.id || ' failed and will not be retried.'
        FROM load_runs r LEFT JOIN file_catalog f ON f.id = r.file_id WHERE status = 'DEAD')"""

STALE_FILE_ALERTS = build_query(
    """
    SELECT 'file_date:' || file_date || ':FILE_STALE' AS dedup_key, 'FILE_STALE' AS event_type, 'WARNING' AS severity,
        file_date, CAST(NULL AS VARCHAR) AS job_id, occurrences,
        stale_in_a_row || ' outdated reports in a row; the day''s newest is ' || age_days || ' days old.' AS message,
        newest_report, age_days, stale_in_a_row
    FROM streaks WHERE stale_in_a_row >= 2""",
    (
        f"""deliveries AS (
            SELECT CAST(arrived AS DATE) AS arrival, min(file_date) OVER (PARTITION BY hash_sha256) AS made
            FROM (
                SELECT hash_sha256, file_date, uploaded_at AS arrived FROM ({REGISTER_UPLOADS})
                UNION ALL SELECT hash_sha256, file_date, downloaded_at FROM file_catalog))""",
        """arrivals AS (
            SELECT arrival AS file_date, count(*) AS occurrences, max(made) AS newest_report,
                CAST(arrival - max(made) AS INTEGER) AS age_days
            FROM deliveries WHERE arrival IS NOT NULL GROUP BY arrival)""",
        """streaks AS (
            SELECT *, (
                SELECT CAST(sum(occurrences) AS BIGINT) FROM arrivals e
                WHERE e.file_date <= d.file_date AND NOT EXISTS (
                    FROM arrivals fresh
                    WHERE fresh.age_days <= 1 AND fresh.file_date BETWEEN e.file_date AND d.file_date)
            ) AS stale_in_a_row
            FROM arrivals d)""",
    ),
)
