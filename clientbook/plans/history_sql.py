"""Reference SQL for the history queries."""

from __future__ import annotations

from clientbook.layout import SOURCE_COLUMNS, SOURCE_FIELDS
from clientbook.plans.consolidation_sql import LOGGED_EVENTS, logged, merges
from clientbook.plans.sql_parts import (
    CLEANED_CTES,
    CLIENT_CTES,
    LATEST_ROW_CTES,
    NEWEST_FIRST,
    render_per_column,
    name_list_sql,
    packed,
    build_query,
    time,
)

_JOBS_CTES = (
    """jobs AS (
        SELECT r.id AS job_id, min(coalesce(r.started_at, s.finished_at, s.started_at, r.finished_at)) AS sort_ts,
            row_number() OVER (ORDER BY sort_ts NULLS LAST, r.id) AS replay_no, r.file_id
        FROM load_runs r JOIN load_steps s ON s.job_id = r.id
        WHERE s.step_name = 'upsert' AND s.status = 'DONE' AND r.id IN (SELECT etl_job_id FROM report_rows)
        GROUP BY r.id, r.file_id)""",
)

_REPLAY_CTES = (
    *CLEANED_CTES,
    *_JOBS_CTES,
    *merges(
        "SELECT job_id AS etl_job_id, replay_no AS turn FROM jobs",
        start="(FROM cleaned WHERE false)",
        ties="loaded_at DESC, row_no DESC",
    ),
    *logged("accepted", SOURCE_FIELDS),
)

REPLAYABLE_JOBS = build_query(
    """SELECT job_id, replay_no, sort_ts, file_id, filename, file_date
    FROM jobs LEFT JOIN file_catalog ON id = file_id""",
    _JOBS_CTES,
)

BACKFILL_CHANGE_HISTORY = build_query(LOGGED_EVENTS, _REPLAY_CTES)

REPLAY_SUMMARY = build_query(
    f"""FROM per_job UNION ALL
    SELECT 0, NULL, {render_per_column("CAST(coalesce(sum(@), 0) AS BIGINT)", ("source_rows", "insert_events", "update_events"))}
    FROM per_job""",
    _REPLAY_CTES,
    (
        """per_job AS (
            SELECT replay_no, job_id,
                (SELECT count(DISTINCT cd_cpf_cnpj_cliente) FROM cleaned WHERE etl_job_id = job_id) AS source_rows,
                (SELECT count(*) FROM logged WHERE etl_job_id = job_id AND change_type = 'INSERT') AS insert_events,
                (SELECT count(*) FROM logged WHERE etl_job_id = job_id AND change_type = 'UPDATE') AS update_events
            FROM jobs)""",
    ),
)

NEW_CLIENT_EVENTS = build_query(
    f"""
    SELECT cd_cpf_cnpj_cliente AS documento, etl_job_id, file_id, data_base, 'INSERT' AS change_type,
        {render_per_column("CAST(NULL AS VARCHAR) AS @", ("field_name", "old_value", "new_value"))}, loaded_at AS changed_at
    FROM latest ANTI JOIN clients USING (cd_cpf_cnpj_cliente) LEFT JOIN load_runs ON id = etl_job_id""",
    LATEST_ROW_CTES,
    CLIENT_CTES,
)

FIELD_CHANGE_EVENTS = build_query(
    f"""
    SELECT * FROM (
        SELECT cd_cpf_cnpj_cliente AS documento, etl_job_id, file_id, b.data_base, 'UPDATE' AS change_type,
            unnest({name_list_sql(SOURCE_FIELDS)}) AS field_name, unnest([{render_per_column("s.@", SOURCE_FIELDS)}]) AS old_value,
            unnest([{render_per_column("b.@", SOURCE_FIELDS)}]) AS new_value, loaded_at AS changed_at
        FROM latest b JOIN clients s USING (cd_cpf_cnpj_cliente) LEFT JOIN load_runs ON id = etl_job_id
        WHERE coalesce(b.data_base, '') >= coalesce(s.data_base, ''))
    WHERE old_value IS DISTINCT FROM new_value""",
    LATEST_ROW_CTES,
    CLIENT_CTES,
)

EXPIRE_HISTORY = "SELECT * FROM change_history WHERE changed_at IS NULL OR changed_at >= TIMESTAMP '2025-10-03'"

TIMELINE_CTES = (
    *CLEANED_CTES,
    f"""snapshots AS (
        SELECT cd_cpf_cnpj_cliente AS documento,
            row_number() OVER (PARTITION BY documento ORDER BY data_base NULLS LAST, loaded_at, etl_job_id, row_no)
                AS position,
            count(*) OVER (PARTITION BY documento) AS total_snapshots,
            data_base, loaded_at AS carregado_em, etl_job_id, row_no, [{render_per_column("@", SOURCE_COLUMNS)}] AS cells
        FROM cleaned WHERE documento IS NOT NULL)""",
    f"""differences AS (
        SELECT * FROM (
            SELECT b.documento, b.position, unnest({name_list_sql(SOURCE_COLUMNS)}) AS campo,
                unnest(a.cells) AS de, unnest(b.cells) AS para
            FROM snapshots a JOIN snapshots b ON b.documento = a.documento AND b.position = a.position + 1)
        WHERE de IS DISTINCT FROM para)""",
    "timeline AS (SELECT * EXCLUDE (cells) FROM snapshots LEFT JOIN differences USING (documento, position))",
)

SNAPSHOT_TIMELINE = build_query("SELECT * FROM timeline", TIMELINE_CTES)

CLIENT_VERSIONS = build_query(
    """
    SELECT cd_cpf_cnpj_cliente, CAST(row_number() OVER in_order AS INTEGER) AS version_no,
        cd_cpf_cnpj_parceiro, cd_cpf_cnpj_consultor, status_cc, min(reported_at) AS valid_from,
        lead(min(reported_at)) OVER in_order AS valid_to, count(*) AS snapshots
    FROM islands GROUP BY cd_cpf_cnpj_cliente, cd_cpf_cnpj_parceiro, cd_cpf_cnpj_consultor, status_cc, island
    WINDOW in_order AS (PARTITION BY cd_cpf_cnpj_cliente ORDER BY min(reported_at))""",
    CLEANED_CTES,
    (
        f"""daily AS (
            SELECT *, {time("data_base")} AS reported_at FROM cleaned
            WHERE cd_cpf_cnpj_cliente IS NOT NULL AND reported_at IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY cd_cpf_cnpj_cliente, data_base ORDER BY {NEWEST_FIRST}) = 1)""",
        """islands AS (
            SELECT *, row_number() OVER (PARTITION BY cd_cpf_cnpj_cliente ORDER BY reported_at) - row_number() OVER (
                PARTITION BY cd_cpf_cnpj_cliente, cd_cpf_cnpj_parceiro, cd_cpf_cnpj_consultor, status_cc
                ORDER BY reported_at) AS island
            FROM daily)""",
    ),
)

STATE_AS_OF = build_query(
    f"SELECT cd_cpf_cnpj_cliente, {packed(SOURCE_FIELDS)} AS source_cells FROM restored",
    CLIENT_CTES,
    (
        "later AS (FROM change_history WHERE changed_at > TIMESTAMP '2025-10-15')",
        """undo AS (
            SELECT documento, list(field_name ORDER BY changed_at, id) AS fields,
                list(old_value ORDER BY changed_at, id) AS olds
            FROM later WHERE change_type = 'UPDATE' GROUP BY documento)""",
        f"""restored AS (
            SELECT cd_cpf_cnpj_cliente,
                {render_per_column("if(list_contains(fields, '@'), olds[list_position(fields, '@')], @) AS @", SOURCE_FIELDS)}
            FROM clients LEFT JOIN undo ON documento = cd_cpf_cnpj_cliente
            WHERE cd_cpf_cnpj_cliente NOT IN (SELECT documento FROM later WHERE change_type = 'INSERT'))""",
    ),
)

FIELD_CHANGE_ACTIVITY = """
    SELECT CAST(date_trunc('month', changed_at) AS DATE) AS month_start, field_name, count(*) AS events,
        count(DISTINCT documento) AS clients, count(new_value) FILTER (old_value IS NULL) AS filled,
        count(old_value) FILTER (new_value IS NULL) AS cleared,
        CAST(rank() OVER (PARTITION BY month_start ORDER BY count(*) DESC) AS INTEGER) AS month_rank
    FROM change_history WHERE change_type = 'UPDATE' GROUP BY month_start, field_name"""

AUDIT_CHANGE_HISTORY = f"""
    WITH events AS (
        SELECT *, row_number() OVER own = 1 AS opens, lead(id) OVER own IS NULL AS closes FROM change_history
        WINDOW own AS (PARTITION BY documento ORDER BY changed_at NULLS LAST, id)),
    chains AS (
        SELECT *, row_number() OVER chain AS place, lag(new_value) OVER chain AS before,
            lead(id) OVER chain IS NULL AS ends
        FROM change_history WHERE change_type = 'UPDATE' AND list_contains({name_list_sql(SOURCE_FIELDS)}, field_name)
        WINDOW chain AS (PARTITION BY documento, field_name ORDER BY changed_at NULLS LAST, id)),
    cells AS (
        SELECT cd_cpf_cnpj_cliente AS documento, unnest({name_list_sql(SOURCE_FIELDS)}) AS field_name,
            unnest([{render_per_column("@", SOURCE_FIELDS)}]) AS cell
        FROM client_state)
    SELECT id, 'BROKEN_CHAIN' AS finding, documento, field_name, old_value AS logged_value, before AS expected_value
    FROM chains WHERE place > 1 AND old_value IS DISTINCT FROM before
    UNION ALL SELECT id, 'STATE_DIFFERS', documento, field_name, new_value, cell
    FROM chains JOIN cells USING (documento, field_name) WHERE ends AND new_value IS DISTINCT FROM cell
    UNION ALL SELECT id, 'LATE_INSERT', documento, field_name, NULL, NULL
    FROM events WHERE change_type = 'INSERT' AND NOT opens
    UNION ALL SELECT id, 'NO_CLIENT', documento, field_name, NULL, NULL
    FROM events ANTI JOIN cells USING (documento) WHERE closes"""
