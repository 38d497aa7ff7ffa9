"""Reference SQL for the indicator queries."""

from __future__ import annotations

from clientbook.plans.sql_parts import number, build_query, strip_accents_sql


def _normalize_header_sql(header: str) -> str:
    return f"trim(regexp_replace(replace(lower({strip_accents_sql(header)}), '%', ' pct '), '[^a-z0-9]+', '_', 'g'), '_')"


_SNAPSHOT_CTES = (
    f"""totals AS (
        SELECT file_id, indicator, CAST(sum(trunc({number("cell_text")})) AS BIGINT) AS total
        FROM summary_cells JOIN (VALUES
            ('contas-abertas', 'abertura', 'total_de_contas_abertas'),
            ('contas-qualificadas', 'abertura', 'contas_qualificadas'),
            ('instalacao-c6pay', 'relacionamento', 'maquinas_vendidas_relacionamento')
        ) places (indicator, sheet, heading) ON sheet = {_normalize_header_sql("sheet_name")} AND heading = {_normalize_header_sql("header")}
        GROUP BY ALL)""",
    """snapshots AS (
        SELECT indicator, file_date AS reference_date, total, r.id AS job_id, t.file_id, finished_at AS loaded_at
        FROM totals t JOIN file_catalog f ON f.id = t.file_id JOIN load_runs r ON r.file_id = t.file_id
        WHERE status = 'DONE'
        QUALIFY row_number() OVER (
            PARTITION BY indicator, file_date ORDER BY finished_at DESC NULLS LAST, r.id DESC) = 1)""",
    """placed AS (
        SELECT snapshots.*, period, CAST(date_trunc(unit, reference_date) AS DATE) AS period_start,
            CAST(period_start + CAST('1 ' || unit AS INTERVAL) AS DATE) - 1 AS period_end
        FROM snapshots, (VALUES ('daily', 'day'), ('weekly', 'week'), ('monthly', 'month')) kinds (period, unit))""",
)

INDICATOR_SNAPSHOTS = build_query("SELECT * FROM snapshots", _SNAPSHOT_CTES)

INDICATOR_SUMMARY = build_query(
    """SELECT indicator, period, period_start, period_end, CAST(sum(total) AS BIGINT) AS total, count(*) AS snapshots
    FROM placed GROUP BY ALL""",
    _SNAPSHOT_CTES,
)

INDICATOR_DETAILS = build_query(
    """
    SELECT indicator, period, reference_date, period_start, period_end,
        CAST(sum(total) OVER same AS BIGINT) AS period_total,
        CAST(row_number() OVER (same ORDER BY reference_date DESC) AS INTEGER) AS position,
        (position + 19) // 20 AS page_no, total, job_id, file_id, loaded_at
    FROM placed WINDOW same AS (PARTITION BY indicator, period, period_start)""",
    _SNAPSHOT_CTES,
)
