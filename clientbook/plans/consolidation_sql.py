"""What the consolidation queries return, stated in SQL."""

from __future__ import annotations

from collections.abc import Sequence

from clientbook.layout import (
    DERIVED_COLUMNS,
    DERIVED_SCHEMA,
    REPORT_FIELDS,
    SOURCE_FIELDS,
)
from clientbook.plans.enrichment_sql import build_enrichment_ctes
from clientbook.plans.sql_parts import (
    CLEANED_CTES,
    CLIENT_CTES,
    QUALITY_GATE_CTES,
    IS_BLANK,
    LATEST_ROW_CTES,
    amount,
    digits,
    render_per_column,
    name_list_sql,
    packed,
    build_query,
    to_int_sql,
)

_ROW_COLUMNS = f"data_base, cd_cpf_cnpj_cliente, {packed()} AS source_cells"
_OUTCOME_COUNTS = render_per_column(
    "count(*) FILTER (outcome = '@') AS @", ("inserted", "replaced", "late")
)


def merges(
    turns: str, start: str = "clients", ties: str = "row_no DESC"
) -> tuple[str, ...]:
    """Views that end in `merges`: what happens to each client's row in each of the `turns` (etl_job_id, turn).

    The rows of `start` come first, as turn 0.
    """
    return (
        f"""offered AS (
            SELECT * FROM (
                SELECT * FROM cleaned JOIN ({turns}) USING (etl_job_id) WHERE cd_cpf_cnpj_cliente IS NOT NULL
                QUALIFY row_number() OVER (
                    PARTITION BY turn, cd_cpf_cnpj_cliente ORDER BY data_base DESC NULLS LAST, {ties}) = 1
                UNION ALL BY NAME SELECT *, 0 AS turn FROM {start}))""",
        """merges AS (
            SELECT *, CASE
                WHEN NOT EXISTS (FROM offered e WHERE e.cd_cpf_cnpj_cliente = o.cd_cpf_cnpj_cliente AND e.turn < o.turn)
                    THEN 'inserted'
                WHEN EXISTS (FROM offered e WHERE e.cd_cpf_cnpj_cliente = o.cd_cpf_cnpj_cliente AND e.turn < o.turn
                    AND coalesce(e.data_base, '') > coalesce(o.data_base, '')) THEN 'late'
                ELSE 'replaced' END AS outcome
            FROM offered o)""",
        "accepted AS (FROM merges WHERE outcome <> 'late')",
    )


def logged(source: str, fields: Sequence[str]) -> tuple[str, ...]:
    """The view `logged`: the events that the accepted rows in `source` cause."""

    def as_text(name: str) -> str:
        if DERIVED_SCHEMA.get(name) == "double":
            return f"printf('%.{10 if name.startswith('pct_') or name.endswith('_pct') else 2}f', {name})"
        return f"CAST({name} AS VARCHAR)"

    stamp = "turn, cd_cpf_cnpj_cliente AS documento, etl_job_id, data_base, loaded_at AS changed_at"
    return (
        f"""logged AS (
            SELECT * FROM (
                SELECT {stamp}, 'INSERT' AS change_type FROM {source} WHERE outcome = 'inserted' AND turn > 0
                UNION ALL BY NAME
                SELECT {stamp}, 'UPDATE' AS change_type, field_name, new_value,
                    lag(new_value) OVER (PARTITION BY cd_cpf_cnpj_cliente, field_name ORDER BY turn) AS old_value
                FROM (
                    SELECT *, unnest({name_list_sql(fields)}) AS field_name,
                        unnest([{", ".join(map(as_text, fields))}]) AS new_value
                    FROM {source})
                QUALIFY outcome = 'replaced' AND old_value IS DISTINCT FROM new_value))""",
    )


LOGGED_EVENTS = """
    SELECT documento, etl_job_id, file_id, data_base, change_type, field_name, old_value, new_value, changed_at
    FROM logged LEFT JOIN load_runs ON id = etl_job_id"""

_PASSING_LOADS = "SELECT etl_job_id, load_no AS turn FROM gate WHERE passed"
_FIRST_PASS = (*QUALITY_GATE_CTES, *CLIENT_CTES, *merges(_PASSING_LOADS))
_BOTH_PASSES = (
    *QUALITY_GATE_CTES,
    *CLIENT_CTES,
    "again AS (SELECT etl_job_id, load_no + (SELECT count(*) FROM gate) AS turn FROM gate WHERE passed)",
    *merges(f"{_PASSING_LOADS} UNION ALL FROM again"),
)

CONSOLIDATED_STATE = build_query(
    "FROM accepted_enriched QUALIFY turn = max(turn) OVER (PARTITION BY cd_cpf_cnpj_cliente)",
    _FIRST_PASS,
    build_enrichment_ctes("accepted"),
)

CONSOLIDATE_REPORTS = f"SELECT {_ROW_COLUMNS}, {render_per_column('@', DERIVED_COLUMNS)} FROM ({CONSOLIDATED_STATE})"

CONSOLIDATE_CHANGE_EVENTS = build_query(
    LOGGED_EVENTS,
    _FIRST_PASS,
    build_enrichment_ctes("accepted"),
    logged("accepted_enriched", REPORT_FIELDS),
)

LOAD_OUTCOMES = build_query(
    f"""SELECT etl_job_id, load_no, rows_total, rows_bad, rows_ok, passed, count(outcome) AS clients, {_OUTCOME_COUNTS}
    FROM gate LEFT JOIN merges USING (etl_job_id) GROUP BY ALL""",
    _FIRST_PASS,
)

LOAD_WITH_RETENTION = build_query(
    """
    SELECT etl_job_id, load_no, passed, cutoff, if(passed, rows_ok, 0) AS rows_purged,
        (SELECT count(*) FROM lives WHERE turn = load_no) AS events_logged,
        (SELECT count(*) FROM lives WHERE expired_by = load_no) AS events_expired,
        (SELECT count(*) FROM lives WHERE turn <= load_no AND coalesce(expired_by > load_no, true)) AS events_kept
    FROM cutoffs""",
    _FIRST_PASS,
    build_enrichment_ctes("accepted"),
    logged("accepted_enriched", REPORT_FIELDS),
    (
        """cutoffs AS MATERIALIZED (
            SELECT *, if(passed, began - INTERVAL 180 DAY, NULL) AS cutoff
            FROM gate
            JOIN (SELECT etl_job_id, min(loaded_at) AS began FROM cleaned GROUP BY ALL) USING (etl_job_id))""",
        """lives AS MATERIALIZED (
            SELECT turn, (SELECT min(load_no) FROM cutoffs WHERE load_no >= turn AND changed_at < cutoff) AS expired_by
            FROM (SELECT 0 AS turn, changed_at FROM change_history UNION ALL SELECT turn, changed_at FROM logged))""",
    ),
)

AUDIT_STATE_FRESHNESS = build_query(
    """
    SELECT cd_cpf_cnpj_cliente, data_base,
        CASE WHEN data_base > '2026-04-01 00:00:00' THEN 'FROZEN' WHEN loads_seen = 0 THEN 'NEVER_REPORTED'
            WHEN loads_missed > 0 THEN 'ABSENT' WHEN loads_ignored > 0 THEN 'IGNORED' ELSE 'CURRENT' END AS finding,
        source_job_id, last_job_id, loads_seen, loads_missed, loads_ignored
    FROM (SELECT *, (SELECT count(*) FROM gate WHERE passed AND load_no > last_turn) AS loads_missed FROM seen)""",
    _FIRST_PASS,
    (
        """seen AS (
            SELECT cd_cpf_cnpj_cliente, s.data_base, s.etl_job_id AS source_job_id,
                arg_max(m.etl_job_id, m.turn) AS last_job_id, max(m.turn) AS last_turn,
                count(*) FILTER (m.turn > 0) AS loads_seen,
                count(*) FILTER (m.turn > s.turn AND m.outcome = 'late') AS loads_ignored
            FROM (FROM accepted QUALIFY turn = max(turn) OVER (PARTITION BY cd_cpf_cnpj_cliente)) s
            JOIN merges m USING (cd_cpf_cnpj_cliente) GROUP BY ALL)""",
    ),
)

REPROCESS_REPORTS = build_query(
    f"""
    SELECT again.etl_job_id, {_OUTCOME_COUNTS},
        (SELECT count(field_name) FROM logged WHERE logged.turn = again.turn) AS changed_fields
    FROM again LEFT JOIN merges ON merges.turn = again.turn GROUP BY again.etl_job_id, again.turn""",
    _BOTH_PASSES,
    logged("accepted", SOURCE_FIELDS),
)

# The `ordered_change_log` without its ids, whose values are the load job's to choose.
NUMBERED_CHANGES = build_query(
    """
    SELECT documento, field_name, row_number() OVER (PARTITION BY documento, field_name ORDER BY pass_no, turn)
        AS change_no, pass_no, etl_job_id, file_id, data_base, change_type, old_value, new_value, changed_at
    FROM (
        SELECT *, 0 AS pass_no, id AS turn FROM change_history
        UNION ALL BY NAME
        SELECT * REPLACE (if(pass_no = 2, TIMESTAMP '2026-04-01', changed_at) AS changed_at)
        FROM (
            SELECT logged.*, file_id, if(turn > (SELECT count(*) FROM gate), 2, 1) AS pass_no
            FROM logged LEFT JOIN load_runs ON id = etl_job_id))""",
    _BOTH_PASSES,
    build_enrichment_ctes("accepted"),
    logged("accepted_enriched", REPORT_FIELDS),
)

_REBUILT_EVENTS = build_query(
    LOGGED_EVENTS,
    QUALITY_GATE_CTES,
    CLIENT_CTES,
    merges(_PASSING_LOADS, start="(FROM clients LIMIT 0)"),
    build_enrichment_ctes("accepted"),
    logged("accepted_enriched", REPORT_FIELDS),
)

_EVENT_CONTENT_JSON = (
    "to_json([etl_job_id, change_type, field_name, documento, old_value, new_value])"
)

RECONCILE_REBUILT_HISTORY = f"""
    WITH old AS MATERIALIZED (SELECT * EXCLUDE (id) FROM change_history UNION ALL FROM ({CONSOLIDATE_CHANGE_EVENTS})),
    new AS MATERIALIZED (FROM ({_REBUILT_EVENTS}) UNION ALL FROM old WHERE NOT EXISTS ({build_query(_PASSING_LOADS, QUALITY_GATE_CTES)}))
    SELECT etl_job_id, change_type, field_name, count(*) FILTER (NOT is_new) AS events_before,
        count(*) FILTER (is_new) AS events_after, count(*) FILTER (matched) AS kept,
        events_before - kept AS lost, events_after - kept AS added
    FROM (
        SELECT *, false AS is_new, false AS matched FROM old
        UNION ALL
        SELECT *, true, {_EVENT_CONTENT_JSON} IN (SELECT {_EVENT_CONTENT_JSON} FROM old) FROM new)
    GROUP BY etl_job_id, change_type, field_name"""

RESUME_INTERRUPTED_LOADS = build_query(
    f"""SELECT etl_job_id, resume_step, passed, {_OUTCOME_COUNTS}
    FROM resumed LEFT JOIN merges USING (etl_job_id) GROUP BY ALL""",
    QUALITY_GATE_CTES,
    CLIENT_CTES,
    (
        """progress AS (
            SELECT *, coalesce(
                (SELECT list(step_name) FROM load_steps WHERE job_id = etl_job_id AND status = 'DONE'), []) AS done
            FROM gate)""",
        """resumed AS (
            SELECT *, [step FOR step IN ['extract', 'clean', 'enrich', 'validate', 'stage', 'upsert']
                IF NOT list_contains(done, step)][1] AS resume_step
            FROM progress
            WHERE NOT list_contains(done, 'upsert')
                AND etl_job_id IN (SELECT id FROM load_runs WHERE status IN ('QUEUED', 'RUNNING', 'RETRYING')))""",
    ),
    merges(
        """SELECT etl_job_id, load_no AS turn FROM progress WHERE list_contains(done, 'upsert')
        UNION ALL SELECT etl_job_id, load_no + (SELECT count(*) FROM gate) FROM resumed WHERE passed"""
    ),
)

LATEST_PER_CLIENT = build_query(
    f"SELECT etl_job_id, row_no, loaded_at, {_ROW_COLUMNS} FROM latest", LATEST_ROW_CTES
)

MERGE_LATEST = build_query(
    f"""SELECT {_ROW_COLUMNS} FROM winners
    UNION ALL SELECT {_ROW_COLUMNS} FROM clients ANTI JOIN winners USING (cd_cpf_cnpj_cliente)""",
    LATEST_ROW_CTES,
    CLIENT_CTES,
    (
        """winners AS (
            SELECT b.* FROM latest b LEFT JOIN clients s USING (cd_cpf_cnpj_cliente)
            WHERE coalesce(b.data_base, '') >= coalesce(s.data_base, ''))""",
    ),
)

DEDUPE_LEGACY_STATE = f"""
    SELECT {_ROW_COLUMNS}, stored_id, count(*) OVER (PARTITION BY cd_cpf_cnpj_cliente) AS merged_rows
    FROM (
        SELECT s.cd_cpf_cnpj_cliente AS stored_id, * REPLACE ({digits("cd_cpf_cnpj_cliente")} AS cd_cpf_cnpj_cliente)
        FROM client_state s)
    WHERE cd_cpf_cnpj_cliente IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cd_cpf_cnpj_cliente ORDER BY data_base DESC NULLS LAST, stored_id DESC) = 1"""

_LEGACY_COLUMN_EXPRS = {
    "faixa_maximo": to_int_sql(amount("faixa_max")),
    "threshold_cash_in": amount("threshiold_cash_in"),
    "thereshold_saldo_medio": amount("threshold_saldo_medio"),
}

_UPGRADED_COLUMNS = [
    f"CAST({_LEGACY_COLUMN_EXPRS.get(name, 'NULL')} AS {kind}) AS {name}"
    for name, kind in DERIVED_SCHEMA.items()
]

UPGRADE_STATE_LAYOUT = f"SELECT {_ROW_COLUMNS}, {', '.join(_UPGRADED_COLUMNS)} FROM client_state WHERE cd_cpf_cnpj_cliente IS NOT NULL"

STAGE_SNAPSHOTS = build_query(
    f"""
    SELECT etl_job_id, count(*) AS rows_staged, count(DISTINCT cd_cpf_cnpj_cliente) AS clients,
        count(*) - count(cd_cpf_cnpj_cliente) AS rows_without_id,
        min(data_base) AS min_data_base, max(data_base) AS max_data_base
    FROM cleaned JOIN gate USING (etl_job_id) WHERE passed AND NOT {IS_BLANK} GROUP BY etl_job_id""",
    QUALITY_GATE_CTES,
)

PURGE_SNAPSHOTS = build_query(
    """SELECT etl_job_id, row_no, loaded_at, cd_cpf_cnpj_cliente, data_base FROM cleaned
    WHERE etl_job_id NOT IN (SELECT id FROM load_runs WHERE status = 'DONE')""",
    CLEANED_CTES,
)
