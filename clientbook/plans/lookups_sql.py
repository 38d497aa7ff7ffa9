"""Reference SQL for the lookup queries."""

from __future__ import annotations

from clientbook.layout import DERIVED_COLUMNS
from clientbook.operators.registry import REGISTRY_COLUMNS
from clientbook.plans.consolidation_sql import CONSOLIDATED_STATE
from clientbook.plans.enrichment_sql import build_enrichment_ctes
from clientbook.plans.history_sql import TIMELINE_CTES
from clientbook.plans.registry_sql import COMPANY_CTES, REFRESH_REGISTRY
from clientbook.plans.sql_parts import (
    CLIENT_CTES,
    digits,
    render_per_column,
    packed,
    build_query,
)

_PAGE_PREDICATE = "position > skipped AND position <= skipped + size"


def _build_request_ctes(endpoint: str, default_limit: int) -> tuple[str, ...]:
    return (
        f"""asks AS (
            SELECT request_id, {digits("documento")} AS asked, coalesce(page_limit, {default_limit}) AS size,
                CAST(coalesce(page_offset, 0) AS BIGINT) AS skipped,
                asked IS NOT NULL AND size BETWEEN 1 AND 500 AND skipped >= 0 AS sound
            FROM lookup_requests WHERE endpoint = '{endpoint}')""",
    )


_MATCH_CTES = (
    *CLIENT_CTES,
    f"""spelt AS (
        SELECT {digits("cd_cpf_cnpj_cliente")} AS asked, cd_cpf_cnpj_cliente, nome_cliente, data_base,
            {packed()} AS source_cells
        FROM clients)""",
    """matches AS (
        SELECT *, if(asked = cd_cpf_cnpj_cliente, 'EXACT', 'FALLBACK') AS kind, row_number() OVER (
            PARTITION BY asked ORDER BY data_base DESC NULLS LAST, cd_cpf_cnpj_cliente) AS position
        FROM spelt WHERE asked = cd_cpf_cnpj_cliente OR asked NOT IN (SELECT cd_cpf_cnpj_cliente FROM clients))""",
)

LOOKUP_CLIENTS = build_query(
    f"""
    SELECT request_id, coalesce(position, 0) AS position, a.asked AS documento_consultado,
        if(sound, coalesce(found.kind, 'NOT_FOUND'), 'INVALID') AS outcome, if(sound, coalesce(hits, 0), NULL) AS total,
        data_base, cd_cpf_cnpj_cliente, source_cells
    FROM asks a
    LEFT JOIN (SELECT asked, kind, count(*) AS hits FROM matches GROUP BY ALL) found ON found.asked = a.asked
    LEFT JOIN matches m ON m.asked = a.asked AND sound AND {_PAGE_PREDICATE}""",
    _build_request_ctes("current", 1),
    _MATCH_CTES,
)

LOOKUP_STORED_CLIENTS = f"""
    SELECT answers.*, {render_per_column("@", DERIVED_COLUMNS)}
    FROM ({LOOKUP_CLIENTS}) answers
    LEFT JOIN ({build_query("FROM clients_enriched", CLIENT_CTES, build_enrichment_ctes("clients"))}) USING (cd_cpf_cnpj_cliente)"""

SERVE_CLIENT_VIEW = f"""
    WITH state AS MATERIALIZED (
        SELECT * EXCLUDE (outcome), {digits("cd_cpf_cnpj_cliente")} AS asked, {packed()} AS source_cells
        FROM ({CONSOLIDATED_STATE})),
    cache AS MATERIALIZED ({REFRESH_REGISTRY}),
    answers AS (
        SELECT request_id, r.asked AS documento_consultado, CASE
            WHEN r.asked IS NULL THEN 'INVALID' WHEN s.asked IS NOT NULL THEN 'CLIENT'
            WHEN length(r.asked) <> 14 THEN 'NOT_FOUND'
            WHEN coalesce(last_checked_at < TIMESTAMP '2026-03-02', true) THEN 'CHECK_DUE'
            WHEN situacao_cadastral = 'NAO_ENCONTRADO' THEN 'NOT_FOUND' ELSE 'REGISTRY' END AS outcome,
            if(outcome = 'REGISTRY', cnpj, cd_cpf_cnpj_cliente) AS shown_id, s.*
        FROM (SELECT request_id, {digits("documento")} AS asked FROM lookup_requests WHERE endpoint = 'current') r
        LEFT JOIN (
            FROM state QUALIFY row_number() OVER (PARTITION BY asked
                ORDER BY asked = cd_cpf_cnpj_cliente DESC, data_base DESC NULLS LAST, cd_cpf_cnpj_cliente) = 1
        ) s ON s.asked = r.asked
        LEFT JOIN cache ON cnpj = r.asked)
    SELECT request_id, documento_consultado, outcome, shown_id AS cd_cpf_cnpj_cliente,
        if(outcome = 'REGISTRY', razao_social, nome_cliente) AS nome_cliente, data_base, source_cells,
        {render_per_column("@", DERIVED_COLUMNS)},
        {", ".join(f"cache.{field} AS {name}" for name, field in REGISTRY_COLUMNS.items())}
    FROM answers LEFT JOIN cache ON cnpj = shown_id AND situacao_cadastral IS DISTINCT FROM 'NAO_ENCONTRADO'
"""

LOOKUP_WITH_REGISTRY = build_query(
    f"""
    SELECT request_id, documento_consultado,
        CASE WHEN m.asked IS NOT NULL THEN 'client_state' WHEN cnpj IS NOT NULL THEN 'receita_federal_cache' END
            AS data_source,
        coalesce(cd_cpf_cnpj_cliente, cnpj) AS cd_cpf_cnpj_cliente,
        coalesce(nome_cliente, rf_razao_social) AS nome_cliente, data_base, companies.* EXCLUDE (cnpj)
    FROM (SELECT *, {digits("documento")} AS documento_consultado FROM lookup_requests)
    LEFT JOIN matches m ON endpoint = 'current' AND m.asked = documento_consultado AND position = 1
    LEFT JOIN companies ON m.asked IS NULL AND cnpj = documento_consultado AND length(cnpj) = 14
    WHERE endpoint IN ('current', 'registry')""",
    _MATCH_CTES,
    COMPANY_CTES,
)

CLIENT_TIMELINE = build_query(
    f"SELECT request_id, timeline.* FROM asks JOIN timeline ON documento = asked WHERE sound AND {_PAGE_PREDICATE}",
    _build_request_ctes("timeline", 50),
    TIMELINE_CTES,
)

CLIENT_CHANGE_LOG = build_query(
    f"""
    SELECT request_id, e.*, file_date, filename
    FROM asks
    JOIN (
        SELECT row_number() OVER (PARTITION BY documento ORDER BY changed_at NULLS LAST, id) AS position,
            count(*) OVER (PARTITION BY documento) AS total_eventos, *
        FROM change_history) e ON documento = asked
    LEFT JOIN file_catalog f ON f.id = e.file_id
    WHERE sound AND {_PAGE_PREDICATE}""",
    _build_request_ctes("changes", 100),
)
