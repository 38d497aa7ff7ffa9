"""Reference SQL for the registry queries."""

from __future__ import annotations

from clientbook.layout import REGISTRY_FIELDS
from clientbook.plans.sql_parts import (
    CLEANED_CTES,
    CLIENT_CTES,
    LATEST_ROW_CTES,
    render_per_column,
    normalize_text_sql,
    packed,
    build_query,
)

_RF_COLUMNS = """
    razao_social AS rf_razao_social, natureza_juridica AS rf_natureza_juridica, capital_social AS rf_capital_social,
    porte AS rf_porte_empresa, nome_fantasia AS rf_nome_fantasia, situacao_cadastral AS rf_situacao_cadastral,
    data_inicio_ativ AS rf_data_inicio_ativ, cnae_fiscal AS rf_cnae_principal, uf AS rf_uf, municipio AS rf_municipio,
    email AS rf_email"""

_JSON_KEYS = {
    "descricao_situacao": "descricao_situacao_cadastral",
    "cnae_descricao": "cnae_fiscal_descricao",
    "data_inicio_ativ": "data_inicio_atividade",
}


def _json_field_sql(field: str) -> str:
    path = f"'$.{_JSON_KEYS.get(field, field)}'"
    return f"""CASE WHEN NOT found THEN NULL
        WHEN json_type(object, {path}) = 'VARCHAR' THEN json_extract_string(object, {path})
        WHEN json_extract_string(object, {path}) = 'false' THEN ''
        WHEN TRY_CAST(json_extract_string(object, {path}) AS DOUBLE) = 0 THEN ''
        ELSE coalesce(json_extract_string(object, {path}), '') END AS {field}"""


def _divergences_sql(bank_table: str, registry_table: str, keep: str = "") -> str:
    return f"""
        SELECT * FROM (
            SELECT {keep} cnpj, unnest(['nome_cliente', 'uf', 'cidade', 'ramo_atuacao']) AS campo,
                unnest([b.nome_cliente, b.uf, b.cidade, b.ramo_atuacao]) AS valor_banco,
                unnest([r.razao_social, r.uf, r.municipio, r.cnae_descricao]) AS valor_rf
            FROM {bank_table} b JOIN {registry_table} r ON cnpj = cd_cpf_cnpj_cliente)
        WHERE nullif({normalize_text_sql("valor_banco")}, '') <> nullif({normalize_text_sql("valor_rf")}, '')"""


_KNOWN_COMPANY_CTES = (
    "known AS (FROM registry_cache WHERE situacao_cadastral IS DISTINCT FROM 'NAO_ENCONTRADO')",
)

COMPANY_CTES = (
    *_KNOWN_COMPANY_CTES,
    f"companies AS (SELECT cnpj, {_RF_COLUMNS} FROM known)",
)

_REPLY_CTES = (
    f"""replies AS (
        SELECT reply_id, cnpj, fetched_at, found, {", ".join(map(_json_field_sql, REGISTRY_FIELDS))}
        FROM (
            SELECT DISTINCT *, if(json_valid(body), body, NULL) AS object,
                coalesce(http_status = 200 AND json_type(object) = 'OBJECT', false) AS found
            FROM registry_replies))""",
    """last_reply AS (
        FROM replies QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY fetched_at DESC, reply_id DESC) = 1)""",
)

_STALE_KEY_CTES = (
    *CLEANED_CTES,
    """due AS (
        SELECT cnpj, last_checked_at
        FROM (SELECT DISTINCT cd_cpf_cnpj_cliente AS cnpj FROM cleaned) LEFT JOIN registry_cache USING (cnpj)
        WHERE length(cnpj) = 14 AND (last_checked_at IS NULL OR last_checked_at < TIMESTAMP '2026-03-02'))""",
)

STALE_REGISTRY_KEYS = build_query(
    "SELECT *, (row_number() OVER (ORDER BY cnpj) + 299) // 300 AS batch_no FROM due",
    _STALE_KEY_CTES,
)

PARSE_REGISTRY_REPLIES = build_query("SELECT * FROM replies", _REPLY_CTES)

REFRESH_REGISTRY = build_query(
    f"""
    SELECT * EXCLUDE (missed) REPLACE (if(missed, 'NAO_ENCONTRADO', situacao_cadastral) AS situacao_cadastral)
    FROM (
        SELECT cnpj, {render_per_column("if(f.found, f.@, c.@) AS @", REGISTRY_FIELDS)},
            coalesce(l.fetched_at, c.last_checked_at) AS last_checked_at, NOT l.found AS missed
        FROM registry_cache c FULL JOIN last_reply l USING (cnpj)
        LEFT JOIN (
            FROM replies WHERE found
            QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY fetched_at DESC, reply_id DESC) = 1
        ) f USING (cnpj))""",
    _REPLY_CTES,
)

VERIFY_REGISTRY = build_query(
    f"""
    SELECT cnpj, CASE found WHEN true THEN 'FOUND' WHEN false THEN 'NAO_ENCONTRADO' ELSE 'PENDING' END AS outcome,
        fetched_at AS checked_at, coalesce(differing, 0) AS divergences, {_RF_COLUMNS}
    FROM due LEFT JOIN last_reply USING (cnpj)
    LEFT JOIN (
        SELECT cnpj, count(*) AS differing FROM ({_divergences_sql("latest", "last_reply")}) GROUP BY cnpj
    ) USING (cnpj)""",
    LATEST_ROW_CTES,
    _STALE_KEY_CTES,
    _REPLY_CTES,
)

ENRICH_FROM_REGISTRY = build_query(
    f"""SELECT data_base, cd_cpf_cnpj_cliente, {packed()} AS source_cells, companies.* EXCLUDE (cnpj)
    FROM clients LEFT JOIN companies ON cnpj = cd_cpf_cnpj_cliente""",
    CLIENT_CTES,
    COMPANY_CTES,
)

REGISTRY_DIVERGENCES = build_query(
    _divergences_sql("client_state", "known"), _KNOWN_COMPANY_CTES
)

DIVERGENCE_DIGEST = build_query(
    f"""
    SELECT etl_job_id, CAST(row_number() OVER (PARTITION BY etl_job_id ORDER BY cnpj, campo) AS INTEGER) AS example_no,
        count(*) OVER (PARTITION BY etl_job_id) AS total_divergencias, cnpj, campo, valor_banco, valor_rf
    FROM ({_divergences_sql("kept", "known", keep="etl_job_id,")}) QUALIFY example_no <= 5""",
    CLEANED_CTES,
    _KNOWN_COMPANY_CTES,
    (
        """kept AS (
            FROM cleaned QUALIFY row_number() OVER (
                PARTITION BY etl_job_id, cd_cpf_cnpj_cliente ORDER BY data_base DESC NULLS LAST, row_no DESC) = 1)""",
    ),
)

LIST_DIVERGENCES = build_query(
    f"""
    SELECT cnpj, campo, valor_banco, valor_rf, fetched_at AS found_at,
        row_number() OVER (ORDER BY found_at DESC, cnpj, campo) AS position, (position + 49) // 50 AS page_no,
        count(*) OVER () AS total,
        row_number() OVER (PARTITION BY campo ORDER BY found_at DESC, cnpj) AS field_position,
        count(*) OVER (PARTITION BY campo) AS field_total
    FROM ({_divergences_sql("latest", "last_reply", keep="fetched_at,")}) SEMI JOIN due USING (cnpj)""",
    LATEST_ROW_CTES,
    _STALE_KEY_CTES,
    _REPLY_CTES,
)

CLOSED_COMPANY_ACCOUNTS = build_query(
    f"""
    SELECT cd_cpf_cnpj_cliente, nome_cliente, cd_cpf_cnpj_consultor, data_base, razao_social,
        {normalize_text_sql("descricao_situacao")} AS situacao, last_checked_at
    FROM latest JOIN ({REFRESH_REGISTRY}) ON cnpj = cd_cpf_cnpj_cliente
    WHERE situacao_cadastral IS DISTINCT FROM 'NAO_ENCONTRADO' AND {normalize_text_sql("status_cc")} = 'LIBERADA'
        AND situacao IN ('BAIXADA', 'BAIXADO', 'SUSPENSA', 'SUSPENSO')""",
    LATEST_ROW_CTES,
)
