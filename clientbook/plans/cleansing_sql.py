"""SQL equivalents of the cleansing queries."""

from __future__ import annotations

from clientbook.layout import AMOUNT_COLUMNS, DATE_COLUMNS, SOURCE_COLUMNS
from clientbook.plans.sql_parts import (
    CLEANED_CTES,
    QUALITY_GATE_CTES,
    IS_BLANK,
    amount,
    day,
    render_per_column,
    normalize_text_sql,
    money,
    name_list_sql,
    number,
    packed,
    build_query,
    time,
)


def _build_row_query(*columns: str) -> str:
    return build_query(
        f"SELECT etl_job_id, row_no, {', '.join(columns)} FROM cleaned", CLEANED_CTES
    )


CLEAN_REPORT = _build_row_query(
    "data_base", "cd_cpf_cnpj_cliente", f"{packed()} AS source_cells"
)

PARSE_AMOUNTS = _build_row_query(
    render_per_column(f"{amount('@')} AS @", AMOUNT_COLUMNS)
)

PARSE_DATES = _build_row_query(render_per_column(f"{time('@')} AS @", DATE_COLUMNS))

FORMAT_DISPLAY = _build_row_query(
    render_per_column(
        f"{money(number('@'))} AS @",
        ("vl_cash_in_mtd", "vl_saldo_medio_mensalizado", "tpv_m0"),
    ),
    render_per_column(
        f"{day(time('@'))} AS @", ("dt_entrega_cartao", "dt_ult_trans_pay")
    ),
    "coalesce(qtd_bolcob_emtd_mtd, '0') AS qtd_bolcob_emtd_mtd",
)

FOLD_TEXT = _build_row_query(
    render_per_column(
        f"{normalize_text_sql('@')} AS @",
        ("nome_cliente", "uf", "cidade", "ramo_atuacao"),
    )
)

COLUMN_QUALITY_PROFILE = build_query(
    f"""
    SELECT etl_job_id, column_name, count(*) AS cells, count(*) FILTER (cell IS NULL) AS "nulls",
        count(*) FILTER (cell IS DISTINCT FROM raw) AS altered,
        CASE WHEN column_name IN {name_list_sql(AMOUNT_COLUMNS)} THEN count(cell) - count({amount("cell")})
            WHEN column_name IN {name_list_sql(DATE_COLUMNS)} THEN count(cell) - count({time("cell")}) END AS unreadable
    FROM (
        SELECT etl_job_id, unnest({name_list_sql(SOURCE_COLUMNS)}) AS column_name,
            unnest([{render_per_column("r.@", SOURCE_COLUMNS)}]) AS raw, unnest([{render_per_column("c.@", SOURCE_COLUMNS)}]) AS cell
        FROM report_rows r JOIN cleaned c USING (etl_job_id, row_no))
    GROUP BY etl_job_id, column_name""",
    CLEANED_CTES,
)

QUALITY_GATE = build_query("SELECT * EXCLUDE (load_no) FROM gate", QUALITY_GATE_CTES)

QUARANTINE_ROWS = build_query(
    f"""
    SELECT etl_job_id, row_no,
        CASE WHEN {IS_BLANK} THEN 'all_null_row'
            WHEN cd_cpf_cnpj_cliente IS NULL THEN 'missing_document'
            WHEN data_base IS NULL OR nome_cliente IS NULL THEN 'missing_required'
            WHEN {time("data_base")} IS NULL THEN 'invalid_data_base' END AS reason,
        CAST(to_json(struct_pack({render_per_column("@", SOURCE_COLUMNS)})) AS VARCHAR) AS raw_data
    FROM cleaned WHERE reason IS NOT NULL""",
    CLEANED_CTES,
)
