"""Reference SQL for the sales queries that have exact results."""

from __future__ import annotations

from clientbook.plans.enrichment_sql import build_enrichment_ctes
from clientbook.plans.sql_parts import (
    CLEANED_CTES,
    LATEST_ROW_CTES,
    NEWEST_FIRST,
    digits,
    render_per_column,
    name_list_sql,
    number,
    build_query,
    time,
    to_int_sql,
)

_LATEST_ENRICHED_CTES = (*LATEST_ROW_CTES, *build_enrichment_ctes("latest"))

_OPPORTUNITY_CTES = (
    *_LATEST_ENRICHED_CTES,
    """opportunities AS (
        SELECT cd_cpf_cnpj_cliente, nome_cliente, cd_cpf_cnpj_consultor, data_base, faixa_maximo, faixa_alvo,
            criterio_proximo, maior_progresso_pct,
            CASE criterio_proximo WHEN 'CASH_IN' THEN threshold_cash_in WHEN 'SPENDING' THEN threshold_spending
                WHEN 'SALDO_MEDIO' THEN thereshold_saldo_medio WHEN 'CONTA_GLOBAL' THEN threshold_conta_global
                ELSE 0 END AS target,
            CASE criterio_proximo WHEN 'CASH_IN' THEN gap_cash_in WHEN 'SPENDING' THEN gap_spending
                WHEN 'SALDO_MEDIO' THEN gap_saldo_medio WHEN 'CONTA_GLOBAL' THEN gap_conta_global ELSE 0 END AS gap
        FROM latest_enriched)""",
)

NEXT_TIER_OPPORTUNITIES = build_query("SELECT * FROM opportunities", _OPPORTUNITY_CTES)

CONSULTANT_WORKLIST = build_query(
    """
    SELECT cd_cpf_cnpj_consultor,
        CAST(row_number() OVER (own ORDER BY maior_progresso_pct DESC, gap, cd_cpf_cnpj_cliente) AS INTEGER)
            AS position,
        count(*) OVER own AS candidates, cd_cpf_cnpj_cliente, faixa_alvo, criterio_proximo, maior_progresso_pct, gap
    FROM opportunities WHERE cd_cpf_cnpj_consultor IS NOT NULL AND gap > 0
    WINDOW own AS (PARTITION BY cd_cpf_cnpj_consultor) QUALIFY position <= 10""",
    _OPPORTUNITY_CTES,
)

PARTNER_PORTFOLIO_TOTALS = build_query(
    """
    SELECT CASE grouping(cd_cpf_cnpj_parceiro, cd_cpf_cnpj_consultor)
            WHEN 0 THEN 'consultant' WHEN 1 THEN 'partner' ELSE 'all' END AS level,
        cd_cpf_cnpj_parceiro, cd_cpf_cnpj_consultor, count(*) AS clients,
        count(*) FILTER (faixa_alvo = 'MAX') AS top_tier,
        count(*) FILTER (status_cartao = 'ATIVOU CREDITO - UTILIZANDO') AS credit_users,
        count(*) FILTER (status_maq = 'ATIVA - TRANSACIONANDO') AS terminal_users,
        count(*) FILTER (status_bolcbob = 'ATIVO - UTILIZANDO') AS billing_users,
        coalesce(sum(total_tpv), 0) AS total_tpv, coalesce(sum(n_previsao_comiss), 0) AS previsao_comiss
    FROM latest_enriched GROUP BY ROLLUP (cd_cpf_cnpj_parceiro, cd_cpf_cnpj_consultor)""",
    _LATEST_ENRICHED_CTES,
)

TERMINAL_QUALIFICATION = build_query(
    """
    SELECT cd_cpf_cnpj_cliente, nome_cliente, CAST(t_dt_install_maq AS DATE) AS dt_install_maq,
        n_tpv_m0 AS tpv_m0, n_tpv_m1 AS tpv_m1, n_tpv_m2 AS tpv_m2, count(*) OVER () AS total
    FROM latest_enriched
    WHERE tipo_pessoa = 'PJ' AND status_cc = 'LIBERADA' AND t_dt_cancelamento_maq IS NULL
        AND t_dt_install_maq >= DATE '2026-01-01' AND n_tpv_m0 >= 5000 AND n_tpv_m1 < 5000 AND n_tpv_m2 < 5000""",
    _LATEST_ENRICHED_CTES,
)

LINKED_CLIENT_GROUPS = build_query(
    f"""
    SELECT cd_cpf_cnpj_cliente, group_id, count(*) OVER same AS group_size,
        sum({number("tpv_m0")} + {number("tpv_m1")} + {number("tpv_m2")}) OVER same AS group_tpv
    FROM latest JOIN (SELECT client, min(origin) AS group_id FROM reached GROUP BY client)
        ON client = cd_cpf_cnpj_cliente
    WINDOW same AS (PARTITION BY group_id)""",
    LATEST_ROW_CTES,
    (
        f"""contacts AS MATERIALIZED (
            SELECT cd_cpf_cnpj_cliente AS client, unnest([
                if(length({digits("telefone_master")}) >= 10, {digits("telefone_master")}, NULL),
                if(contains(email, '@'), lower(email), NULL)]) AS contact
            FROM latest)""",
        """reached AS (
            SELECT client, client AS origin FROM contacts
            UNION
            SELECT b.client, origin FROM reached JOIN contacts a USING (client) JOIN contacts b USING (contact)
            WHERE origin < b.client)""",
    ),
)

_MONTH_END_CTES = (
    *CLEANED_CTES,
    f"""closing AS (
        SELECT *, CAST(date_trunc('month', {time("data_base")}) AS DATE) AS month_start FROM cleaned
        WHERE cd_cpf_cnpj_cliente IS NOT NULL AND month_start IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY cd_cpf_cnpj_cliente, month_start ORDER BY {NEWEST_FIRST}) = 1)""",
    *build_enrichment_ctes("closing"),
    f"""month_end AS (
        SELECT cd_cpf_cnpj_cliente, month_start, data_base, cd_cpf_cnpj_parceiro,
            {render_per_column("n_@ AS @", ("vl_cash_in_mtd", "vl_spending_total_mtd", "vl_saldo_medio_mensalizado", "tpv_m0"))},
            faixa_maximo, {number("fl_qualificado_comiss")} = 1 AS qualified
        FROM closing_enriched)""",
)

CLIENT_MONTH_END = build_query("SELECT * FROM month_end", _MONTH_END_CTES)

AUDIT_COMMISSION_TIERS = build_query(
    f"""
    SELECT cd_cpf_cnpj_cliente, month_start, ['CASH_IN', 'SPENDING', 'SALDO_MEDIO', 'CONTA_GLOBAL'][n] AS criterion,
        data_base, cd_cpf_cnpj_parceiro, amounts[n] AS amount, stated[n] AS stated_tier,
        CAST(earned[n] AS INTEGER) AS earned_tier, if(stated[n] < earned[n], 'UNDERSTATED', 'OVERSTATED') AS finding,
        faixa_maximo, {to_int_sql("greatest(earned[1], earned[3], earned[4], n_faixa_domicilio)")} AS earned_maximo
    FROM tiers, range(1, 5) criteria(n) WHERE stated[n] <> earned[n]""",
    _MONTH_END_CTES,
    (
        """tiers AS (
            SELECT *, [n_faixa_cash_in, n_faixa_spending, n_faixa_saldo_medio, n_faixa_cash_in_global] AS stated,
                [n_vl_cash_in_mtd, n_vl_spending_total_mtd, n_vl_saldo_medio_mensalizado, n_vl_cash_in_conta_global_mtd]
                    AS amounts,
                [len([t FOR t IN [6000, 15000, 30000, 50000] IF n_vl_cash_in_mtd >= t]),
                    len([t FOR t IN [5000, 8000, 11000, 15000] IF n_vl_spending_total_mtd >= t]),
                    len([t FOR t IN [1000, 2000, 4000, 8000] IF n_vl_saldo_medio_mensalizado >= t]),
                    len([t FOR t IN [5000, 10000, 20000, 30000] IF n_vl_cash_in_conta_global_mtd >= t])] AS earned
            FROM closing_enriched)""",
    ),
)

MONTHLY_PARTNER_TREND = build_query(
    """
    SELECT t.*, p.clients AS previous_clients, p.cash_in AS previous_cash_in
    FROM trend t LEFT JOIN trend p ON p.cd_cpf_cnpj_parceiro IS NOT DISTINCT FROM t.cd_cpf_cnpj_parceiro
        AND p.month_start + INTERVAL 1 MONTH = t.month_start""",
    _MONTH_END_CTES,
    (
        """trend AS (
            SELECT cd_cpf_cnpj_parceiro, month_start, count(*) AS clients,
                count(*) FILTER (qualified) AS qualified_clients, count(*) FILTER (month_start = debut) AS new_clients,
                sum(vl_cash_in_mtd) AS cash_in, sum(tpv_m0) AS volume
            FROM month_end
            JOIN (SELECT cd_cpf_cnpj_cliente, min(month_start) AS debut FROM month_end GROUP BY ALL)
                USING (cd_cpf_cnpj_cliente)
            GROUP BY ALL)""",
    ),
)

_STATUS_COLUMNS = ("status_cartao", "status_maq", "status_bolcbob", "faixa_alvo")

STATUS_TRANSITIONS = build_query(
    f"""
    SELECT *, count(*) AS clients, count(*) / sum(count(*)) OVER (PARTITION BY field_name, month_start, from_value)
        AS share
    FROM (
        SELECT unnest({name_list_sql(_STATUS_COLUMNS)}) AS field_name, b.month_start,
            unnest([{render_per_column("a.@", _STATUS_COLUMNS)}]) AS from_value, unnest([{render_per_column("b.@", _STATUS_COLUMNS)}]) AS to_value
        FROM closing_enriched a JOIN closing_enriched b
            ON b.cd_cpf_cnpj_cliente = a.cd_cpf_cnpj_cliente AND b.month_start = a.month_start + INTERVAL 1 MONTH)
    GROUP BY field_name, month_start, from_value, to_value""",
    _MONTH_END_CTES,
)

PRODUCT_VINTAGES = build_query(
    f"""
    SELECT product, CAST(date_trunc('month', began) AS DATE) AS vintage, month_start,
        CAST(date_diff('month', vintage, month_start) AS INTEGER) AS age_months, count(*) AS clients,
        count(*) FILTER (active) AS active_clients, active_clients / clients AS active_share, sum(amount) AS volume
    FROM (
        SELECT 'terminal' AS product, month_start, {time("dt_install_maq")} AS began, {number("tpv_m0")} AS amount,
            status_maq = 'ATIVA - TRANSACIONANDO' AS active
        FROM closing_enriched
        UNION ALL
        SELECT 'billing', month_start, {time("dt_prim_liq_bolcob")}, {number("vl_bolcob_liq_mtd")},
            status_bolcbob = 'ATIVO - UTILIZANDO'
        FROM closing_enriched)
    WHERE vintage <= month_start GROUP BY product, vintage, month_start""",
    _MONTH_END_CTES,
)
