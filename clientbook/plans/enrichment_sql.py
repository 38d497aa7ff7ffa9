"""Reference SQL for the enrichment queries."""

from __future__ import annotations

from clientbook.layout import DERIVED_COLUMNS, DERIVED_SCHEMA, REPORT_COLUMNS
from clientbook.plans.sql_parts import (
    CLEANED_CTES,
    day,
    render_per_column,
    money,
    name_list_sql,
    number,
    packed,
    build_query,
    time,
    to_int_sql,
)

_NUMBERS = """
    tpv_m0 tpv_m1 tpv_m2 limite_cartao limite_alocado_cartao_cdb vl_spending_total_mtd fl_elegivel_venda_c6pay
    c6pay_ativa_30 fl_bolcob_cadastrado qtd_bolcob_liq_mtd vl_bolcob_emtd_mtd vl_bolcob_liq_mtd faixa_cash_in
    faixa_domicilio faixa_saldo_medio faixa_spending faixa_cash_in_global vl_cash_in_mtd vl_saldo_medio_mensalizado
    vl_cash_in_conta_global_mtd ja_pago_comiss previsao_comiss
""".split()
_DATES = """
    data_base dt_fundacao_empresa dt_entrega_cartao dt_ativ_cartao_cred dt_install_maq dt_ativacao_pay
    dt_cancelamento_maq dt_ult_trans_pay dt_prim_liq_bolcob dt_ult_emissao_bolcob dt_conta_criada_global
""".split()

_CARD_CLASS = """CASE
    WHEN n_limite_cartao > 0 AND t_dt_ativ_cartao_cred IS NOT NULL THEN if(n_vl_spending_total_mtd > 0, 8, 9)
    WHEN n_limite_cartao > 0 THEN if(n_vl_spending_total_mtd > 0, 6, 4) + if(n_limite_alocado_cartao_cdb > 0, 1, 0)
    WHEN t_dt_ativ_cartao_cred IS NOT NULL THEN 10
    WHEN t_dt_entrega_cartao IS NOT NULL THEN if(n_vl_spending_total_mtd > 0, 2, 3)
    WHEN n_limite_alocado_cartao_cdb > 0 OR n_vl_spending_total_mtd > 0 THEN 10
    ELSE 1 END"""

# Encode one letter per flag: eligible, installed, active, recent, cancelled and volume. Uppercase means true.
_TERMINAL_FLAGS = """
    if(n_fl_elegivel_venda_c6pay = 1, 'E', 'e') || if(t_dt_install_maq IS NULL, 'i', 'I')
    || if(t_dt_ativacao_pay IS NULL, 'a', 'A') || if(n_c6pay_ativa_30 = 1, 'R', 'r')
    || if(t_dt_cancelamento_maq IS NULL, 'c', 'C') || if(total_tpv > 0, 'V', 'v')"""
_TERMINAL_CLASS = """CASE
    WHEN status_proposta_sf_pay = 'EM ANALISE C6 | AGUARDANDO APROVACAO DO CLIENTE' THEN 1
    WHEN facts LIKE '_IA_CV' THEN 2 WHEN facts LIKE '_Ia_Cv' THEN 3 WHEN facts LIKE '_Ia_cV' THEN 4
    WHEN facts LIKE '_IArcV' THEN 5 WHEN facts LIKE '_IARcV' THEN 6 WHEN facts LIKE '_Iarc_' THEN 7
    WHEN facts LIKE 'Eiarc_' THEN 8 WHEN facts = 'eiarcv' THEN 9 ELSE 10 END"""

_BILLING_CLASS = """CASE
    WHEN n_fl_bolcob_cadastrado <> 1 THEN 1 WHEN t_dt_prim_liq_bolcob IS NULL THEN 2
    WHEN n_qtd_bolcob_liq_mtd <= 0 THEN 3 ELSE 4 END"""

_STATUS_AND_INSIGHT_EXPRS = """
    ['NAO POSSUI CARTAO', 'DEBITO - UTILIZANDO', 'DEBITO - NAO UTILIZANDO',
     'NAO ATIVOU CREDITO - NAO UTILIZA CARTAO (SEM CDB)', 'NAO ATIVOU CREDITO - NAO UTILIZA CARTAO (COM CDB)',
     'NAO ATIVOU CREDITO - UTILIZA DEBITO (SEM CDB)', 'NAO ATIVOU CREDITO - UTILIZA DEBITO (COM CDB)',
     'ATIVOU CREDITO - UTILIZANDO', 'ATIVOU CREDITO - NAO UTILIZANDO', 'VALIDAR'][card] AS status_cartao,
    ['PEDIDO EM ANALISE', 'CANCELADA - COM TPV', 'CANCELADA', 'INSTALADA - COM TPV SEM ATIVAR', 'ATIVA - INATIVA 30D',
     'ATIVA - TRANSACIONANDO', 'INSTALADA - NAO ATIVADA', 'ELEGIVEL - SEM VENDA', 'NAO ELEGIVEL',
     'VERIFICAR'][terminal] AS status_maq,
    ['SEM BOLETO CADASTRADO', 'BOLETO CADASTRADO - NUNCA EMITIDO', 'BOLETO EMITIDO MAS NAO LIQUIDADO',
     'ATIVO - UTILIZANDO'][billing] AS status_bolcbob,
    format(['Cliente sem cartão C6.',
     'Cartão de débito entregue em {3}, utilizando {2} no mês.',
     'Cartão de débito entregue em {3}, sem uso no mês.',
     'Possui limite de {0} mas não ativou o crédito. Sem CDB.',
     'Possui limite de {0} e CDB alocado de {1} mas não ativou o crédito.',
     'Limite de {0} disponível, usando débito ({2} no mês). Oportunidade: ativar crédito.',
     'Limite de {0} + CDB ({1}), usando débito ({2} no mês). Oportunidade: ativar crédito.',
     'Crédito ativo (limite {0}), spending de {2} no mês.',
     'Crédito ativo (limite {0}) desde {4}, sem spending no mês.',
     'Validar situação do cartão.'][card],
     m_limite_cartao, m_limite_alocado_cartao_cdb, m_vl_spending_total_mtd, d_dt_entrega_cartao,
     d_dt_ativ_cartao_cred) AS insight_cartao,
    format(['Proposta em análise C6 / aguardando aprovação do cliente.',
     'Maquininha cancelada em {2} com TPV acumulado de {3}. Verificar reativação.',
     'Maquininha instalada em {0} e cancelada em {2} sem uso.',
     'Maquininha instalada em {0} com TPV de {3} mas ainda não ativada.',
     'Maquininha ativa desde {1}, sem transações nos últimos 30 dias. Última: {4}.',
     'Maquininha ativa (desde {1}): TPV M0 {5} | M1 {6} | M2 {7}.',
     'Maquininha instalada em {0}, aguardando ativação.',
     'Elegível para C6 Pay.',
     'Cliente não elegível para C6 Pay.',
     'Verificar situação da maquininha.'][terminal],
     d_dt_install_maq, d_dt_ativacao_pay, d_dt_cancelamento_maq, m_total_tpv,
     coalesce(nullif(d_dt_ult_trans_pay, ''), 'não registrada'), m_tpv_m0, m_tpv_m1, m_tpv_m2) AS insight_maq,
    format([if(t_dt_prim_liq_bolcob IS NULL, 'Sem boleto cadastrado.{0}',
        'Verificar: boleto não cadastrado mas com histórico de liquidação.{0}' || if(is_old, '.', '')),
     'Boleto cadastrado mas nunca emitido.{0}',
     'Boleto emitido (última emissão: {1}) sem liquidação no mês.',
     'Boleto ativo: {2} emitido(s) ({3}) e {4} liquidado(s) ({5}) no mês. Última emissão: {1}.'][billing],
     if(is_old, ' CNPJ com mais de 1 ano de fundação', ''), d_dt_ult_emissao_bolcob,
     coalesce(qtd_bolcob_emtd_mtd, '0'), m_vl_bolcob_emtd_mtd,
     coalesce(qtd_bolcob_liq_mtd, '0'), m_vl_bolcob_liq_mtd) AS insight_bolcob,
    CASE WHEN coalesce(chaves_pix_forte, '-') IN ('-', '''-')
        THEN 'Sem chave PIX cadastrada. Incentivar cadastro da chave CNPJ.'
        ELSE 'Chave(s) PIX cadastrada(s): ' || chaves_pix_forte || '. '
            || if(chaves_pix_forte ILIKE '%cnpj%', 'Chave forte ativa.', 'Sem chave CNPJ — incentivar cadastro.')
        END AS insight_pix_forte,
    if(t_dt_conta_criada_global IS NULL, 'Sem Conta Global.', 'Possui Conta Global.') AS insight_conta_global,
    'Status: ' || replace(CASE
        WHEN n_ja_pago_comiss = 0 AND n_previsao_comiss = 0
            THEN 'A|Nunca qualificou — cliente nunca recebeu comissão e não há nenhuma prevista.'
        WHEN n_ja_pago_comiss = 0 AND n_previsao_comiss > 0
            THEN 'B|Primeira qualificação — cliente ainda não recebeu comissão, mas há uma prevista.'
        WHEN n_ja_pago_comiss > 0 AND n_previsao_comiss > 0
            THEN 'C|Qualificação recorrente — cliente já recebeu comissões anteriores e tem uma nova prevista.'
        WHEN n_ja_pago_comiss > 0 AND n_previsao_comiss = 0 AND faixa_alvo = 'MAX'
            THEN 'D|Topo atingido — cliente já recebeu comissões e atingiu a faixa máxima.'
        WHEN n_ja_pago_comiss > 0 AND n_previsao_comiss = 0
            THEN 'E|Perdeu qualificação — cliente já recebeu comissões, mas não há nova prevista '
                || 'e não atingiu o nível máximo.'
        ELSE '-|Não classificado.' END, '|', chr(10) || 'Descrição: ') AS status_qualificacao"""


def _tier_criterion_sql(
    name: str, threshold_col: str, thresholds: str, tier_col: str, value_col: str | None
) -> str:
    threshold_expr = f"CAST(if(faixa_maximo BETWEEN 0 AND 3, [{thresholds}][faixa_maximo + 1], 0) AS DOUBLE) AS {threshold_col}"
    is_met = f"faixa_alvo = 'MAX' OR n_{tier_col} >= faixa_maximo + 1"
    if value_col is None:
        return f"{threshold_expr}, CAST(if({is_met}, 0, NULL) AS DOUBLE) AS gap_{name}"
    return f"""{threshold_expr}, if({is_met}, 0, greatest({threshold_col} - n_{value_col}, 0)) AS gap_{name},
        if(gap_{name} = 0 OR {threshold_col} = 0, 1, 1 - gap_{name} / {threshold_col}) AS pct_{name}"""


_TIER_CRITERIA_EXPRS = ", ".join(
    _tier_criterion_sql(*criterion)
    for criterion in (
        (
            "cash_in",
            "threshold_cash_in",
            "6000, 15000, 30000, 50000",
            "faixa_cash_in",
            "vl_cash_in_mtd",
        ),
        (
            "spending",
            "threshold_spending",
            "5000, 8000, 11000, 15000",
            "faixa_spending",
            "vl_spending_total_mtd",
        ),
        (
            "saldo_medio",
            "thereshold_saldo_medio",
            "1000, 2000, 4000, 8000",
            "faixa_saldo_medio",
            "vl_saldo_medio_mensalizado",
        ),
        (
            "conta_global",
            "threshold_conta_global",
            "5000, 10000, 20000, 30000",
            "faixa_cash_in_global",
            "vl_cash_in_conta_global_mtd",
        ),
        (
            "domicilio",
            "threshold_domicilio",
            "5000, 12000, 18000, 25000",
            "faixa_domicilio",
            None,
        ),
    )
)


def build_enrichment_ctes(source: str) -> tuple[str, ...]:
    """Build CTEs that add the derived columns to the cleaned rows of `source`, ending in `<source>_enriched`.

    Column prefixes: n_ is a parsed number, m_ formatted currency, t_ a parsed timestamp and d_ a formatted date.
    """
    return (
        f"""{source}_parsed AS (
            SELECT *, {render_per_column(f"{number('@')} AS n_@, {money('n_@')} AS m_@", _NUMBERS)},
                {render_per_column(f"{time('@')} AS t_@, {day('t_@')} AS d_@", _DATES)}
            FROM {source})""",
        f"""{source}_classed AS (
            SELECT *, n_tpv_m0 + n_tpv_m1 + n_tpv_m2 AS total_tpv, {money("total_tpv")} AS m_total_tpv,
                {_CARD_CLASS} AS card, {_TERMINAL_FLAGS} AS facts, {_TERMINAL_CLASS} AS terminal,
                {_BILLING_CLASS} AS billing, t_data_base >= t_dt_fundacao_empresa + INTERVAL 366 DAY AS is_old,
                {to_int_sql("greatest(n_faixa_cash_in, n_faixa_domicilio, n_faixa_saldo_medio, n_faixa_cash_in_global)")}
                    AS faixa_maximo,
                if(faixa_maximo >= 4, 'MAX', CAST(faixa_maximo + 1 AS VARCHAR)) AS faixa_alvo
            FROM {source}_parsed)""",
        f"{source}_worded AS (SELECT *, {_STATUS_AND_INSIGHT_EXPRS}, {_TIER_CRITERIA_EXPRS} FROM {source}_classed)",
        f"""{source}_enriched AS (
            SELECT *,
                [{render_per_column("if(pct_@ >= 1, 0, pct_@)", ("cash_in", "spending", "saldo_medio", "conta_global"))}] AS shares,
                if(faixa_alvo = 'MAX', 1, list_max(shares)) AS maior_progresso_pct,
                if(faixa_alvo = 'MAX', 'MAX', ['CASH_IN', 'SPENDING', 'SALDO_MEDIO', 'CONTA_GLOBAL'][
                    list_position(shares, list_max(shares))]) AS criterio_proximo
            FROM {source}_worded)""",
    )


def _build_enrichment_query(*columns: str) -> str:
    body = f"SELECT etl_job_id, row_no, {', '.join(columns)} FROM cleaned_enriched"
    return build_query(body, CLEANED_CTES, build_enrichment_ctes("cleaned"))


ENRICH_PORTFOLIO = _build_enrichment_query(
    f"{packed()} AS source_cells", *DERIVED_COLUMNS
)
TOTAL_VOLUME = _build_enrichment_query("total_tpv")
CARD_STATUS = _build_enrichment_query("status_cartao")
TERMINAL_STATUS = _build_enrichment_query("status_maq")
BILLING_STATUS = _build_enrichment_query("status_bolcbob")
CARD_INSIGHT = _build_enrichment_query("insight_cartao")
TERMINAL_INSIGHT = _build_enrichment_query("insight_maq")
BILLING_INSIGHT = _build_enrichment_query("insight_bolcob")
ACCOUNT_INSIGHTS = _build_enrichment_query("insight_pix_forte", "insight_conta_global")
TIER_TARGETS = _build_enrichment_query(
    *(name for name in DERIVED_COLUMNS if name.startswith(("faixa_", "th")))
)
TIER_GAPS = _build_enrichment_query(
    *(name for name in DERIVED_COLUMNS if name.startswith(("gap_", "pct_")))
)
NEAREST_CRITERION = _build_enrichment_query("maior_progresso_pct", "criterio_proximo")
QUALIFICATION_STATUS = _build_enrichment_query("status_qualificacao")

COMMISSION_FLAGS = _build_enrichment_query(
    "if(n_ja_pago_comiss > 0, 'SIM', 'Não') AS ja_recebeu_comissao",
    "if(n_previsao_comiss > 0, 'SIM', 'NÃO') AS comissao_prox_mes",
)

ACCOUNT_AGE = _build_enrichment_query(
    f"CAST(CAST(t_data_base AS DATE) - CAST({time('dt_conta_criada')} AS DATE) AS INTEGER) AS dias_desde_abertura",
    "dias_desde_abertura - 60 AS m2_dias_faltantes",
)

_NUMERIC_COLUMNS = [name for name, dtype in DERIVED_SCHEMA.items() if dtype != "string"]

EXPORT_REPORT = build_query(
    f"""
    SELECT CAST(list_position({name_list_sql(REPORT_COLUMNS)}, name) AS INTEGER) AS position,
        CASE WHEN starts_with(name, 'pct_') THEN '%' || upper(name[4:])
            WHEN name = 'maior_progresso_pct' THEN 'MAIOR_PROGRESSO%'
            WHEN name = 'insight_pix_forte' THEN 'INSIGHT_PIX FORTE'
            WHEN name = 'status_qualificacao' THEN 'STATUS_QUALIFICAÇÃO'
            ELSE upper(name) END AS header,
        count(place) AS row_count, count(cell) AS filled,
        CASE WHEN name NOT IN {name_list_sql(_NUMERIC_COLUMNS)}
            THEN CAST(coalesce(sum(length(cell)), 0) AS BIGINT) END AS total_chars
    FROM (SELECT unnest({name_list_sql(REPORT_COLUMNS)}) AS name)
    LEFT JOIN (
        SELECT row_no AS place, unnest({name_list_sql(REPORT_COLUMNS)}) AS name,
            unnest([{render_per_column("CAST(@ AS VARCHAR)", REPORT_COLUMNS)}]) AS cell
        FROM cleaned_enriched) USING (name)
    GROUP BY name""",
    CLEANED_CTES,
    build_enrichment_ctes("cleaned"),
)
