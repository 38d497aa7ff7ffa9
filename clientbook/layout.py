"""The client report schema: 80 source columns sent by the bank and 28 derived columns."""

from __future__ import annotations

from collections.abc import Mapping

# A schema is an ordered mapping from column name to Spark SQL type.
Schema = Mapping[str, str]

CLIENT_ID = "cd_cpf_cnpj_cliente"
PARTNER_ID = "cd_cpf_cnpj_parceiro"
CONSULTANT_ID = "cd_cpf_cnpj_consultor"
TAX_ID_COLUMNS = (CLIENT_ID, PARTNER_ID, CONSULTANT_ID)

# The digits-only client id, stored alongside the original because legacy ids still contain punctuation.
ID_DIGITS = "id_digits"

# The as-of date of a row, which serves as its version.
REPORT_DATE = "data_base"

JOB_ID = "etl_job_id"
ROW_KEY = (JOB_ID, "row_no")


def texts(*names: str) -> dict[str, str]:
    """Build a schema in which every column is a string."""
    return dict.fromkeys(names, "string")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string that Spark's readers accept."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


# The columns of the bank's client sheet, in sheet order.
SOURCE_COLUMNS = tuple("""
    data_base cd_cpf_cnpj_cliente nome_cliente tipo_pessoa cd_cpf_cnpj_parceiro nome_parceiro
    cd_cpf_cnpj_consultor nome_consultor uf cidade bairro telefone telefone_master email
    dt_fundacao_empresa ramo_atuacao

    num_conta limite_conta dt_conta_criada dt_encer_cc status_cc conta_ativa_90d chaves_pix_forte
    vl_cash_in_mtd

    limite_cartao limite_alocado_cartao_cdb dt_entrega_cartao dt_ativ_cartao_cred
    vl_spending_total_mtd status_pagamento_fatura

    fl_propensao_c6pay tpv_c6pay_potencial fl_elegivel_venda_c6pay status_proposta_sf_pay
    dt_aprovacao_pay dt_install_maq dt_ativacao_pay c6pay_ativa_30 dt_cancelamento_maq
    dt_ult_trans_pay recebimento banco_domicilio tpv_m2 tpv_m1 tpv_m0 faixa_tpv_prometido

    fl_propensao_bolcob tpv_bolcob_potencial fl_bolcob_cadastrado dt_prim_liq_bolcob
    dt_ult_emissao_bolcob qtd_bolcob_emtd_mtd vl_bolcob_emtd_mtd qtd_bolcob_liq_mtd
    vl_bolcob_liq_mtd

    volume_antecipado agenda_disponivel taxa_antecipacao vl_saldo_medio_mensalizado
    dt_conta_criada_global vl_cash_in_conta_global_mtd

    fl_cash_in_puro fl_cash_in_boleto fl_cash_in_setup fl_cash_in_setup_pix_cnpj
    fl_cash_in_setup_cdb_cartao fl_cash_in_setup_pagamentos fl_cash_in_setup_deb_auto

    mes_ref_comiss fl_qualificado_comiss faixa_cash_in faixa_domicilio faixa_saldo_medio
    faixa_spending faixa_cash_in_global criterios_atingidos_comiss apuracao_comiss multiplicador
    ja_pago_comiss previsao_comiss
    """.split())

# The source columns that hold a monetary amount or a rate.
AMOUNT_COLUMNS = tuple("""
    limite_conta vl_cash_in_mtd limite_cartao limite_alocado_cartao_cdb vl_spending_total_mtd
    tpv_c6pay_potencial tpv_m2 tpv_m1 tpv_m0 tpv_bolcob_potencial vl_bolcob_emtd_mtd
    vl_bolcob_liq_mtd volume_antecipado agenda_disponivel taxa_antecipacao
    vl_saldo_medio_mensalizado vl_cash_in_conta_global_mtd apuracao_comiss multiplicador
    ja_pago_comiss previsao_comiss
    """.split())

DATE_COLUMNS = (
    REPORT_DATE,
    *(name for name in SOURCE_COLUMNS if name.startswith("dt_")),
)

# The source columns a workbook must have for its derived columns to be meaningful.
REQUIRED_COLUMNS = tuple("""
    faixa_cash_in faixa_domicilio faixa_saldo_medio faixa_spending faixa_cash_in_global
    vl_cash_in_mtd vl_spending_total_mtd vl_saldo_medio_mensalizado vl_cash_in_conta_global_mtd
    tpv_m0 tpv_m1 tpv_m2 fl_elegivel_venda_c6pay dt_install_maq dt_ativacao_pay c6pay_ativa_30
    fl_bolcob_cadastrado dt_prim_liq_bolcob tpv_bolcob_potencial dt_entrega_cartao
    dt_ativ_cartao_cred limite_cartao limite_alocado_cartao_cdb chaves_pix_forte
    dt_conta_criada_global
    """.split())

SOURCE_SCHEMA = texts(*SOURCE_COLUMNS)

# The derived columns, in report order. Downstream consumers rely on the spellings
# "status_bolcbob" and "thereshold_saldo_medio".
DERIVED_SCHEMA = {
    "total_tpv": "double",
    "status_cartao": "string",
    "status_maq": "string",
    "status_bolcbob": "string",
    "insight_cartao": "string",
    "insight_maq": "string",
    "insight_bolcob": "string",
    "insight_pix_forte": "string",
    "insight_conta_global": "string",
    "faixa_maximo": "int",
    "faixa_alvo": "string",
    "threshold_cash_in": "double",
    "threshold_spending": "double",
    "thereshold_saldo_medio": "double",
    "threshold_conta_global": "double",
    "threshold_domicilio": "double",
    "gap_cash_in": "double",
    "gap_spending": "double",
    "gap_saldo_medio": "double",
    "gap_conta_global": "double",
    "gap_domicilio": "double",
    "pct_cash_in": "double",
    "pct_spending": "double",
    "pct_saldo_medio": "double",
    "pct_conta_global": "double",
    "maior_progresso_pct": "double",
    "criterio_proximo": "string",
    "status_qualificacao": "string",
}
DERIVED_COLUMNS = tuple(DERIVED_SCHEMA)

REPORT_SCHEMA = SOURCE_SCHEMA | DERIVED_SCHEMA
REPORT_COLUMNS = tuple(REPORT_SCHEMA)

# Lineage columns: a row's load, its row number in the sheet and the load timestamp.
STAMP_SCHEMA = {JOB_ID: "string", "row_no": "bigint", "loaded_at": "timestamp_ntz"}
STAMP_COLUMNS = tuple(STAMP_SCHEMA)

# The fields tracked in the change log: everything except a row's key and version.
SOURCE_FIELDS = tuple(
    name for name in SOURCE_COLUMNS if name not in (CLIENT_ID, REPORT_DATE)
)
REPORT_FIELDS = SOURCE_FIELDS + DERIVED_COLUMNS

# The company fields retained from the public registry.
REGISTRY_FIELDS = tuple("""
    razao_social nome_fantasia situacao_cadastral descricao_situacao cnae_fiscal cnae_descricao
    natureza_juridica capital_social porte uf municipio email data_inicio_ativ
    """.split())

EVENT_SCHEMA = {
    **texts("documento", JOB_ID, "file_id", REPORT_DATE, "change_type"),
    **texts("field_name", "old_value", "new_value"),
    "changed_at": "timestamp_ntz",
}
