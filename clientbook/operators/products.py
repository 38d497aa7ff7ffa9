"""Classify each client's product usage into a status and an insight message for the sales team.

Each product has a decision table. The first class whose facts all match applies, and facts that a
class doesn't list are ignored. The wording of statuses and messages is fixed by the report.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientbook.functions.display import format_day, format_money
from clientbook.layout import REPORT_DATE
from clientbook.operators.columns import first_match
from clientbook.operators.rules import RuleSet, date, has_date, number, sentence, text


class UsageClass(NamedTuple):
    facts: Mapping[str, bool]
    status: str
    sentence: str


# Statuses used in other modules' aggregations.
CREDIT_IN_USE = "ATIVOU CREDITO - UTILIZANDO"
TERMINAL_IDLE = "ATIVA - INATIVA 30D"
TERMINAL_IN_USE = "ATIVA - TRANSACIONANDO"
BILLING_IN_USE = "ATIVO - UTILIZANDO"

CARD_CLASSES = (
    UsageClass(
        dict(credit=False, deposit=False, delivered=False, active=False, spends=False),
        "NAO POSSUI CARTAO",
        "Cliente sem cartão C6.",
    ),
    UsageClass(
        dict(credit=False, delivered=True, active=False, spends=True),
        "DEBITO - UTILIZANDO",
        "Cartão de débito entregue em {dt_entrega_cartao:day}, utilizando {vl_spending_total_mtd:money} no mês.",
    ),
    UsageClass(
        dict(credit=False, delivered=True, active=False, spends=False),
        "DEBITO - NAO UTILIZANDO",
        "Cartão de débito entregue em {dt_entrega_cartao:day}, sem uso no mês.",
    ),
    UsageClass(
        dict(credit=True, deposit=False, active=False, spends=False),
        "NAO ATIVOU CREDITO - NAO UTILIZA CARTAO (SEM CDB)",
        "Possui limite de {limite_cartao:money} mas não ativou o crédito. Sem CDB.",
    ),
    UsageClass(
        dict(credit=True, deposit=True, active=False, spends=False),
        "NAO ATIVOU CREDITO - NAO UTILIZA CARTAO (COM CDB)",
        "Possui limite de {limite_cartao:money} e CDB alocado de {limite_alocado_cartao_cdb:money} "
        "mas não ativou o crédito.",
    ),
    UsageClass(
        dict(credit=True, deposit=False, active=False, spends=True),
        "NAO ATIVOU CREDITO - UTILIZA DEBITO (SEM CDB)",
        "Limite de {limite_cartao:money} disponível, usando débito ({vl_spending_total_mtd:money} no mês). "
        "Oportunidade: ativar crédito.",
    ),
    UsageClass(
        dict(credit=True, deposit=True, active=False, spends=True),
        "NAO ATIVOU CREDITO - UTILIZA DEBITO (COM CDB)",
        "Limite de {limite_cartao:money} + CDB ({limite_alocado_cartao_cdb:money}), "
        "usando débito ({vl_spending_total_mtd:money} no mês). Oportunidade: ativar crédito.",
    ),
    UsageClass(
        dict(credit=True, active=True, spends=True),
        CREDIT_IN_USE,
        "Crédito ativo (limite {limite_cartao:money}), spending de {vl_spending_total_mtd:money} no mês.",
    ),
    UsageClass(
        dict(credit=True, active=True, spends=False),
        "ATIVOU CREDITO - NAO UTILIZANDO",
        "Crédito ativo (limite {limite_cartao:money}) desde {dt_ativ_cartao_cred:day}, sem spending no mês.",
    ),
    UsageClass({}, "VALIDAR", "Validar situação do cartão."),
)

TERMINAL_CLASSES = (
    UsageClass(
        dict(under_review=True),
        "PEDIDO EM ANALISE",
        "Proposta em análise C6 / aguardando aprovação do cliente.",
    ),
    UsageClass(
        dict(installed=True, active=True, cancelled=True, volume=True),
        "CANCELADA - COM TPV",
        "Maquininha cancelada em {dt_cancelamento_maq:day} com TPV acumulado de {total}. Verificar reativação.",
    ),
    UsageClass(
        dict(installed=True, active=False, cancelled=True, volume=False),
        "CANCELADA",
        "Maquininha instalada em {dt_install_maq:day} e cancelada em {dt_cancelamento_maq:day} sem uso.",
    ),
    UsageClass(
        dict(installed=True, active=False, cancelled=False, volume=True),
        "INSTALADA - COM TPV SEM ATIVAR",
        "Maquininha instalada em {dt_install_maq:day} com TPV de {total} mas ainda não ativada.",
    ),
    UsageClass(
        dict(installed=True, active=True, recent=False, cancelled=False, volume=True),
        TERMINAL_IDLE,
        "Maquininha ativa desde {dt_ativacao_pay:day}, sem transações nos últimos 30 dias. Última: {last_use}.",
    ),
    UsageClass(
        dict(installed=True, active=True, recent=True, cancelled=False, volume=True),
        TERMINAL_IN_USE,
        "Maquininha ativa (desde {dt_ativacao_pay:day}): "
        "TPV M0 {tpv_m0:money} | M1 {tpv_m1:money} | M2 {tpv_m2:money}.",
    ),
    UsageClass(
        dict(installed=True, active=False, recent=False, cancelled=False),
        "INSTALADA - NAO ATIVADA",
        "Maquininha instalada em {dt_install_maq:day}, aguardando ativação.",
    ),
    UsageClass(
        dict(
            eligible=True, installed=False, active=False, recent=False, cancelled=False
        ),
        "ELEGIVEL - SEM VENDA",
        "Elegível para C6 Pay.",
    ),
    UsageClass(
        dict(
            eligible=False,
            installed=False,
            active=False,
            recent=False,
            cancelled=False,
            volume=False,
        ),
        "NAO ELEGIVEL",
        "Cliente não elegível para C6 Pay.",
    ),
    UsageClass({}, "VERIFICAR", "Verificar situação da maquininha."),
)

BILLING_CLASSES = (
    UsageClass(
        dict(registered=False, settled=True),
        "SEM BOLETO CADASTRADO",
        "Verificar: boleto não cadastrado mas com histórico de liquidação.{age_sentence}",
    ),
    UsageClass(
        dict(registered=False),
        "SEM BOLETO CADASTRADO",
        "Sem boleto cadastrado.{age_note}",
    ),
    UsageClass(
        dict(settled=False),
        "BOLETO CADASTRADO - NUNCA EMITIDO",
        "Boleto cadastrado mas nunca emitido.{age_note}",
    ),
    UsageClass(
        dict(settled_this_month=False),
        "BOLETO EMITIDO MAS NAO LIQUIDADO",
        "Boleto emitido (última emissão: {dt_ult_emissao_bolcob:day}) sem liquidação no mês.",
    ),
    UsageClass(
        {},
        BILLING_IN_USE,
        "Boleto ativo: {qtd_bolcob_emtd_mtd:count} emitido(s) ({vl_bolcob_emtd_mtd:money}) "
        "e {qtd_bolcob_liq_mtd:count} liquidado(s) ({vl_bolcob_liq_mtd:money}) no mês. "
        "Última emissão: {dt_ult_emissao_bolcob:day}.",
    ),
)

# The bank's status value for a pending terminal order.
PROPOSAL_UNDER_REVIEW = "EM ANALISE C6 | AGUARDANDO APROVACAO DO CLIENTE"

# Minimum company age for a billing offer, and the note added for companies that meet it.
OLD_COMPANY_DAYS = 366
OLD_COMPANY_NOTE = "CNPJ com mais de 1 ano de fundação"

# The bank's placeholder values for a client without PIX (instant payment) keys.
NO_KEY_MARKERS = ("-", "'-")

# Insight messages for PIX keys and the global account.
NO_KEY = "Sem chave PIX cadastrada. Incentivar cadastro da chave CNPJ."
COMPANY_KEY = "Chave(s) PIX cadastrada(s): {keys}. Chave forte ativa."
OTHER_KEY = "Chave(s) PIX cadastrada(s): {keys}. Sem chave CNPJ — incentivar cadastro."
GLOBAL_ACCOUNT = "Possui Conta Global."
NO_GLOBAL_ACCOUNT = "Sem Conta Global."


def _classify(
    classes: Sequence[UsageClass], facts: Mapping[str, Column], **template_args: Column
) -> tuple[Column, Column]:
    """Return the status and insight message of the first matching usage class."""
    conditions = [
        reduce(
            operator.and_,
            (facts[name] == expected for name, expected in usage_class.facts.items()),
            F.lit(True),
        )
        for usage_class in classes
    ]
    return (
        first_match(zip(conditions, (usage_class.status for usage_class in classes))),
        first_match(
            zip(
                conditions,
                (
                    sentence(usage_class.sentence, **template_args)
                    for usage_class in classes
                ),
            )
        ),
    )


def _total_volume() -> Column:
    return number("tpv_m0") + number("tpv_m1") + number("tpv_m2")


def _card_layers() -> list[dict[str, Column]]:
    facts = {
        "credit": number("limite_cartao") > 0,
        "deposit": number("limite_alocado_cartao_cdb") > 0,
        "delivered": has_date("dt_entrega_cartao"),
        "active": has_date("dt_ativ_cartao_cred"),
        "spends": number("vl_spending_total_mtd") > 0,
    }
    status, insight = _classify(CARD_CLASSES, facts)
    return [{"status_cartao": status, "insight_cartao": insight}]


def _terminal_layers() -> list[dict[str, Column]]:
    facts = {
        "under_review": text("status_proposta_sf_pay").eqNullSafe(
            PROPOSAL_UNDER_REVIEW
        ),
        "eligible": number("fl_elegivel_venda_c6pay") == 1,
        "installed": has_date("dt_install_maq"),
        "active": has_date("dt_ativacao_pay"),
        "recent": number("c6pay_ativa_30") == 1,
        "cancelled": has_date("dt_cancelamento_maq"),
        "volume": _total_volume() > 0,
    }
    status, insight = _classify(
        TERMINAL_CLASSES,
        facts,
        total=format_money(_total_volume()),
        last_use=format_day(date("dt_ult_trans_pay"), missing="não registrada"),
    )
    return [{"status_maq": status, "insight_maq": insight}]


def _billing_layers() -> list[dict[str, Column]]:
    facts = {
        "registered": number("fl_bolcob_cadastrado") == 1,
        "settled": has_date("dt_prim_liq_bolcob"),
        "settled_this_month": number("qtd_bolcob_liq_mtd") > 0,
    }
    meets_min_age = (
        F.timestamp_diff("DAY", date("dt_fundacao_empresa"), date(REPORT_DATE))
        >= OLD_COMPANY_DAYS
    )
    status, insight = _classify(
        BILLING_CLASSES,
        facts,
        age_note=F.when(meets_min_age, f" {OLD_COMPANY_NOTE}").otherwise(""),
        age_sentence=F.when(meets_min_age, f" {OLD_COMPANY_NOTE}.").otherwise(""),
    )
    return [{"status_bolcbob": status, "insight_bolcob": insight}]


def _account_layers() -> list[dict[str, Column]]:
    pix_keys = text("chaves_pix_forte")
    pix_insight = (
        F.when(pix_keys.isNull() | pix_keys.isin(*NO_KEY_MARKERS), NO_KEY)
        .when(pix_keys.rlike("(?i)CNPJ"), sentence(COMPANY_KEY, keys=pix_keys))
        .otherwise(sentence(OTHER_KEY, keys=pix_keys))
    )
    global_account_insight = F.when(
        has_date("dt_conta_criada_global"), GLOBAL_ACCOUNT
    ).otherwise(NO_GLOBAL_ACCOUNT)
    return [
        {
            "insight_pix_forte": pix_insight,
            "insight_conta_global": global_account_insight,
        }
    ]


# Derives total_tpv, the payment volume of the current month and the previous two.
VOLUME = RuleSet(
    lambda: [{"total_tpv": _total_volume()}], numbers=("tpv_m0", "tpv_m1", "tpv_m2")
)

# Derives status_cartao and insight_cartao.
CARD = RuleSet(
    _card_layers,
    numbers=("limite_cartao", "limite_alocado_cartao_cdb", "vl_spending_total_mtd"),
    dates=("dt_entrega_cartao", "dt_ativ_cartao_cred"),
)

# Derives status_maq and insight_maq.
TERMINAL = RuleSet(
    _terminal_layers,
    numbers=("fl_elegivel_venda_c6pay", "c6pay_ativa_30", *VOLUME.numbers),
    dates=(
        "dt_install_maq",
        "dt_ativacao_pay",
        "dt_cancelamento_maq",
        "dt_ult_trans_pay",
    ),
    texts=("status_proposta_sf_pay",),
)

# Derives status_bolcbob and insight_bolcob.
BILLING = RuleSet(
    _billing_layers,
    numbers=(
        "fl_bolcob_cadastrado",
        "qtd_bolcob_liq_mtd",
        "vl_bolcob_emtd_mtd",
        "vl_bolcob_liq_mtd",
    ),
    dates=(
        REPORT_DATE,
        "dt_fundacao_empresa",
        "dt_prim_liq_bolcob",
        "dt_ult_emissao_bolcob",
    ),
    texts=("qtd_bolcob_emtd_mtd", "qtd_bolcob_liq_mtd"),
)

# Derives insight_pix_forte and insight_conta_global.
ACCOUNT = RuleSet(
    _account_layers, dates=("dt_conta_criada_global",), texts=("chaves_pix_forte",)
)
