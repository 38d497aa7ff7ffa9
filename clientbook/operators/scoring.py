"""Profile scoring to prioritise clients for sales outreach. Each component ranges from 0 to 1.

- activation: the share of the five products that the client uses;
- progress: progress towards the top commission tier;
- urgency: the risk of a lost commission, terminal churn or a missed onboarding window;
- financial: the client's attainment of the top tier's targets;
- intent: the bank flags a propensity for a product the client does not use, or the client has ordered one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientbook.functions.numbers import amount_or_zero
from clientbook.layout import CLIENT_ID, CONSULTANT_ID
from clientbook.operators.columns import map_columns
from clientbook.operators.commission import (
    ACCOUNT_AGE,
    MEASURED_CRITERIA,
    SECOND_MONTH_DAYS,
    TARGETS,
    TIERS,
    TOP_TIER,
)
from clientbook.operators.products import (
    ACCOUNT,
    BILLING,
    BILLING_IN_USE,
    CARD,
    CREDIT_IN_USE,
    GLOBAL_ACCOUNT,
    PROPOSAL_UNDER_REVIEW,
    TERMINAL,
    TERMINAL_IDLE,
    TERMINAL_IN_USE,
)
from clientbook.operators.rules import apply_rules
from clientbook.operators.skew import with_global_row_number
from clientbook.sources.folders import materialize

WEIGHTS = {
    "metrica_ativacao": 0.15,
    "metrica_progresso": 0.25,
    "metrica_urgencia": 0.20,
    "metrica_financeiro": 0.25,
    "metrica_intencao": 0.15,
}

# Inclusive upper bounds, in BRL, of the low and medium credit limit levels.
LOW_LIMIT, MEDIUM_LIMIT = 1000, 5000

_RULE_SETS = (CARD, TERMINAL, BILLING, ACCOUNT, TIERS, ACCOUNT_AGE)
_AMOUNTS = (
    "limite_cartao",
    "limite_conta",
    "ja_pago_comiss",
    "previsao_comiss",
    "fl_propensao_c6pay",
    "fl_propensao_bolcob",
    *(criterion.value for criterion in MEASURED_CRITERIA),
)
SCORE_INPUTS = (
    CONSULTANT_ID,
    *_AMOUNTS,
    *(name for rules in _RULE_SETS for name in rules.inputs),
)


def _limit_level(limit_col: str, no_limit_label: str) -> Column:
    amount = F.col(limit_col)
    level = (
        F.when(amount <= LOW_LIMIT, "Baixo")
        .when(amount <= MEDIUM_LIMIT, "Medio")
        .otherwise("Alto")
    )
    return F.when(amount > 0, level).otherwise(no_limit_label)


def _clamp_to_unit_interval(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))


def _mean(*columns: Column) -> Column:
    return sum(
        F.coalesce(column.cast("double"), F.lit(0.0)) for column in columns
    ) / len(columns)


def _score_components() -> dict[str, Column]:
    uses_terminal = F.col("status_maq") == TERMINAL_IN_USE
    uses_billing = F.col("status_bolcbob") == BILLING_IN_USE
    no_forecast = F.col("previsao_comiss") <= 0
    age_days = F.col("dias_desde_abertura")
    return {
        "metrica_ativacao": _mean(
            F.col("status_cartao") == CREDIT_IN_USE,
            uses_terminal,
            uses_billing,
            F.col("chaves_pix_forte").rlike("(?i)CNPJ"),
            F.col("insight_conta_global") == GLOBAL_ACCOUNT,
        ),
        "metrica_progresso": _clamp_to_unit_interval(
            (
                F.col("faixa_maximo")
                + _clamp_to_unit_interval(F.col("maior_progresso_pct"))
            )
            / TOP_TIER
        ),
        "metrica_urgencia": F.greatest(
            F.when(
                no_forecast
                & (F.col("ja_pago_comiss") > 0)
                & (F.col("faixa_maximo") < TOP_TIER),
                1.0,
            ),
            F.when(F.col("status_maq") == TERMINAL_IDLE, 0.75),
            F.when(
                no_forecast & (age_days <= SECOND_MONTH_DAYS),
                age_days / SECOND_MONTH_DAYS,
            ),
            F.lit(0.0),
        ),
        "metrica_financeiro": _mean(
            *(
                _clamp_to_unit_interval(
                    F.col(criterion.value) / TARGETS[criterion.name][-1]
                )
                for criterion in MEASURED_CRITERIA
            )
        ),
        "metrica_intencao": _mean(
            (F.col("fl_propensao_c6pay") == 1) & ~uses_terminal,
            (F.col("fl_propensao_bolcob") == 1) & ~uses_billing,
            F.col("status_proposta_sf_pay") == PROPOSAL_UNDER_REVIEW,
        ),
    }


def profile_scores(
    clients: DataFrame, weights: Mapping[str, float] = WEIGHTS
) -> DataFrame:
    """Return each cleaned client's limit levels, five metrics, weighted mean `score_perfil` and 1-based `rank`."""
    derived_df = map_columns(
        apply_rules(clients, *_RULE_SETS), _AMOUNTS, amount_or_zero
    )
    metrics = derived_df.select(
        CLIENT_ID,
        CONSULTANT_ID,
        _limit_level("limite_cartao", "Sem Cartao").alias("nivel_cartao"),
        _limit_level("limite_conta", "Sem Conta").alias("nivel_conta"),
        *(value.alias(name) for name, value in _score_components().items()),
    )
    score = sum(F.col(name) * weight for name, weight in weights.items()) / sum(
        weights.values()
    )
    scored_df = materialize(metrics.withColumn("score_perfil", score))
    ranked_df = with_global_row_number(scored_df, [F.desc("score_perfil"), CLIENT_ID])
    return ranked_df.withColumnRenamed("position", "rank").drop("total")
