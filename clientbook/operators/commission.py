"""Commission tier rules: each client's current tier, next-tier thresholds and progress toward them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientbook.functions.numbers import truncate_to_int
from clientbook.layout import REPORT_DATE
from clientbook.operators.columns import first_match, optimizer_barrier
from clientbook.operators.rules import RuleSet, date, number

TOP_TIER = 4
TOP_TIER_LABEL = "MAX"


class Criterion(NamedTuple):
    """A tier qualification criterion, with the names of its tier, measured value and threshold columns."""

    name: str
    tier: str
    value: str | None
    threshold: str
    sets_tier: bool = True


# Listed in priority order, which breaks ties between criteria with equal progress.
CRITERIA = (
    Criterion("cash_in", "faixa_cash_in", "vl_cash_in_mtd", "threshold_cash_in"),
    Criterion(
        "spending",
        "faixa_spending",
        "vl_spending_total_mtd",
        "threshold_spending",
        sets_tier=False,
    ),
    Criterion(
        "saldo_medio",
        "faixa_saldo_medio",
        "vl_saldo_medio_mensalizado",
        "thereshold_saldo_medio",
    ),
    Criterion(
        "conta_global",
        "faixa_cash_in_global",
        "vl_cash_in_conta_global_mtd",
        "threshold_conta_global",
    ),
    Criterion("domicilio", "faixa_domicilio", None, "threshold_domicilio"),
)
MEASURED_CRITERIA = tuple(criterion for criterion in CRITERIA if criterion.value)

# Thresholds in BRL for tiers 1 to 4.
TARGETS = {
    "cash_in": (6000, 15000, 30000, 50000),
    "spending": (5000, 8000, 11000, 15000),
    "saldo_medio": (1000, 2000, 4000, 8000),
    "conta_global": (5000, 10000, 20000, 30000),
    "domicilio": (5000, 12000, 18000, 25000),
}

# The description shown in the report for each qualification status code.
QUALIFICATION_STATUSES = {
    "A": "Nunca qualificou — cliente nunca recebeu comissão e não há nenhuma prevista.",
    "B": "Primeira qualificação — cliente ainda não recebeu comissão, mas há uma prevista.",
    "C": "Qualificação recorrente — cliente já recebeu comissões anteriores e tem uma nova prevista.",
    "D": "Topo atingido — cliente já recebeu comissões e atingiu a faixa máxima.",
    "E": "Perdeu qualificação — cliente já recebeu comissões, mas não há nova prevista e não atingiu o nível máximo.",
    "-": "Não classificado.",
}

# The age in days at which an account completes its second month.
SECOND_MONTH_DAYS = 60


def _qualification_status(is_top_tier: Column) -> Column:
    paid = number("ja_pago_comiss")
    forecast = number("previsao_comiss")
    cases = (
        ((paid < 0) | (forecast < 0), "-"),
        ((paid == 0) & (forecast == 0), "A"),
        (paid == 0, "B"),
        (forecast > 0, "C"),
        (is_top_tier, "D"),
        (F.lit(True), "E"),
    )
    return first_match(
        (cond, f"Status: {code}\nDescrição: {QUALIFICATION_STATUSES[code]}")
        for cond, code in cases
    )


def _top_tier(**overrides: Column) -> Column:
    """Return the highest tier across tier-setting criteria. `overrides` replaces reported tiers by criterion name."""
    return F.greatest(
        *(
            overrides.get(name, number(tier))
            for name, tier, *_, sets_tier in CRITERIA
            if sets_tier
        )
    )


def _tier_layers(targets: Mapping[str, Sequence[float]]) -> list[dict[str, Column]]:
    next_tier = F.col("_next_tier")
    is_top_tier = F.col("_tier") >= TOP_TIER
    current_tier = truncate_to_int(F.col("_tier"))
    tier_layer = {
        "faixa_maximo": current_tier,
        "_next_tier": current_tier.cast("bigint") + 1,
    }

    target_layer = {
        "faixa_alvo": F.when(is_top_tier, TOP_TIER_LABEL).otherwise(
            next_tier.cast("string")
        )
    }
    for crit in CRITERIA:
        tier_targets = enumerate(targets[crit.name], start=1)
        threshold = first_match(
            (next_tier == tier, F.lit(float(value))) for tier, value in tier_targets
        ).otherwise(0.0)
        # The report has no measured value for some criteria, so their gap is null until they are met.
        gap = (
            F.greatest(threshold - number(crit.value), F.lit(0.0))
            if crit.value
            else None
        )
        target_layer[crit.threshold] = threshold
        target_layer[f"gap_{crit.name}"] = F.when(
            is_top_tier | (number(crit.tier) >= next_tier), 0.0
        ).otherwise(gap)

    progress_layer, candidates = {}, []
    for index, crit in enumerate(MEASURED_CRITERIA):
        threshold = F.col(crit.threshold)
        gap = F.col(f"gap_{crit.name}")
        ratio = F.when(threshold == 0, 1.0).otherwise(1 - gap / threshold)
        progress_layer[f"pct_{crit.name}"] = ratio
        # Criteria that are already met need no further progress, so they score zero when picking the closest.
        score = F.when(ratio < 1, ratio).otherwise(0.0)
        label = F.lit(crit.name.upper())
        candidates.append(
            F.struct(
                score.alias("share"),
                F.lit(-index).alias("priority"),
                label.alias("label"),
            )
        )
    closest = F.greatest(*candidates)
    progress_layer["maior_progresso_pct"] = F.when(is_top_tier, 1.0).otherwise(
        closest["share"]
    )
    progress_layer["criterio_proximo"] = F.when(is_top_tier, TOP_TIER_LABEL).otherwise(
        closest["label"]
    )
    progress_layer["status_qualificacao"] = _qualification_status(is_top_tier)
    return [
        {"_tier": optimizer_barrier(_top_tier())},
        tier_layer,
        target_layer,
        progress_layer,
    ]


def tier_rules(targets: Mapping[str, Sequence[float]] = TARGETS) -> RuleSet:
    """Build rules for current and next tier, thresholds, gaps, progress, closest criterion and qualification status."""
    return RuleSet(
        partial(_tier_layers, targets),
        numbers=(
            *(criterion.tier for criterion in CRITERIA),
            *(criterion.value for criterion in MEASURED_CRITERIA),
            "ja_pago_comiss",
            "previsao_comiss",
        ),
    )


def _earned_tier_layers(
    targets: Mapping[str, Sequence[float]],
) -> list[dict[str, Column]]:
    earned, checks = {}, []
    for name, tier, value, *_ in MEASURED_CRITERIA:
        earned[name] = sum(
            (number(value) >= target).cast("int") for target in targets[name]
        )
        fields = {
            "criterion": F.lit(name.upper()),
            "amount": number(value),
            "stated_tier": number(tier),
        }
        checks.append(
            F.struct(
                *(
                    expr.alias(key)
                    for key, expr in (fields | {"earned_tier": earned[name]}).items()
                )
            )
        )
    max_tiers = {
        "faixa_maximo": truncate_to_int(_top_tier()),
        "earned_maximo": truncate_to_int(_top_tier(**earned)),
    }
    return [max_tiers | {"tier_checks": F.array(*checks)}]


def earned_tier_rules(targets: Mapping[str, Sequence[float]] = TARGETS) -> RuleSet:
    """Build rules that pair reported tiers with tiers recomputed from amounts, per measured criterion and overall."""
    values = (criterion.value for criterion in MEASURED_CRITERIA)
    return RuleSet(
        partial(_earned_tier_layers, targets),
        numbers=(*(criterion.tier for criterion in CRITERIA), *values),
    )


def _commission_flag_layers() -> list[dict[str, Column]]:
    # The report capitalizes "no" differently in the two columns.
    paid_flag = F.when(number("ja_pago_comiss") > 0, "SIM").otherwise("Não")
    forecast_flag = F.when(number("previsao_comiss") > 0, "SIM").otherwise("NÃO")
    return [{"ja_recebeu_comissao": paid_flag, "comissao_prox_mes": forecast_flag}]


def _account_age_layers() -> list[dict[str, Column]]:
    age_days = F.datediff(
        date(REPORT_DATE).cast("date"), date("dt_conta_criada").cast("date")
    )
    return [
        {
            "dias_desde_abertura": age_days,
            "m2_dias_faltantes": age_days - SECOND_MONTH_DAYS,
        }
    ]


TIERS = tier_rules()

# These two rule sets are not part of the 108-column report.
COMMISSION_FLAGS = RuleSet(
    _commission_flag_layers, numbers=("ja_pago_comiss", "previsao_comiss")
)
ACCOUNT_AGE = RuleSet(_account_age_layers, dates=(REPORT_DATE, "dt_conta_criada"))
