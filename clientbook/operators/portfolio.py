"""Sales views of the current portfolio. Each expects one cleaned row per client."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientbook.functions.dates import parse_date
from clientbook.functions.numbers import amount_or_zero
from clientbook.layout import CLIENT_ID, CONSULTANT_ID, PARTNER_ID, REPORT_DATE
from clientbook.operators.columns import (
    filter_without_pushdown,
    first_match,
    map_columns,
    aggregate_by_level,
)
from clientbook.operators.commission import TOP_TIER_LABEL, MEASURED_CRITERIA, TIERS
from clientbook.operators.products import (
    BILLING,
    BILLING_IN_USE,
    CARD,
    CREDIT_IN_USE,
    TERMINAL,
    TERMINAL_IN_USE,
    VOLUME,
)
from clientbook.operators.rules import apply_rules
from clientbook.operators.skew import top_per_key
from clientbook.sources.folders import materialize

WORKLIST_SIZE = 10

# A terminal qualifies when it first reaches this monthly volume within QUALIFYING_DAYS of installation.
QUALIFYING_VOLUME = 5000
QUALIFYING_DAYS = 90


def next_tier_opportunities(clients_df: DataFrame) -> DataFrame:
    """Return each client's next tier and the criterion closest to being met, with its `target` and `gap`."""
    nearest_conditions = [
        F.col("criterio_proximo") == criterion.name.upper()
        for criterion in MEASURED_CRITERIA
    ]
    target = first_match(
        zip(
            nearest_conditions,
            (F.col(criterion.threshold) for criterion in MEASURED_CRITERIA),
        )
    )
    gap = first_match(
        zip(
            nearest_conditions,
            (F.col(f"gap_{criterion.name}") for criterion in MEASURED_CRITERIA),
        )
    )
    return apply_rules(clients_df, TIERS).select(
        CLIENT_ID,
        "nome_cliente",
        CONSULTANT_ID,
        REPORT_DATE,
        "faixa_maximo",
        "faixa_alvo",
        "criterio_proximo",
        "maior_progresso_pct",
        target.otherwise(0.0).alias("target"),
        gap.otherwise(0.0).alias("gap"),
    )


def consultant_worklist(
    opportunities_df: DataFrame, limit: int = WORKLIST_SIZE
) -> DataFrame:
    """Return each consultant's top clients by progress toward the next tier, with the total count of `candidates`."""
    candidates_df = filter_without_pushdown(
        opportunities_df, F.col(CONSULTANT_ID).isNotNull() & (F.col("gap") > 0)
    )
    totals_df = candidates_df.groupBy(CONSULTANT_ID).agg(
        F.count("*").alias("candidates")
    )
    top_df = top_per_key(
        candidates_df,
        [CONSULTANT_ID],
        [F.desc("maior_progresso_pct"), "gap", CLIENT_ID],
        limit,
    )
    return top_df.join(totals_df, CONSULTANT_ID).select(
        CONSULTANT_ID,
        "position",
        "candidates",
        CLIENT_ID,
        "faixa_alvo",
        "criterio_proximo",
        "maior_progresso_pct",
        "gap",
    )


def portfolio_totals(clients_df: DataFrame) -> DataFrame:
    """Roll up client counts, product usage, volume and forecast commission per consultant, per partner and overall."""
    measures = {
        "clients": F.lit(1),
        "top_tier": (F.col("faixa_alvo") == TOP_TIER_LABEL).cast("int"),
        "credit_users": (F.col("status_cartao") == CREDIT_IN_USE).cast("int"),
        "terminal_users": (F.col("status_maq") == TERMINAL_IN_USE).cast("int"),
        "billing_users": (F.col("status_bolcbob") == BILLING_IN_USE).cast("int"),
        "total_tpv": F.col("total_tpv"),
        "previsao_comiss": amount_or_zero(F.col("previsao_comiss")),
    }
    derived_df = apply_rules(clients_df, VOLUME, CARD, TERMINAL, BILLING, TIERS)
    consultant_totals_df = derived_df.groupBy(PARTNER_ID, CONSULTANT_ID).agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    rollup_exprs = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
    return aggregate_by_level(
        consultant_totals_df,
        {"partner": PARTNER_ID, "consultant": CONSULTANT_ID},
        rollup_exprs,
    )


def terminal_qualification(clients_df: DataFrame, as_of: date) -> DataFrame:
    """Return open company accounts whose new terminal reached the qualifying volume this month, with their `total`."""
    parsed_df = map_columns(clients_df, VOLUME.numbers, amount_or_zero)
    parsed_df = map_columns(
        parsed_df,
        ("dt_install_maq", "dt_cancelamento_maq"),
        lambda col: parse_date(col).cast("date"),
    )
    qualified_df = parsed_df.filter(
        (F.col("tipo_pessoa") == "PJ")
        & (F.col("status_cc") == "LIBERADA")
        & F.col("dt_cancelamento_maq").isNull()
        & (F.col("dt_install_maq") >= F.lit(as_of - timedelta(days=QUALIFYING_DAYS)))
        & (F.col("tpv_m0") >= QUALIFYING_VOLUME)
        & (F.greatest("tpv_m1", "tpv_m2") < QUALIFYING_VOLUME)
    )
    result_df = materialize(
        qualified_df.select(
            CLIENT_ID, "nome_cliente", "dt_install_maq", *VOLUME.numbers
        )
    )
    return result_df.withColumn("total", result_df.agg(F.count("*")).scalar())
