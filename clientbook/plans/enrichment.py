"""Queries that derive sales and commission columns for every report row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientbook.layout import DERIVED_COLUMNS, REPORT_COLUMNS, ROW_KEY
from clientbook.operators.cleansing import clean_all_columns
from clientbook.operators.commission import (
    ACCOUNT_AGE,
    COMMISSION_FLAGS,
    CRITERIA,
    TIERS,
)
from clientbook.operators.enrichment import enrich
from clientbook.operators.products import ACCOUNT, BILLING, CARD, TERMINAL, VOLUME
from clientbook.operators.rules import RuleSet, apply_rules
from clientbook.plans.shapes import with_source_cells
from clientbook.sources.exports import read_report, summarize_export, write_report
from clientbook.sources.folders import scratch_folder
from clientbook.sources.tables import read_reports


def _derive_columns(
    spark: SparkSession, data_dir: str, rules: RuleSet, *columns: str
) -> DataFrame:
    return apply_rules(read_reports(spark, data_dir, rules.inputs), rules).select(
        *ROW_KEY, *columns
    )


def enrich_portfolio(
    spark: SparkSession, data_dir: str, packed: bool = True
) -> DataFrame:
    """Clean every report row and add all 28 derived columns."""
    enriched_df = enrich(
        clean_all_columns(read_reports(spark, data_dir, every_cell=True))
    )
    return with_source_cells(enriched_df, packed, before=ROW_KEY, after=DERIVED_COLUMNS)


def export_report(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export the enriched report as CSV files, read them back, and return per-column statistics."""
    output_path = output_path or f"{scratch_folder(spark, 'export')}/report"
    write_report(
        enrich_portfolio(spark, data_dir, packed=False).selectExpr(*REPORT_COLUMNS),
        output_path,
    )
    return summarize_export(read_report(spark, output_path))


def total_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum three months of payment volume."""
    return _derive_columns(spark, data_dir, VOLUME, "total_tpv")


def commission_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether commission was ever paid and whether any is forecast."""
    return _derive_columns(
        spark, data_dir, COMMISSION_FLAGS, "ja_recebeu_comissao", "comissao_prox_mes"
    )


def account_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account's age in days as of the report date and its offset from day 60."""
    return _derive_columns(
        spark, data_dir, ACCOUNT_AGE, "dias_desde_abertura", "m2_dias_faltantes"
    )


def card_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify card usage."""
    return _derive_columns(spark, data_dir, CARD, "status_cartao")


def terminal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify payment terminal usage."""
    return _derive_columns(spark, data_dir, TERMINAL, "status_maq")


def billing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify bank-slip (boleto) billing usage."""
    return _derive_columns(spark, data_dir, BILLING, "status_bolcbob")


def card_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the sales insight text for the card."""
    return _derive_columns(spark, data_dir, CARD, "insight_cartao")


def terminal_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the sales insight text for the payment terminal."""
    return _derive_columns(spark, data_dir, TERMINAL, "insight_maq")


def billing_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the sales insight text for bank-slip (boleto) billing."""
    return _derive_columns(spark, data_dir, BILLING, "insight_bolcob")


def account_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the sales insight text for instant-payment (Pix) keys and the global account."""
    return _derive_columns(
        spark, data_dir, ACCOUNT, "insight_pix_forte", "insight_conta_global"
    )


def tier_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current commission tier, the next tier and its five thresholds."""
    return _derive_columns(
        spark,
        data_dir,
        TIERS,
        "faixa_maximo",
        "faixa_alvo",
        *(criterion.threshold for criterion in CRITERIA),
    )


def tier_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap to the next tier and the progress ratio for each criterion."""
    return _derive_columns(
        spark,
        data_dir,
        TIERS,
        *(name for name in DERIVED_COLUMNS if name.startswith(("gap_", "pct_"))),
    )


def nearest_criterion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmet criterion closest to the next tier, with its progress ratio."""
    return _derive_columns(
        spark, data_dir, TIERS, "maior_progresso_pct", "criterio_proximo"
    )


def qualification_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify commission qualification status, from never qualified to qualification lost."""
    return _derive_columns(spark, data_dir, TIERS, "status_qualificacao")
