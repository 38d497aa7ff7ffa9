"""Sales queries for lead prioritization and portfolio trends."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from clientbook.layout import CONSULTANT_ID, PARTNER_ID
from clientbook.operators import audit, groups, models, monthly, portfolio, scoring
from clientbook.operators.commission import TIERS
from clientbook.operators.merge import latest_per_client
from clientbook.operators.products import BILLING, CARD, TERMINAL, VOLUME
from clientbook.plans.shapes import AS_OF, LEADING_COLUMNS
from clientbook.sources.folders import materialize
from clientbook.sources.tables import read_reports

# Default first month of the qualification forecast's holdout set.
FORECAST_TEST_FROM = date(2026, 2, 1)

_MONTHLY_INPUTS = (PARTNER_ID, "fl_qualificado_comiss", *monthly.MONTHLY_AMOUNTS)
_STATUS_INPUTS = CARD.inputs + TERMINAL.inputs + BILLING.inputs + TIERS.inputs


def _read_latest_client_rows(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the given columns from each client's latest report row."""
    return latest_per_client(read_reports(spark, data_dir, LEADING_COLUMNS + columns))


def _read_month_end_rows(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the given columns from the latest report row per client and month."""
    return monthly.get_month_end_rows(
        read_reports(spark, data_dir, LEADING_COLUMNS + columns)
    )


def next_tier_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's next commission tier, the criterion closest to its threshold and the remaining gap."""
    return portfolio.next_tier_opportunities(
        _read_latest_client_rows(
            spark, data_dir, "nome_cliente", CONSULTANT_ID, *TIERS.inputs
        )
    )


def consultant_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten clients closest to their next tier for each consultant."""
    return portfolio.consultant_worklist(
        materialize(next_tier_opportunities(spark, data_dir))
    )


def partner_portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current portfolio totals per consultant, per partner and overall."""
    return portfolio.portfolio_totals(
        _read_latest_client_rows(
            spark, data_dir, PARTNER_ID, CONSULTANT_ID, *_STATUS_INPUTS
        )
    )


def terminal_qualification(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return companies whose recently installed terminal first reached the volume target this month."""
    columns = (
        "nome_cliente",
        "tipo_pessoa",
        "status_cc",
        "dt_install_maq",
        "dt_cancelamento_maq",
        *VOLUME.inputs,
    )
    return portfolio.terminal_qualification(
        _read_latest_client_rows(spark, data_dir, *columns), as_of.date()
    )


def profile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clients ranked by sales priority, with their limit levels and the five score components."""
    return scoring.profile_scores(
        _read_latest_client_rows(spark, data_dir, *scoring.SCORE_INPUTS)
    )


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's connected component (linked by owner phone or email), with its size and volume."""
    return groups.group_linked_clients(
        _read_latest_client_rows(
            spark, data_dir, "telefone_master", "email", *VOLUME.inputs
        )
    )


def terminal_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each client's payment terminal propensity, using the bank's flag as the training label."""
    return models.terminal_propensity(
        _read_latest_client_rows(
            spark,
            data_dir,
            "fl_propensao_c6pay",
            "ramo_atuacao",
            *models.PROPENSITY_INPUTS,
        )
    )


def client_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-end metrics and tier for each client and month."""
    return monthly.month_end(
        _read_month_end_rows(spark, data_dir, *_MONTHLY_INPUTS, *TIERS.inputs)
    )


def audit_commission_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find month-end mismatches between the bank's stated tier and the tier computed from the reported amount."""
    return audit.audit_tiers(
        _read_month_end_rows(spark, data_dir, PARTNER_ID, *TIERS.inputs)
    )


def monthly_partner_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's monthly client count, new client count, cash-in and volume."""
    return monthly.partner_trend(
        _read_month_end_rows(spark, data_dir, *_MONTHLY_INPUTS)
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month client transitions in product status and tier."""
    return monthly.status_transitions(
        _read_month_end_rows(spark, data_dir, *_STATUS_INPUTS)
    )


def product_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity and volume by age for monthly cohorts of new terminal and billing clients."""
    product_columns = [
        column
        for product in monthly.VINTAGE_PRODUCTS.values()
        for column in (product.start, product.amount)
    ]
    return monthly.product_vintages(
        _read_month_end_rows(
            spark, data_dir, *product_columns, *TERMINAL.inputs, *BILLING.inputs
        )
    )


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each partner's distinct client count, per month and over all time."""
    return monthly.distinct_client_estimates(
        read_reports(spark, data_dir, (*LEADING_COLUMNS, PARTNER_ID))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of cash-in, spending, balance and volume across clients."""
    return monthly.amount_quantiles(
        _read_month_end_rows(spark, data_dir, *monthly.MONTHLY_AMOUNTS)
    )


def qualification_forecast(
    spark: SparkSession, data_dir: str, test_from: date = FORECAST_TEST_FROM
) -> DataFrame:
    """For each client and month, predict the probability of qualifying for commission the following month."""
    return models.qualification_forecast(
        _read_month_end_rows(spark, data_dir, "ramo_atuacao", *models.FORECAST_INPUTS),
        test_from,
    )
