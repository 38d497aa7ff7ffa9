"""Monthly views built on each client's month-end snapshot."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientbook.functions.dates import month_start, parse_date
from clientbook.functions.numbers import amount_or_zero, parse_amount
from clientbook.layout import CLIENT_ID, PARTNER_ID, REPORT_DATE, SOURCE_FIELDS
from clientbook.operators.cleansing import clean_report, filter_dated_client_rows
from clientbook.operators.columns import (
    columns_to_array,
    map_columns,
    column_names_array,
    optimizer_barrier,
    aggregate_by_level,
)
from clientbook.operators.commission import TIERS
from clientbook.operators.merge import newest_first
from clientbook.operators.products import BILLING, CARD, TERMINAL
from clientbook.operators.rules import apply_rules
from clientbook.operators.skew import first_per_key

MONTH = "month_start"
MONTHLY_AMOUNTS = (
    "vl_cash_in_mtd",
    "vl_spending_total_mtd",
    "vl_saldo_medio_mensalizado",
    "tpv_m0",
)
TRACKED_STATUSES = ("status_cartao", "status_maq", "status_bolcbob", "faixa_alvo")

# 2^15 HyperLogLog registers keep the standard error of a distinct count near 0.6%.
SKETCH_BITS = 15

# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


class Product(NamedTuple):
    """A product's start date, monthly amount and status column names, plus the status value that marks it active."""

    start: str
    amount: str
    status: str
    active: str


VINTAGE_PRODUCTS = {
    "terminal": Product(
        "dt_install_maq", "tpv_m0", "status_maq", "ATIVA - TRANSACIONANDO"
    ),
    "billing": Product(
        "dt_prim_liq_bolcob",
        "vl_bolcob_liq_mtd",
        "status_bolcbob",
        "ATIVO - UTILIZANDO",
    ),
}


def adjacent_month_value(column: Column | str, key: str, month_offset: int) -> Column:
    """Return `column` for the same `key` in the next (1) or previous (-1) calendar month, or null if it has no row."""
    window = Window.partitionBy(key).orderBy(MONTH)
    is_adjacent = F.lead(MONTH, month_offset).over(window) == F.add_months(
        MONTH, month_offset
    )
    return F.when(is_adjacent, F.lead(column, month_offset).over(window))


def is_qualified() -> Column:
    return amount_or_zero(F.col("fl_qualificado_comiss")) == 1


def get_month_end_rows(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned row with the latest report date per client and month, including late-arriving data."""
    dated_df = filter_dated_client_rows(raw_df).withColumn(
        MONTH, month_start(F.col("reported_at"))
    )
    return clean_report(
        first_per_key(dated_df, [CLIENT_ID, MONTH], newest_first()), SOURCE_FIELDS
    )


def with_monthly_metrics(month_end_df: DataFrame) -> DataFrame:
    """Parse the monthly amounts as numbers and flag whether each client `qualified` for commission."""
    return map_columns(month_end_df, MONTHLY_AMOUNTS, amount_or_zero).withColumn(
        "qualified", is_qualified()
    )


def month_end(month_end_df: DataFrame) -> DataFrame:
    """Return the month-end amounts, tier and commission qualification per client and month."""
    metrics_df = with_monthly_metrics(apply_rules(month_end_df, TIERS))
    return metrics_df.select(
        CLIENT_ID,
        MONTH,
        REPORT_DATE,
        PARTNER_ID,
        *MONTHLY_AMOUNTS,
        "faixa_maximo",
        "qualified",
    )


def partner_trend(month_end_df: DataFrame) -> DataFrame:
    """Aggregate client counts, cash-in and volume per partner and month, with prior-month clients and cash-in."""
    is_new = F.col(MONTH) == F.min(MONTH).over(Window.partitionBy(CLIENT_ID))
    totals_df = (
        with_monthly_metrics(month_end_df)
        .withColumn("is_new", is_new)
        .groupBy(PARTNER_ID, MONTH)
        .agg(
            F.count("*").alias("clients"),
            F.count_if("qualified").alias("qualified_clients"),
            F.count_if("is_new").alias("new_clients"),
            F.sum("vl_cash_in_mtd").alias("cash_in"),
            F.sum("tpv_m0").alias("volume"),
        )
    )
    return totals_df.withColumns(
        {
            f"previous_{name}": adjacent_month_value(name, PARTNER_ID, -1)
            for name in ("clients", "cash_in")
        }
    )


def status_transitions(month_end_df: DataFrame) -> DataFrame:
    """Count clients per month-over-month status or tier transition, with each one's `share` of its `from_value`."""
    statuses_df = apply_rules(month_end_df, CARD, TERMINAL, BILLING, TIERS).select(
        CLIENT_ID, MONTH, columns_to_array(TRACKED_STATUSES).alias("now")
    )
    lagged_df = statuses_df.withColumn(
        "before", adjacent_month_value("now", CLIENT_ID, -1)
    )
    field_index = F.col("place")
    transitions_df = (
        lagged_df.select(
            MONTH, "now", F.posexplode("before").alias("place", "from_value")
        )
        .groupBy(
            column_names_array(TRACKED_STATUSES)[field_index].alias("field_name"),
            MONTH,
            "from_value",
            F.col("now")[field_index].alias("to_value"),
        )
        .agg(F.count("*").alias("clients"))
    )
    from_value_window = Window.partitionBy("field_name", MONTH, "from_value")
    return transitions_df.withColumn(
        "share", F.col("clients") / F.sum("clients").over(from_value_window)
    )


def distinct_client_estimates(raw_df: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct clients per partner and month, per partner, and overall."""
    sketches_df = (
        clean_report(filter_dated_client_rows(raw_df), [PARTNER_ID])
        .groupBy(PARTNER_ID, month_start(F.col("reported_at")).alias(MONTH))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(CLIENT_ID, SKETCH_BITS).alias("sketch"),
        )
    )
    rollup_exprs = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("clients_estimate"),
    ]
    return aggregate_by_level(
        sketches_df, {"partner": PARTNER_ID, "month": MONTH}, rollup_exprs
    )


def amount_quantiles(month_end_df: DataFrame) -> DataFrame:
    """Compute approximate quantiles per month and amount column (`measure`) over clients with a positive amount."""
    unpivoted_df = month_end_df.select(
        MONTH, F.posexplode(columns_to_array(MONTHLY_AMOUNTS)).alias("place", "cell")
    )
    amounts_df = unpivoted_df.withColumn(
        "value", optimizer_barrier(parse_amount(F.col("cell")))
    ).filter(F.col("value") > 0)
    quantiles_df = amounts_df.groupBy(
        MONTH, column_names_array(MONTHLY_AMOUNTS)[F.col("place")].alias("measure")
    ).agg(
        F.count("*").alias("clients"),
        F.percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return quantiles_df.withColumns(quantile_cols).drop("quantiles")


def product_vintages(month_end_df: DataFrame) -> DataFrame:
    """Aggregate clients, active clients and volume per product, start-month cohort (`vintage`) and month since."""
    product_structs = [
        F.struct(
            F.lit(name).alias("product"),
            month_start(parse_date(F.col(product.start))).alias("vintage"),
            (F.col(product.status) == product.active).alias("active"),
            amount_or_zero(F.col(product.amount)).alias("amount"),
        )
        for name, product in VINTAGE_PRODUCTS.items()
    ]
    usage_df = apply_rules(month_end_df, TERMINAL, BILLING).select(
        MONTH, F.inline(F.array(*product_structs))
    )
    return (
        usage_df.filter(F.col("vintage") <= F.col(MONTH))
        .groupBy(
            "product",
            "vintage",
            MONTH,
            F.months_between(MONTH, "vintage").cast("int").alias("age_months"),
        )
        .agg(
            F.count("*").alias("clients"),
            F.count_if("active").alias("active_clients"),
            (F.count_if("active") / F.count("*")).alias("active_share"),
            F.sum("amount").alias("volume"),
        )
    )
