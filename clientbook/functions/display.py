"""Display formatting for report headers and values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientbook.functions.text import clean_cell
from clientbook.layout import DERIVED_SCHEMA, REPORT_SCHEMA

# Report headers that differ from the upper-cased column name.
SPECIAL_HEADERS = {
    "insight_pix_forte": "INSIGHT_PIX FORTE",
    "pct_cash_in": "%_CASH_IN",
    "pct_spending": "%_SPENDING",
    "pct_saldo_medio": "%_SALDO_MEDIO",
    "pct_conta_global": "%_CONTA_GLOBAL",
    "maior_progresso_pct": "MAIOR_PROGRESSO%",
    "status_qualificacao": "STATUS_QUALIFICAÇÃO",
}


def display_header(column: str) -> str:
    """Return the export header for a column. Unknown columns keep their name."""
    return (
        SPECIAL_HEADERS.get(column, column.upper())
        if column in REPORT_SCHEMA
        else column
    )


def format_money(amount: Column) -> Column:
    """Format an amount as `R$ 1.234,56`, treating null as zero. Rounds the exact binary value half to even."""
    return F.concat(
        F.lit("R$ "),
        F.translate(F.format_number(F.coalesce(amount, F.lit(0.0)), 2), ",.", ".,"),
    )


def format_day(timestamp: Column, missing: str = "") -> Column:
    """Format a timestamp as `dd/MM/yyyy`, or return `missing` if it is null."""
    return F.coalesce(
        F.date_format(timestamp.cast("date"), "dd/MM/yyyy"), F.lit(missing)
    )


def format_count(cell: Column) -> Column:
    """Return a cleaned count in the bank's original format, defaulting to `0` for null."""
    return F.coalesce(clean_cell(cell), F.lit("0"))


def format_fields(columns: Iterable[str]) -> Column:
    """Format report columns as a string array: tiers as integers, ratios with 10 decimals and amounts with 2.

    Fixed precision keeps floating-point noise out of the change log.
    """

    def build_format_expr(name: str) -> str:
        column = f"`{name}`"
        if DERIVED_SCHEMA.get(name) != "double":
            return f"CAST({column} AS string)"
        zeros = "0" * (10 if "pct" in name else 2)
        # Fast path: most values are integers, and casting them is much faster than format_number.
        # The reciprocal check excludes negative values, negative zero and values too large to be exact.
        is_integer = f"{column} = rint({column}) AND pow({column}, -1) > 1e-15"
        return f"IF({is_integer}, CAST({column} AS bigint) || '.{zeros}', format_number({column}, '0.{zeros}'))"

    return F.expr(f"array({', '.join(map(build_format_expr, columns))})")
