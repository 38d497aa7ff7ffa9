"""Clean, parse and format report columns. None of these transformations triggers a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientbook.functions.dates import clean_report_date, parse_date
from clientbook.functions.display import format_count, format_day, format_money
from clientbook.functions.numbers import parse_amount
from clientbook.functions.text import clean_cell, clean_tax_id, fold_text
from clientbook.layout import (
    AMOUNT_COLUMNS,
    CLIENT_ID,
    DATE_COLUMNS,
    REPORT_DATE,
    SOURCE_COLUMNS,
    TAX_ID_COLUMNS,
)
from clientbook.operators.columns import (
    cast_to_text,
    filter_without_pushdown,
    map_columns,
)


@cache
def _cleaning_expr(name: str) -> Column:
    """Build a column's cleaning expression. Cached because a full report takes thousands of JVM calls."""
    clean_fn = (
        clean_tax_id
        if name in TAX_ID_COLUMNS
        else clean_report_date if name == REPORT_DATE else clean_cell
    )
    return clean_fn(F.col(name))


def clean_report(df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Clean the source columns present in `df`. This operation is idempotent.

    Strips padding, null markers and spreadsheet decimal suffixes, reduces tax ids to digits and normalizes
    the report date format. Each column has its own expression, so unused columns can be pruned.
    """
    present_columns = [name for name in df.columns if name in columns]
    return cast_to_text(df, present_columns).withColumns(
        {name: _cleaning_expr(name) for name in present_columns}
    )


def clean_all_columns(
    df: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Return the same result as `clean_report`, optimized for jobs that use every column.

    The generic columns share one expression, so the JVM avoids compiling 76 copies of it.
    The trade-off is that they can't be pruned individually.
    """
    special_columns = [
        name for name in (*TAX_ID_COLUMNS, REPORT_DATE) if name in columns
    ]
    generic_columns = [
        name for name in df.columns if name in columns and name not in special_columns
    ]
    return map_columns(clean_report(df, special_columns), generic_columns, clean_cell)


def filter_client_rows(df: DataFrame) -> DataFrame:
    """Keep rows whose client id contains a digit, cleaning only the client id and the report date.

    Jobs select rows by these two columns, so cleaning the rest can be deferred until after filtering.
    """
    return clean_report(
        df.filter(F.col(CLIENT_ID).rlike("[0-9]")), (CLIENT_ID, REPORT_DATE)
    )


def filter_dated_client_rows(df: DataFrame) -> DataFrame:
    """Apply `filter_client_rows` to rows with a parseable report date, adding its timestamp as `reported_at`."""
    parsed = cast_to_text(df, [REPORT_DATE]).withColumn(
        "reported_at", parse_date(F.col(REPORT_DATE))
    )
    return filter_client_rows(
        filter_without_pushdown(parsed, F.col("reported_at").isNotNull())
    )


def parse_amounts(df: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Parse money and rate columns as numbers. Unparseable values become null."""
    return map_columns(df, columns, parse_amount)


def parse_dates(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Parse date columns as timestamps. Unparseable values become null."""
    return map_columns(df, columns, parse_date)


def format_display(
    df: DataFrame,
    money: Sequence[str] = (),
    dates: Sequence[str] = (),
    counts: Sequence[str] = (),
) -> DataFrame:
    """Format money, date and count columns for the Brazilian locale, regardless of their input format."""
    df = map_columns(df, money, lambda value: format_money(parse_amount(value)))
    df = map_columns(df, dates, lambda value: format_day(parse_date(value)))
    return map_columns(df, counts, format_count)


def normalize_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize text columns to match keys that ignore case, accents and punctuation."""
    return map_columns(map_columns(df, columns, clean_cell), columns, fold_text)
