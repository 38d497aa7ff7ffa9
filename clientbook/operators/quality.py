"""Data quality checks: row validation, a per-load quality gate and column profiling."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientbook.functions.dates import clean_report_date, parse_date
from clientbook.functions.numbers import parse_amount
from clientbook.functions.text import are_blank, clean_cell, clean_tax_id, is_blank
from clientbook.layout import (
    AMOUNT_COLUMNS,
    CLIENT_ID,
    DATE_COLUMNS,
    JOB_ID,
    REPORT_DATE,
    ROW_KEY,
    SOURCE_COLUMNS,
    TAX_ID_COLUMNS,
)
from clientbook.operators.cleansing import clean_report
from clientbook.operators.columns import (
    columns_to_array,
    filter_without_pushdown,
    first_match,
    column_names_array,
)

MAX_BAD_PCT = 5.0
BLANK_ROW = "all_null_row"
TOO_MANY_BAD_ROWS = "TOO_MANY_BAD_ROWS"


def is_blank_row() -> Column:
    """Check whether all 80 source columns of a row are null after cleaning."""
    has_tax_id = F.concat_ws("", *TAX_ID_COLUMNS).rlike("[0-9]")
    other_cols = [name for name in SOURCE_COLUMNS if name not in TAX_ID_COLUMNS]
    # Nearly every row has a tax id, which short-circuits the check on the other columns.
    return ~has_tax_id & are_blank(columns_to_array(other_cols), len(other_cols))


def flag_blank_rows(df: DataFrame) -> DataFrame:
    """Replace the 80 source columns with a single `blank` flag."""
    return df.select(
        *(name for name in df.columns if name not in SOURCE_COLUMNS),
        is_blank_row().alias("blank"),
    )


def drop_blank_rows(df: DataFrame) -> DataFrame:
    return filter_without_pushdown(df, ~is_blank_row())


def row_validation_rules() -> dict[str, Column]:
    """Return failure conditions keyed by reason, most severe first. The load jobs apply only the first."""
    return {
        BLANK_ROW: is_blank_row(),
        "missing_document": clean_tax_id(F.col(CLIENT_ID)).isNull(),
        "missing_required": is_blank(F.col(REPORT_DATE))
        | is_blank(F.col("nome_cliente")),
        "invalid_data_base": parse_date(F.col(REPORT_DATE)).isNull(),
    }


def find_bad_rows(raw_df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return rows that fail validation, with the first failed rule's reason and their cleaned values as JSON."""
    validated_df = raw_df.withColumn(
        "reason",
        first_match((condition, reason) for reason, condition in rules.items()),
    )
    bad_df = clean_report(
        filter_without_pushdown(validated_df, F.col("reason").isNotNull())
    )
    row_json = F.to_json(
        F.expr(f"struct({', '.join(SOURCE_COLUMNS)})"), {"ignoreNullFields": "false"}
    )
    return bad_df.select(*ROW_KEY, "reason", row_json.alias("raw_data"))


def blank_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the rows flagged as blank, with the same output schema as `find_bad_rows`."""
    row_json = json.dumps(dict.fromkeys(SOURCE_COLUMNS), separators=(",", ":"))
    blank_df = filter_without_pushdown(flagged_df, F.col("blank"))
    return blank_df.select(
        *ROW_KEY, F.lit(BLANK_ROW).alias("reason"), F.lit(row_json).alias("raw_data")
    )


def quality_gate(
    flagged_df: DataFrame,
    max_bad_pct: float = MAX_BAD_PCT,
    key: str = JOB_ID,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Count total and blank rows per load, and mark it `passed` unless blank rows exceed `max_bad_pct` percent.

    `extra` holds additional aggregates to compute in the same pass.
    """
    counts_df = flagged_df.groupBy(key).agg(
        F.count("*").alias("rows_total"), F.count_if("blank").alias("rows_bad"), *extra
    )
    total = F.col("rows_total")
    bad = F.col("rows_bad")
    return counts_df.withColumns(
        {
            "rows_ok": total - bad,
            "bad_pct": 100 * bad / total,
            "passed": 100 * bad <= max_bad_pct * total,
        }
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Count the values that are empty, altered by cleaning or unparseable, per load and source column."""

    def is_column_in(columns: Sequence[str]) -> Column:
        return F.col("place").isin([SOURCE_COLUMNS.index(name) for name in columns])

    raw, cleaned = F.col("raw"), F.col("cleaned")
    unpivoted_df = raw_df.select(
        JOB_ID, F.posexplode(columns_to_array(SOURCE_COLUMNS)).alias("place", "raw")
    ).withColumn(
        "cleaned",
        F.when(is_column_in(TAX_ID_COLUMNS), clean_tax_id(raw))
        .when(is_column_in([REPORT_DATE]), clean_report_date(raw))
        .otherwise(clean_cell(raw)),
    )
    is_unparseable = cleaned.isNotNull() & (
        F.when(is_column_in(AMOUNT_COLUMNS), parse_amount(cleaned).isNull())
        .when(is_column_in(DATE_COLUMNS), parse_date(cleaned).isNull())
        .otherwise(False)
    )
    counts_df = unpivoted_df.groupBy(JOB_ID, "place").agg(
        F.count("*").alias("cells"),
        F.count_if(cleaned.isNull()).alias("nulls"),
        F.count_if(~cleaned.eqNullSafe(raw)).alias("altered"),
        F.sum(is_unparseable.cast("bigint")).alias("unreadable"),
    )
    return counts_df.select(
        JOB_ID,
        column_names_array(SOURCE_COLUMNS)[F.col("place")].alias("column_name"),
        "cells",
        "nulls",
        "altered",
        F.when(is_column_in(AMOUNT_COLUMNS + DATE_COLUMNS), F.col("unreadable")).alias(
            "unreadable"
        ),
    )
