"""Defaults and output column layouts shared across queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from clientbook.functions.text import pack_cells
from clientbook.layout import CLIENT_ID, DERIVED_COLUMNS, REPORT_DATE, SOURCE_COLUMNS
from clientbook.operators.columns import wide_columns_to_array

# Default as-of timestamp. Queries never read the system clock.
AS_OF = datetime(2026, 4, 1)

LEADING_COLUMNS = (REPORT_DATE, CLIENT_ID)


def with_source_cells(
    df: DataFrame,
    packed: bool,
    before: Sequence[str] = LEADING_COLUMNS,
    after: Sequence[str] = (),
    source_columns: Sequence[str] = SOURCE_COLUMNS,
) -> DataFrame:
    """Select `before`, `source_columns` and `after`, serializing `source_columns` into `source_cells` if `packed`."""
    if packed:
        array_df = df.select(
            *before, wide_columns_to_array(source_columns).alias("source_cells"), *after
        )
        return array_df.withColumn("source_cells", pack_cells(array_df["source_cells"]))
    return df.selectExpr(
        *(name for name in before if name not in source_columns),
        *source_columns,
        *after,
    )


def format_client_report(state_df: DataFrame, packed: bool = True) -> DataFrame:
    """Format the 108-column client state as a query result."""
    return with_source_cells(state_df, packed, after=DERIVED_COLUMNS)
