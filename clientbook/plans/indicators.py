"""Queries for the sales indicators in the reports' summary sheets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clientbook.jobs.indicators import update_indicators
from clientbook.operators import indicators
from clientbook.sources.store import Store
from clientbook.sources.tables import read_table


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("summary_cells", "file_catalog", "load_runs")
    ]


def indicator_snapshots(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Update and return the table with one value per indicator and report date."""
    return update_indicators(
        store or Store.scratch(spark), *_read_inputs(spark, data_dir)
    )


def indicator_summary(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Sum each indicator by day, week and month, restricted to the periods containing `as_of` if given."""
    return indicators.indicator_summary(
        indicators.indicator_snapshots(*_read_inputs(spark, data_dir)),
        as_of and as_of.date(),
    )


def indicator_details(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the paginated snapshots that make up each period total, newest first."""
    return indicators.indicator_details(
        indicators.indicator_snapshots(*_read_inputs(spark, data_dir)),
        as_of and as_of.date(),
    )
