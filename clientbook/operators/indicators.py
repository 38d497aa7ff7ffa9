"""Extract sales indicators from each report's summary sheets and aggregate them by period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clientbook.functions.numbers import amount_or_zero
from clientbook.functions.text import standard_name
from clientbook.operators.columns import filter_without_pushdown
from clientbook.operators.paging import DEFAULT_LIST_SIZE
from clientbook.operators.runs import DONE
from clientbook.operators.skew import first_per_key

# Maps each indicator to its standardised (sheet, header) names.
INDICATORS = {
    "contas-abertas": ("abertura", "total_de_contas_abertas"),
    "contas-qualificadas": ("abertura", "contas_qualificadas"),
    "instalacao-c6pay": ("relacionamento", "maquinas_vendidas_relacionamento"),
}

SUMMARY_SHEETS = sorted({sheet for sheet, _ in INDICATORS.values()})

_PERIOD_KEY = ("indicator", "period", "period_start")


def _overflow_safe_sum(
    column: Column | str, window: WindowSpec | None = None
) -> Column:
    """Sum as a bigint, returning null rather than a partial or wrapped total on any null input or overflow."""
    return _sum_if_complete(column, window).try_cast("bigint")


def _sum_if_complete(column: Column | str, window: WindowSpec | None = None) -> Column:
    value = (F.col(column) if isinstance(column, str) else column).try_cast(
        "decimal(38, 0)"
    )
    total = F.try_sum(value)
    is_complete = F.bool_and(value.isNotNull())
    return (
        F.when(is_complete.over(window), total.over(window))
        if window
        else F.when(is_complete, total)
    )


def file_totals(cells: DataFrame) -> DataFrame:
    """Sum each indicator per file, omitting indicators for which the file has no cells.

    Each cell is truncated to an integer. A total that overflows a bigint is null.
    """
    amounts = cells.withColumn("amount", amount_or_zero(F.col("cell_text")))
    truncated = F.expr("amount - amount % 1")
    # Aggregate by the raw names first, so they are standardised only once per file and column.
    column_totals = amounts.groupBy("file_id", "sheet_name", "header").agg(
        _sum_if_complete(truncated).alias("total")
    )
    indicator_map = F.create_map(
        *(
            F.lit(text)
            for name, key in INDICATORS.items()
            for text in ("/".join(key), name)
        )
    )
    key = F.concat(
        standard_name(F.col("sheet_name")), F.lit("/"), standard_name(F.col("header"))
    )
    mapped = column_totals.withColumn("indicator", F.try_element_at(indicator_map, key))
    grouped = filter_without_pushdown(mapped, F.col("indicator").isNotNull()).groupBy(
        "file_id", "indicator"
    )
    return grouped.agg(_overflow_safe_sum("total").alias("total"))


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate by indicator and report date, keeping the value from the run that finished last."""
    return first_per_key(
        snapshots,
        ["indicator", "reference_date"],
        [F.desc("loaded_at"), F.desc("job_id")],
    )


def indicator_snapshots(
    cells: DataFrame, catalog: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each indicator's value per report date. A reload replaces the value rather than adding to it."""
    completed = runs.filter(F.col("status") == DONE).selectExpr(
        "file_id", "id AS job_id", "finished_at AS loaded_at"
    )
    latest_runs = first_per_key(
        completed, ["file_id"], [F.desc("loaded_at"), F.desc("job_id")]
    )
    file_dates = catalog.selectExpr("id AS file_id", "file_date AS reference_date")
    totals = file_totals(cells).join(file_dates, "file_id").join(latest_runs, "file_id")
    return latest_snapshots(
        totals.select(
            "indicator", "reference_date", "total", "job_id", "file_id", "loaded_at"
        )
    )


def _explode_periods(snapshots: DataFrame, as_of: date | None) -> DataFrame:
    """Explode snapshots into day, week (from Monday) and month rows. With `as_of`, keep only periods containing it."""
    day = F.col("reference_date")
    week_start = F.date_sub(day, F.weekday(day))
    bounds = {
        "daily": (day, day),
        "weekly": (week_start, F.date_add(week_start, 6)),
        "monthly": (F.trunc(day, "month"), F.last_day(day)),
    }
    periods = [
        F.struct(
            F.lit(name).alias("period"),
            start.alias("period_start"),
            end.alias("period_end"),
        )
        for name, (start, end) in bounds.items()
    ]
    exploded = snapshots.select("*", F.inline(F.array(*periods)))
    return (
        exploded.filter(
            F.lit(as_of).between(F.col("period_start"), F.col("period_end"))
        )
        if as_of
        else exploded
    )


def indicator_summary(snapshots: DataFrame, as_of: date | None = None) -> DataFrame:
    """Sum each indicator by day, week and month."""
    grouped = _explode_periods(snapshots, as_of).groupBy(*_PERIOD_KEY, "period_end")
    return grouped.agg(
        _overflow_safe_sum("total").alias("total"), F.count("*").alias("snapshots")
    )


def indicator_details(
    snapshots: DataFrame, as_of: date | None = None, page_size: int = DEFAULT_LIST_SIZE
) -> DataFrame:
    """Return the snapshots that make up each period's total, paginated newest first."""
    period_window = Window.partitionBy(*_PERIOD_KEY)
    position = F.row_number().over(period_window.orderBy(F.desc("reference_date")))
    return (
        _explode_periods(snapshots, as_of)
        .withColumns(
            {
                "period_total": _overflow_safe_sum("total", period_window),
                "position": position,
            }
        )
        .withColumn("page_no", F.ceil(F.col("position") / page_size).cast("int"))
        .select(
            "indicator",
            "period",
            "reference_date",
            "period_start",
            "period_end",
            "period_total",
            "position",
            "page_no",
            "total",
            "job_id",
            "file_id",
            "loaded_at",
        )
    )
