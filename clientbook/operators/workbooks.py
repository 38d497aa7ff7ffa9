"""Validate uploaded workbooks of any layout and extract their rows into the source schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientbook.functions.text import fold_sheet_name, standard_name
from clientbook.layout import REQUIRED_COLUMNS, REPORT_COLUMNS, SOURCE_COLUMNS
from clientbook.operators.columns import column_names_array
from clientbook.operators.quality import MAX_BAD_PCT, TOO_MANY_BAD_ROWS, quality_gate
from clientbook.sources.xlsx import HEADER_ROW, read_rows

# The canonical client sheet name and the normalized names to search for, in priority order.
CLIENT_SHEET = "Visão Cliente"
CLIENT_SHEET_NAMES = ("visao cliente", "visao_cliente", "visaocliente", "dados")

OK = "OK"


def list_sheets(outlines: DataFrame) -> DataFrame:
    """Return one row per sheet of every readable workbook."""
    return outlines.select("upload_id", F.inline("sheets"))


def sheet_cells(uploads: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return one row per non-empty cell of the given sheets."""
    rows = read_rows(
        uploads, sheets.withColumn("columns", F.lit(None).cast("array<int>"))
    )
    cells = rows.select("*", F.posexplode("cells").alias("col_no", "cell_text")).filter(
        F.col("cell_text").isNotNull()
    )
    return cells.select(
        "upload_id", "sheet_index", "row_no", "col_no", "sheet_name", "cell_text"
    )


def sheet_cells_with_headers(uploads: DataFrame, sheets: DataFrame) -> DataFrame:
    """Join the data cells of the given sheets to their `header`, dropping cells without one."""
    headers = sheets.select("upload_id", "sheet_index", F.inline("headers"))
    data_cells = sheet_cells(uploads, sheets).filter(F.col("row_no") > HEADER_ROW)
    return data_cells.join(headers, ["upload_id", "sheet_index", "col_no"])


def _with_matching_sheet(
    outlines: DataFrame, names: Column, target_name: Column
) -> DataFrame:
    """Return each upload's last sheet whose entry in `names` equals `target_name`, with the lookup `outcome`."""
    reverse_index = F.nullif(
        F.array_position(F.reverse(names), target_name), F.lit(0)
    ).cast("int")
    matches = outlines.withColumn("sheet", F.try_element_at("sheets", -reverse_index))
    outcome = (
        F.when(F.col("sheets").isNull(), "UNREADABLE")
        .when(F.col("sheet").isNull(), "NO_SHEET")
        .otherwise(OK)
    )
    return matches.select(
        "upload_id",
        "error",
        outcome.alias("outcome"),
        F.array_size("sheets").alias("sheet_count"),
        "sheet.*",
    )


def find_client_sheet(
    outlines: DataFrame, candidates: Sequence[str] = CLIENT_SHEET_NAMES
) -> DataFrame:
    """Find each workbook's client sheet by trying `candidates` in order, then the first partial name match."""
    names = F.col("folded_names")
    exact_matches = F.array_intersect(F.lit(list(candidates)), names)
    partial_matches = F.filter(
        names, lambda name: name.contains("visao") & name.contains("cliente")
    )
    normalized_df = outlines.withColumn(
        "folded_names", F.transform("sheets.sheet_name", fold_sheet_name)
    )
    return _with_matching_sheet(
        normalized_df, names, F.get(F.concat(exact_matches, partial_matches), 0)
    )


def find_sheet_named(outlines: DataFrame, name: str = CLIENT_SHEET) -> DataFrame:
    """Find the sheet with exactly this name in each workbook."""
    return _with_matching_sheet(outlines, F.col("sheets.sheet_name"), F.lit(name))


def check_headers(
    sheets: DataFrame, required: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Validate each sheet's headers, adding normalized `column_names`, `missing` required columns and a `verdict`."""
    names = F.col("column_names")
    outcome = F.col("outcome")
    verdict = (
        F.when(outcome != OK, outcome)
        .when(F.size(F.array_distinct(names)) < F.size(names), "HEADER_CLASH")
        .when(F.size("missing") > 0, "MISSING_COLUMNS")
        .otherwise(OK)
    )
    return (
        sheets.withColumn("column_names", F.transform("headers.header", standard_name))
        .withColumn("missing", F.array_except(column_names_array(required), names))
        .withColumn("verdict", verdict)
    )


def list_headers(checked_df: DataFrame) -> DataFrame:
    """Return one row per header with its normalized name, flagging name collisions within the sheet."""
    headers = checked_df.select(
        "upload_id", F.inline(F.arrays_zip("headers", "column_names"))
    )
    normalized_df = headers.select(
        "upload_id", "headers.*", F.col("column_names").alias("column_name")
    )
    return normalized_df.withColumn(
        "clash", F.count("*").over(Window.partitionBy("upload_id", "column_name")) > 1
    )


def list_missing_columns(checked_df: DataFrame) -> DataFrame:
    """Return one row per required column missing from a sheet."""
    missing_df = checked_df.select(
        "upload_id", F.explode("missing").alias("column_name")
    )
    return missing_df.withColumn(
        "essential",
        F.array_contains(column_names_array(REQUIRED_COLUMNS), F.col("column_name")),
    )


def unknown_headers() -> Column:
    """Return the headers of a checked sheet that do not match any report column."""
    pairs = F.arrays_zip("headers", "column_names")
    return F.filter(
        pairs,
        lambda pair: ~F.array_contains(
            column_names_array(REPORT_COLUMNS), pair["column_names"]
        ),
    )["headers"]


def extract_rows(
    uploads: DataFrame, checked_df: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Extract the raw data rows of the given sheets into the 80 source columns. Missing columns are null.

    If `keep_unknown` is set, include the cells under `unknown_headers` as the array `unknown_cells`.
    """

    def get_column_number(name: Column) -> Column:
        return F.get(
            "headers.col_no", F.array_position("column_names", name).cast("int") - 1
        )

    column_numbers = F.transform(column_names_array(SOURCE_COLUMNS), get_column_number)
    select_exprs = [
        f"cells[{index}] AS {name}" for index, name in enumerate(SOURCE_COLUMNS)
    ]
    if keep_unknown:
        column_numbers = F.concat(column_numbers, unknown_headers()["col_no"])
        select_exprs.append(
            f"slice(cells, {len(SOURCE_COLUMNS) + 1}, array_size(cells)) AS unknown_cells"
        )
    rows = read_rows(uploads, checked_df.withColumn("columns", column_numbers))
    return rows.filter(F.col("row_no") > HEADER_ROW).selectExpr(
        "upload_id", "row_no", *select_exprs
    )


def judge_workbooks(
    checked_df: DataFrame, flagged_df: DataFrame, max_bad_pct: float = MAX_BAD_PCT
) -> DataFrame:
    """Return each file's final `verdict` and row counts, given the flagged rows of files with valid headers."""
    verdict = F.col("verdict")
    counts = {
        name: F.when(verdict == OK, F.coalesce(name, F.lit(0)))
        for name in ("rows_total", "rows_bad", "rows_ok")
    }
    joined_df = checked_df.join(
        quality_gate(flagged_df, max_bad_pct, key="upload_id"), "upload_id", "left"
    )
    results = joined_df.withColumns(
        counts
        | {"verdict": F.when(~F.col("passed"), TOO_MANY_BAD_ROWS).otherwise(verdict)}
    )
    return results.drop("bad_pct", "passed")


def rejection_reason() -> Column:
    """Return the reason a file failed the header checks or quality gate, or null if it passed."""
    detail = F.coalesce(
        "error",
        F.when(F.col("verdict") == "MISSING_COLUMNS", F.array_join("missing", ", ")),
    )
    return F.when(F.col("verdict") != OK, F.concat_ws(": ", "verdict", detail))
