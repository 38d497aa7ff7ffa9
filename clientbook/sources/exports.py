"""CSV report exports with user-facing display headers. An existing directory is never overwritten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientbook.functions.display import display_header, format_fields
from clientbook.layout import DERIVED_SCHEMA, REPORT_COLUMNS
from clientbook.operators.columns import columns_to_array
from clientbook.sources.named_files import write_named_files

# Escape quotes by doubling them, as spreadsheets expect. Cell contents are never trimmed or converted.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV isn't splittable, so one task reads a whole file. This caps a report file at about 128 MB.
ROWS_PER_FILE = 100_000


def write_report(report: DataFrame, path: str, file_format: str = "csv") -> None:
    """Write a report with display headers as CSV, Parquet or any other format Spark supports."""
    writer = report.toDF(*map(display_header, report.columns)).write.option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )
    writer.options(**(CSV_OPTIONS if file_format == "csv" else {})).format(
        file_format
    ).save(path)


def read_report(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """Read report files, using their headers as column names. CSV values are read as strings."""
    return (
        spark.read.options(**(CSV_OPTIONS if file_format == "csv" else {}))
        .format(file_format)
        .load(path)
    )


def summarize_export(df: DataFrame) -> DataFrame:
    """Profile each column of an export: row count, non-null count and, for text columns, total length."""
    headers = df.columns
    cells = df.select(F.posexplode(columns_to_array(headers)).alias("place", "cell"))
    counts = cells.groupBy("place").agg(
        F.count("*").alias("row_count"),
        F.count("cell").alias("filled"),
        F.sum(F.length("cell")).alias("total_chars"),
    )
    columns = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(headers)).alias("place", "header")
    )
    numeric_headers = [
        display_header(name)
        for name, dtype in DERIVED_SCHEMA.items()
        if dtype != "string"
    ]
    return (
        columns.join(counts, "place", "left")
        .fillna(0)
        .select(
            (F.col("place") + 1).alias("position"),
            "header",
            "row_count",
            "filled",
            F.when(~F.col("header").isin(numeric_headers), F.col("total_chars")).alias(
                "total_chars"
            ),
        )
    )


def _csv_line(cells: Column) -> Column:
    quote = F.lit('"')
    return F.array_join(
        F.transform(
            cells,
            lambda cell: F.concat(quote, F.replace(cell, quote, F.lit('""')), quote),
        ),
        ",",
        "",
    )


def write_report_per_upload(
    df: DataFrame, unknown_headers: DataFrame, path: str
) -> None:
    """Write one `report.csv` per `upload_id`, with the report columns followed by that workbook's unknown columns.

    Headers vary by file, so the CSV lines are built manually. Each file is written and named by a
    single task, and its size is bounded by the worksheet row limit.
    """
    known_headers = F.lit([display_header(name) for name in REPORT_COLUMNS])
    header_df = unknown_headers.select(
        "upload_id",
        F.lit(-1).alias("row_no"),
        F.concat(known_headers, "headers").alias("cells"),
    )
    data_df = df.select(
        "upload_id",
        "row_no",
        F.concat(format_fields(REPORT_COLUMNS), "unknown_cells").alias("cells"),
    )
    lines = header_df.unionByName(data_df).select(
        F.format_string(
            "upload_id=%s/report.csv", F.url_encode(F.col("upload_id").cast("string"))
        ).alias("name"),
        F.col("row_no").alias("position"),
        F.concat(_csv_line(F.col("cells")), F.lit("\n")).alias("content"),
    )
    write_named_files(lines, path)
