"""Test data builders. All names, tax ids and contacts are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clientbook.layout import CLIENT_ID, JOB_ID, REPORT_DATE, SOURCE_COLUMNS
from clientbook.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
OLD_LAYOUT_COLUMNS = (
    "faixa_max",
    "threshiold_cash_in",
    "threshold_saldo_medio",
    "status_qualificacao",
    "nivel_conta",
)

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Styles 1 to 3 are a built-in date format, a custom date format, and a currency format with date-like literals.
_STYLES = f"""<styleSheet xmlns="{_MAIN}"><numFmts>
    <numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>
    <numFmt numFmtId="165" formatCode="[Red]&quot;dias&quot;\\m#,##0.00"/></numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


def at(day: float) -> datetime:
    """Return the timestamp for a possibly fractional day of February 2026."""
    return datetime(2026, 1, 31) + timedelta(days=day)


def client(
    tax_id: str | None, report_date: str | None = "2026-02-01", **cells: str | None
) -> dict:
    return {CLIENT_ID: tax_id, REPORT_DATE: report_date, **cells}


def load(job: str, day: float, *rows: dict) -> list[dict]:
    """Add load metadata (job id, row number and load timestamp) to each row."""
    return [
        {JOB_ID: job, "row_no": row_no, "loaded_at": at(day), **row}
        for row_no, row in enumerate(rows)
    ]


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    schema = SCHEMAS[name] | dict.fromkeys(
        OLD_LAYOUT_COLUMNS if name == "client_state" else (), "string"
    )
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({col: _ARROW_TYPES[dtype] for col, dtype in schema.items()}),
    )


def create_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema, filling missing columns with null."""
    return spark.createDataFrame(arrow_table(name, rows).select(list(SCHEMAS[name])))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), table_path(str(data_dir), name)
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class RawCell(str):
    """A cell's XML attributes and content, such as `t="b"><v>1</v>`, written verbatim."""


def _column_letters(col_idx: int) -> str:
    return (_column_letters(col_idx // 26 - 1) if col_idx >= 26 else "") + chr(
        ord("A") + col_idx % 26
    )


def sheet_xml(rows: Sequence[Sequence[object]], shared_strings: dict[str, int]) -> str:
    def cell_xml(value: object, address: str) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, str):
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    row_elements = (
        f'<row r="{row_no}">{"".join(cell_xml(value, f"{_column_letters(i)}{row_no}") for i, value in enumerate(row))}</row>'
        for row_no, row in enumerate(rows, start=1)
        if row
    )
    return f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(row_elements)}</sheetData></worksheet>'


def workbook(
    sheets: Mapping[str, Sequence[Sequence[object]] | str], properties: str = ""
) -> bytes:
    """Build an XLSX file from rows of values or raw sheet XML. Sheet files are numbered in reverse order."""

    def rels_xml(*targets: tuple[str, str]) -> str:
        relationships = (
            f'<Relationship Id="r{i}" Type="{_LINKS}/{kind}" Target="{uri}"/>'
            for i, (kind, uri) in enumerate(targets)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{"".join(relationships)}</Relationships>'

    shared_strings: dict[str, int] = {}
    paths = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    members = {
        f"xl/{path}": rows if isinstance(rows, str) else sheet_xml(rows, shared_strings)
        for path, rows in zip(paths, sheets.values())
    }
    sheet_tags = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{index}"/>'
        for index, name in enumerate(sheets)
    )
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    book_xml = f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}">{properties}<sheets>{sheet_tags}</sheets></workbook>'
    members |= {
        "_rels/.rels": rels_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": book_xml,
        "xl/_rels/workbook.xml.rels": rels_xml(
            *(("worksheet", path) for path in paths),
            ("styles", "/xl/styles.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/styles.xml": _STYLES,
        "xl/strings.xml": f'<sst xmlns="{_MAIN}">{strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, text in members.items():
            archive.writestr(zipfile.ZipInfo(path), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def client_sheet(*clients: dict, columns: Sequence[str] = SOURCE_COLUMNS) -> list[list]:
    return [
        [name.upper() for name in columns],
        *([row.get(name) for name in columns] for row in clients),
    ]


def upload(
    upload_id: int,
    content: bytes,
    filename: str = "carteira.xlsx",
    day: float | None = None,
) -> dict:
    return {
        "upload_id": upload_id,
        "filename": filename,
        "uploaded_at": at(day or upload_id),
        "content": content,
    }
