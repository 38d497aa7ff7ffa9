"""Pure-Python reference implementation of the rules, applied per value and per load to verify the Spark jobs."""

from __future__ import annotations

import io
import re
import unicodedata
import zipfile
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from xml.dom import minidom

from clientbook.layout import (
    CLIENT_ID,
    REPORT_DATE,
    SOURCE_COLUMNS,
    SOURCE_FIELDS,
    TAX_ID_COLUMNS,
)

WHITE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and not "\x1c" <= char <= "\x1f"
)

Sheet = dict[tuple[int, int], str]


def clean(cell: str | None) -> str | None:
    text = (cell or "").strip(WHITE_SPACE)
    if text.lower() in ("", "nan", "none", "nat", "null", "<na>"):
        return None
    return text.partition(".")[0] if re.fullmatch(r"-?[0-9]+\.0+", text) else text


def tax_id(cell: str | None) -> str | None:
    return "".join(char for char in clean(cell) or "" if char in "0123456789") or None


def amount(cell: str | None) -> float | None:
    text = "".join(char for char in clean(cell) or "" if char in "0123456789,.-")
    try:
        return float(text.replace(".", "").replace(",", ".") if "," in text else text)
    except ValueError:
        return None


def _parse_excel_serial(text: str) -> datetime:
    return datetime(1899, 12, 30) + timedelta(seconds=int(float(text) * 86400 + 0.5))


def time(cell: str | None) -> datetime | None:
    text = (cell or "").strip(WHITE_SPACE)
    if re.fullmatch(r"[0-9]{1,5}(\.[0-9]+)?", text):
        return _parse_excel_serial(text)
    match = re.fullmatch(
        r"(\d+)([/.-])(\d+)\2(\d+)(?:[ T](\d\d):(\d\d)(?::(\d\d))?)?", text, re.ASCII
    )
    if not match:
        return None
    first, separator, month, last, *time_parts = match.groups("0")
    if (len(first), separator, len(month), len(last)) == (4, "-", 2, 2):
        year, day = first, last
    elif max(len(first), len(month)) <= 2 and (
        len(last) == 4 or (separator, len(last)) == ("/", 2)
    ):
        year, day = ("20" + last)[-4:], first
    else:
        return None
    try:
        return datetime(*map(int, (year, month, day, *time_parts)))
    except ValueError:
        return None


def report_date(cell: str | None) -> str | None:
    return str(time(cell)) if time(cell) else clean(cell)


def clean_row(row: dict) -> dict:
    cleaners = dict.fromkeys(TAX_ID_COLUMNS, tax_id) | {REPORT_DATE: report_date}
    return {
        column: cleaners.get(column, clean)(row.get(column))
        for column in SOURCE_COLUMNS
    }


def plain(text: str) -> str:
    return "".join(
        char for char in unicodedata.normalize("NFKD", text) if ord(char) < 128
    )


def fold(text: str | None) -> str:
    return " ".join(re.findall(r"\w+", plain(text or ""))).upper()


def column_name(header: str) -> str:
    words = [
        "pct" if word == "%" else word
        for word in re.findall("[a-z0-9]+|%", plain(header).lower())
    ]
    return "_".join(["col", *words] if words and words[0][0].isdigit() else words)


def pack(cells: Iterable[str | None]) -> str:
    return "|".join(
        r"\N" if cell is None else re.sub(r"([|\\])", r"\\\1", cell) for cell in cells
    )


def merge_load(state: dict[str, dict], rows: Iterable[dict]) -> list[tuple]:
    """Upsert one load of raw rows into `state` and return (client, field, old, new) for each source change event."""
    latest_by_client = {}
    for row in sorted(map(clean_row, rows), key=lambda row: row[REPORT_DATE] or ""):
        latest_by_client[row[CLIENT_ID]] = row
    events = []
    for key, row in latest_by_client.items():
        existing = state.get(key)
        if key is None or (
            existing and (row[REPORT_DATE] or "") < (existing[REPORT_DATE] or "")
        ):
            continue
        if existing:
            events += [
                (key, name, existing[name], row[name])
                for name in SOURCE_FIELDS
                if existing[name] != row[name]
            ]
        else:
            events.append((key, None, None, None))
        state[key] = row
    return events


def read_workbook(content: bytes) -> list[tuple[str, Sheet]] | None:
    """Return each sheet's name and cell values keyed by (row, column). Supports only the test workbook layout."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def find_elements(path: str, tag: str) -> list:
        return minidom.parseString(archive.read(path)).getElementsByTagName(tag)

    def get_text(element: minidom.Element, tag: str) -> str:
        return "".join(
            node.data
            for part in element.getElementsByTagName(tag)
            for node in part.childNodes
        )

    def decode(cell: minidom.Element) -> str:
        kind = cell.getAttribute("t")
        value = get_text(cell, "v")
        if kind in ("inlineStr", "e") or not value:
            return get_text(cell, "t")
        if kind:
            return (
                shared_strings[int(value)]
                if kind == "s"
                else str(value == "1") if kind == "b" else value
            )
        return (
            str(_parse_excel_serial(value))
            if cell.getAttribute("s") in ("1", "2")
            else f"{Decimal(value).normalize():f}"
        )

    def parse_address(cell: minidom.Element) -> tuple[int, int]:
        letters, number = re.fullmatch(
            "([A-Z]{1,2})([0-9]+)", cell.getAttribute("r")
        ).groups()
        return (
            int(number) - 2,
            (ord(letters[0]) - 64) * 26 * (len(letters) - 1) + ord(letters[-1]) - 65,
        )

    shared_strings = [
        get_text(item, "t")
        for path in archive.namelist()
        if "trings" in path
        for item in find_elements(path, "si")
    ]
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {rel.getAttribute("Id"): rel.getAttribute("Target") for rel in rels}
    null_values = (
        "",
        "NA",
        "N/A",
        "n/a",
        "#N/A",
        "NULL",
        "null",
        "NaN",
        "nan",
        "None",
        "<NA>",
    )
    sheets = []
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        cells = {
            parse_address(cell): decode(cell)
            for cell in find_elements(f"xl/{targets[sheet.getAttribute('r:id')]}", "c")
        }
        sheets.append(
            (
                sheet.getAttribute("name"),
                {
                    address: text
                    for address, text in cells.items()
                    if text not in null_values
                },
            )
        )
    return sheets


def client_sheet_index(sheets: list[tuple[str, Sheet]]) -> int | None:
    names = [" ".join(plain(name).lower().split()) for name, _ in sheets]
    partial_matches = [name for name in names if "visao" in name and "cliente" in name]
    candidates = [
        name
        for name in (
            "visao cliente",
            "visao_cliente",
            "visaocliente",
            "dados",
            *partial_matches,
        )
        if name in names
    ]
    return (
        max(index for index, name in enumerate(names) if name == candidates[0])
        if candidates
        else None
    )


def headers(sheet: Sheet) -> dict[int, str]:
    return {col_no: text for (row_no, col_no), text in sheet.items() if row_no == -1}


def data_rows(sheet: Sheet) -> list[dict]:
    col_indexes = {
        column_name(header): col_no for col_no, header in headers(sheet).items()
    }
    row_count = max((row_no + 1 for row_no, _ in sheet), default=0)
    return [
        {name: sheet.get((row_no, col_indexes.get(name))) for name in SOURCE_COLUMNS}
        for row_no in range(row_count)
    ]
