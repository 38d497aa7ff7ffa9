"""Two-pass XLSX parsing on the executors.

The first pass validates each file and lists its sheets, their headers and the split points of
large sheets. Spark then selects the required sheets and columns, and the second pass streams
their rows. Only cell values are read.

Text cells reference a shared string table, which can be as large as the sheets. Each task caches
only the start of the table, where the frequent strings are. Cells that use the remaining
(overflow) strings are emitted as references and resolved by a join with the rest of the table.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import lru_cache
from itertools import batched, chain, islice, product
from string import ascii_uppercase
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clientbook.functions.dates import SERIAL_EPOCH
from clientbook.operators.skew import (
    lookup_join,
    fits_broadcast_limit,
    row_bytes,
    salted_join,
)
from clientbook.session import shuffle_partitions
from clientbook.sources.folders import materialize

# Pickle this module by value so the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cell values treated as null.
EMPTY_TEXTS = frozenset(
    {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None", "<NA>"}
)

# Ids of the built-in date and time number formats.
DATE_FORMAT_IDS = frozenset(map(str, chain(range(14, 23), range(45, 48))))

# Target XML size per sheet split. Each split needs a copy of the file, so very large sheets use larger splits.
PART_BYTES = 16 * 1024 * 1024
PARTS_PER_SHEET = 32

# Per-task memory limit for caching a workbook's shared strings.
HELD_STRING_BYTES = 16 * 1024 * 1024

# Prefix that marks a cell as a shared string index. It is illegal in XML, so it cannot collide with real text.
_REFERENCE = "\0"

HEADER_ROW = -1
_MAX_ROWS, _MAX_COLUMNS = 1 << 20, 1 << 14
_BLOCK_BYTES = 1 << 16
_BATCH_ROWS = 2000

# Match row and cell addresses that are not obviously within worksheet limits.
_UNUSUAL_VALUE = re.compile(
    rb"""r\s*+=\s*+["'](?![A-Z]{0,2}+[1-9][0-9]{0,5}+["'])([^"'<>]*+)["']"""
)
_UNUSUAL_ADDRESS = re.compile(
    rb"<(?:\w++:)?+(c|row)(?:\s[^<>]*?)??\s" + _UNUSUAL_VALUE.pattern
)

# Zero-based indexes of columns A to ZZ.
_FIRST_COLUMNS = {
    "".join(name): index
    for index, name in enumerate(product(["", *ascii_uppercase], ascii_uppercase))
}

OUTLINE_SCHEMA = """
    error string,
    sheets array<struct<
        sheet_index: int, sheet_name: string, string_limit: bigint,
        headers: array<struct<col_no: int, header: string>>,
        parts: array<struct<preamble: bigint, start: bigint, first_row: bigint, end_row: bigint>>>>
"""
ROW_SCHEMA = "sheet_index int, sheet_name string, row_no bigint, cells array<string>"


class _Workbook:
    """Reader for the sheets, shared strings and date styles of an XLSX archive.

    `strings` caches up to `string_limit` bytes (no limit if None). `is_filled` flags every non-empty shared string.
    """

    def __init__(self, content: bytes, string_limit: int | None):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_path = self._links("")["officeDocument"]
        root = self._tree(workbook_path)
        rels = self._links(workbook_path)
        self.namespace = root.tag.removesuffix("workbook")
        self.sheets = [
            (
                sheet.attrib["name"],
                rels[
                    {key.rpartition("}")[2]: value for key, value in sheet.items()}[
                        "id"
                    ]
                ],
            )
            for sheet in root.find("{*}sheets")
        ]
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true")
            for item in root.iterfind("{*}workbookPr")
        )
        self.epoch = datetime(1904, 1, 1) if uses_1904_epoch else SERIAL_EPOCH
        self.date_styles = (
            _find_date_styles(self._tree(rels["styles"])) if "styles" in rels else set()
        )
        self._strings_path = rels.get("sharedStrings")
        self.strings = []
        self.is_filled = bytearray()
        remaining_bytes = sys.maxsize if string_limit is None else string_limit
        for text in self._shared_strings():
            self.is_filled.append(text not in EMPTY_TEXTS)
            if (remaining_bytes := remaining_bytes - sys.getsizeof(text)) >= 0:
                self.strings.append(text)

    def _shared_strings(self) -> Iterator[str]:
        items = (
            _iter_children(self._blocks(self._strings_path), "{*}sst")
            if self._strings_path
            else ()
        )
        return map(self._joined_text, items)

    def further_strings(self) -> Iterator[tuple[str, str]]:
        """Yield (reference, text) for each shared string that is not cached."""
        overflow = islice(enumerate(self._shared_strings()), len(self.strings), None)
        return ((f"{_REFERENCE}{index}", text) for index, text in overflow)

    def _tree(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(path))

    def _links(self, path: str) -> dict[str, str]:
        """Return an archive member's relationship targets, keyed by both relationship id and type."""
        folder, name = posixpath.split(path)
        rels = {}
        for rel in self._tree(posixpath.join(folder, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            rels[rel.get("Id")] = rels[rel.get("Type").rpartition("/")[2]] = target
        return rels

    def _blocks(self, path: str, preamble: int = 0, start: int = 0) -> Iterator[bytes]:
        """Yield the first `preamble` bytes of an archive member, then its blocks from offset `start` onward."""
        with self.archive.open(path) as stream:
            yield stream.read(preamble)
            stream.seek(start)
            yield from iter(lambda: stream.read(_BLOCK_BYTES), b"")

    def _joined_text(self, item: ElementTree.Element) -> str:
        text_tag = self.namespace + "t"
        if len(item) == 1 and item[0].tag == text_tag:
            return item[0].text or ""
        return "".join(
            [
                item.findtext(text_tag, ""),
                *(
                    run.findtext(text_tag, "")
                    for run in item.findall(self.namespace + "r")
                ),
            ]
        )

    def _stored_text(self, kind: str | None, style: str | None, value: str) -> str:
        """Convert a raw cell value to text. Error cells and values invalid for their type become empty strings."""
        try:
            if kind in (None, "n") and (style or "0") in self.date_styles:
                return str(self.epoch + timedelta(seconds=round(float(value) * 86400)))
            if kind in (None, "n"):
                return (
                    str(int(value))
                    if value.isdigit()
                    else format(Decimal(repr(float(value))).normalize(), "f")
                )
            if kind == "s":
                index = range(len(self.is_filled))[int(value)]
                if index < len(self.strings):
                    return self.strings[index]
                return f"{_REFERENCE}{index}" if self.is_filled[index] else ""
            if kind == "d":
                return f"{datetime.fromisoformat(value):%Y-%m-%d %H:%M:%S}"
        except (ValueError, OverflowError, IndexError):
            return ""
        return {"b": str(value in ("1", "true")), "e": ""}.get(kind, value)

    def rows(
        self, path: str, preamble: int = 0, start: int = 0
    ) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield the non-empty rows of a sheet as (row number, {column number: text}).

        A row or cell without an address is placed directly after the previous one.
        """
        value_tag = self.namespace + "v"
        inline_tag = self.namespace + "is"
        decode_value = lru_cache(1 << 16)(self._stored_text)
        row_no = HEADER_ROW - 1
        for row in _iter_children(
            self._blocks(path, preamble, start), "*/{*}sheetData"
        ):
            row_no = max(_parse_row_number(row.attrib, default=HEADER_ROW), row_no + 1)
            cells, col_no = {}, -1
            for cell in row:
                explicit_col_no = _parse_column_number(
                    cell.get("r", "").rstrip("0123456789")
                )
                kind = cell.get("t")
                col_no = col_no + 1 if explicit_col_no is None else explicit_col_no
                if kind == "inlineStr":
                    text = "".join(map(self._joined_text, cell.findall(inline_tag)))
                else:
                    value = cell.findtext(value_tag)
                    text = decode_value(kind, cell.get("s"), value) if value else ""
                if text not in EMPTY_TEXTS:
                    cells[col_no] = text
            if cells:
                yield row_no, cells

    def parts(self, path: str, part_bytes: int) -> list[dict[str, int]]:
        """Split a sheet at numbered rows about every `part_bytes`. Raise on malformed XML or invalid addresses."""
        part_bytes = max(
            part_bytes, self.archive.getinfo(path).file_size // PARTS_PER_SHEET
        )
        parser = expat.ParserCreate()
        split_points = []

        def record_split_point(tag: str, attributes: dict[str, str]) -> None:
            if tag.rpartition(":")[2] == "row":
                split_points.append(
                    (
                        parser.CurrentByteIndex,
                        _parse_row_number(attributes, default=None),
                    )
                )
                # With no handler set, the parser checks the XML up to the next split point at native speed.
                parser.StartElementHandler = None

        offset = 0
        for block in _validate_cell_addresses(self._blocks(path)):
            if not split_points or offset - split_points[-1][0] >= part_bytes:
                parser.StartElementHandler = record_split_point
            parser.Parse(block)
            offset += len(block)
        parser.Parse(b"", True)
        if not split_points:
            return []
        preamble = split_points[0][0]
        split_points = [
            (preamble, HEADER_ROW),
            *(point for point in split_points[1:] if point[1] is not None),
        ]
        return [
            {
                "preamble": preamble,
                "start": start,
                "first_row": first_row,
                "end_row": end_row,
            }
            for (start, first_row), (_, end_row) in zip(
                split_points, [*split_points[1:], (offset, sys.maxsize)]
            )
        ]


def _iter_children(
    blocks: Iterator[bytes], parent_path: str
) -> Iterator[ElementTree.Element]:
    """Parse XML incrementally and yield the children of `parent_path`, releasing them after use."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    parent = None
    for block in blocks:
        parser.feed(block)
        if (parent := document.find(parent_path)) is not None:
            yield from parent[:-1]
            del parent[:-1]
    if hasattr(parser, "flush"):
        parser.flush()
    yield from document.iterfind(f"{parent_path}/*")


def _parse_row_number(attributes: dict[str, str], default: int | None) -> int | None:
    """Parse a row number so that the first data row is 0. Return `default` if it is missing or invalid."""
    address = attributes.get("r", "")
    return (
        int(address) - 2
        if len(address) <= 7 and address.isdecimal() and int(address) <= _MAX_ROWS
        else default
    )


def _parse_column_number(letters: str) -> int | None:
    """Convert column letters to a zero-based index, or None if they are invalid."""
    if len(letters) < 3:
        return _FIRST_COLUMNS.get(letters)
    if not re.fullmatch("[A-Z]{3}", letters):
        return None
    number = sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )
    return number - 1 if number <= _MAX_COLUMNS else None


def _validate_cell_addresses(blocks: Iterator[bytes]) -> Iterator[bytes]:
    """Yield sheet XML unchanged, raising on an invalid address because its value could end up in the wrong column."""
    carryover = b""
    for block in blocks:
        text, bracket, rest = (carryover + block).rpartition(b"<")
        carryover = bracket + rest[:_BLOCK_BYTES]
        # Prefilter on the attribute value, which is much faster than matching the whole tag.
        for tag, raw_address in (
            _UNUSUAL_ADDRESS.findall(text) if _UNUSUAL_VALUE.search(text) else ()
        ):
            address = raw_address.decode(errors="replace")
            letters = address.rstrip("0123456789")
            is_valid_row = _parse_row_number(
                {"r": address.removeprefix(letters)}, default=None
            ) not in (None, HEADER_ROW - 1)
            if not is_valid_row or (
                _parse_column_number(letters) is None if tag == b"c" else letters
            ):
                raise ValueError(
                    f"the address {address[:20]!r} lies outside any worksheet"
                )
        yield block


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indexes of cell styles whose number format has a date or time token outside its literals."""
    is_date_format = dict.fromkeys(DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/*"):
        format_code = re.sub(
            r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_format.get("formatCode", "")
        )
        is_date_format[custom_format.get("numFmtId")] = bool(
            re.search("[dmyhs]", format_code, re.IGNORECASE)
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/*"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format.get(style.get("numFmtId"))
    }


def _read_headers(workbook: _Workbook, path: str) -> list[tuple[int, str]]:
    row_no, cells = next(workbook.rows(path), (None, {}))
    headers = sorted(cells.items()) if row_no == HEADER_ROW else []
    references = {header for _, header in headers if header.startswith(_REFERENCE)}
    lookup = dict(
        islice(
            (entry for entry in workbook.further_strings() if entry[0] in references),
            len(references),
        )
    )
    return [(col_no, lookup.get(header, header)) for col_no, header in headers]


def _parse_outline(
    upload: dict, part_bytes: int, held_string_bytes: int
) -> Iterator[tuple]:
    try:
        workbook = _Workbook(upload["content"], held_string_bytes)
        string_limit = (
            held_string_bytes
            if len(workbook.strings) < len(workbook.is_filled)
            else None
        )
        sheets = [
            (
                index,
                name,
                string_limit,
                _read_headers(workbook, path),
                workbook.parts(path, part_bytes),
            )
            for index, (name, path) in enumerate(workbook.sheets)
        ]
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt input can raise any exception in the ZIP and XML readers; one bad upload must not fail the others.
        yield upload["upload_id"], f"{type(error).__name__}: {error}", None
    else:
        yield upload["upload_id"], None, sheets


def _iter_part_rows(
    workbook: _Workbook, sheet_index: int, columns: list[int] | None, part: dict
) -> Iterator[tuple]:
    name, path = workbook.sheets[sheet_index]
    next_row, null_cells = part["first_row"], [None] * len(columns or ())
    # Empty rows are emitted only if a non-empty row follows, so read past the split's end to the next non-empty row.
    for row_no, cells in workbook.rows(path, part["preamble"], part["start"]):
        yield from (
            (sheet_index, name, i, null_cells)
            for i in range(next_row, min(row_no, part["end_row"]))
        )
        if row_no >= part["end_row"]:
            return
        yield sheet_index, name, row_no, list(
            map(cells.get, range(max(cells) + 1) if columns is None else columns)
        )
        next_row = max(next_row, row_no + 1)


def _iter_file_rows(task: dict) -> Iterator[tuple]:
    workbook = _Workbook(task["content"], task["string_limit"])
    return (
        (task["upload_id"], *row)
        for split in task["pieces"]
        for row in _iter_part_rows(workbook, **split)
    )


def _iter_overflow_strings(task: dict) -> Iterator[tuple]:
    return (
        (task["upload_id"], *entry)
        for entry in _Workbook(task["content"], task["string_limit"]).further_strings()
    )


def _flat_map(files_df: DataFrame, decode, ddl: str) -> DataFrame:
    """Flat-map `decode` over the files. Each tuple it yields holds an `upload_id` followed by the columns in `ddl`."""
    schema = StructType([files_df.schema["upload_id"], *StructType.fromDDL(ddl)])
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(batch.num_rows)
        )
        for rows in batched(chain.from_iterable(map(decode, records)), _BATCH_ROWS):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    return files_df.mapInArrow(decode_batches, schema)


def read_outlines(
    uploads_df: DataFrame,
    part_bytes: int = PART_BYTES,
    held_string_bytes: int = HELD_STRING_BYTES,
) -> DataFrame:
    """Return one row per upload with its `sheets` metadata in workbook order, or an `error` if it is unreadable.

    If a workbook's shared strings exceed `held_string_bytes`, each sheet's `string_limit` is set to that value.
    """
    files_df = uploads_df.select("upload_id", "content")
    return _flat_map(
        files_df,
        lambda upload: _parse_outline(upload, part_bytes, held_string_bytes),
        OUTLINE_SCHEMA,
    )


def _resolve_references(rows: DataFrame, strings_df: DataFrame) -> DataFrame:
    """Replace shared string references with their text. Salt the join for skew: one string may fill a whole column."""

    def is_reference(cell: Column) -> Column:
        return cell.startswith(_REFERENCE)

    indexed_df = materialize(rows.withColumn("serial", F.monotonically_increasing_id()))
    reference = F.explode(F.array_distinct(F.filter("cells", is_reference))).alias(
        "reference"
    )
    matched_df = salted_join(
        indexed_df.select("serial", "upload_id", reference),
        strings_df,
        ["upload_id", "reference"],
        "serial",
    )
    lookup_df = matched_df.groupBy("serial").agg(
        F.expr("map_from_entries(collect_list(struct(reference, text))) AS texts")
    )
    cells = F.transform(
        "cells",
        lambda cell: F.when(is_reference(cell), F.col("texts")[cell]).otherwise(cell),
    )
    return (
        indexed_df.join(lookup_df, "serial", "left")
        .withColumn("cells", cells)
        .select(*rows.columns)
    )


def read_rows(uploads_df: DataFrame, sheets_df: DataFrame) -> DataFrame:
    """Read the selected sheets from the header row (-1) to the last non-empty row, each row as an array of `cells`.

    `sheets_df` holds `upload_id`, `sheet_index`, `string_limit` and `parts` from `read_outlines`, plus
    `columns`: the column indexes to read in output order, or null for all columns.

    Each file is decoded by the single task that reads it. Splits are distributed across tasks, each
    with a copy of its file, only when there are fewer files than cores.
    """
    spark = uploads_df.sparkSession
    file_keys = ["upload_id", "string_limit"]
    selected_df = sheets_df.where(F.array_size("parts") > 0).select(
        *file_keys, "sheet_index", "columns", "parts"
    )
    full_sheet_split = F.col("parts")[0].withField("end_row", F.lit(sys.maxsize))
    file_specs_df = selected_df.groupBy(*file_keys).agg(
        F.collect_list(
            F.struct("sheet_index", "columns", full_sheet_split.alias("part"))
        ).alias("pieces")
    )
    agg_exprs = [
        F.count("*"),
        F.sum(row_bytes([*file_keys, "pieces"])),
        F.count("string_limit"),
    ]
    file_count, size_bytes, overflow_file_count = (
        file_specs_df.withColumn("pieces", F.to_json("pieces")).agg(*agg_exprs).first()
    )
    files_df = uploads_df.select("upload_id", "content")
    if not fits_broadcast_limit(size_bytes):
        # An explicit partition count stops Spark from coalescing the input splits into ever larger tasks.
        num_partitions = max(files_df.rdd.getNumPartitions(), shuffle_partitions(spark))
        tasks_df = files_df.repartition(num_partitions, "upload_id").join(
            file_specs_df.hint("shuffle_hash"), "upload_id"
        )
    elif file_count >= spark.sparkContext.defaultParallelism:
        tasks_df = files_df.join(F.broadcast(file_specs_df), "upload_id")
    else:
        splits_df = files_df.join(F.broadcast(selected_df), "upload_id").withColumn(
            "part", F.explode("parts")
        )
        single_split = F.array(F.struct("sheet_index", "columns", "part")).alias(
            "pieces"
        )
        # An explicit partition count stops Spark from coalescing partitions that are small but expensive to process.
        tasks_df = splits_df.select(*file_keys, "content", single_split).repartition(
            shuffle_partitions(spark)
        )
    rows = _flat_map(tasks_df, _iter_file_rows, ROW_SCHEMA)
    if not overflow_file_count:
        return rows
    overflow_files_df = lookup_join(
        files_df,
        file_specs_df.where("string_limit IS NOT NULL").select(*file_keys),
        ["upload_id"],
        "upload_id",
    )
    return _resolve_references(
        rows,
        materialize(
            _flat_map(
                overflow_files_df,
                _iter_overflow_strings,
                "reference string, text string",
            )
        ),
    )
