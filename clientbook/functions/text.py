"""Cleaning, normalization and serialization of text cells."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that spreadsheet tools write for missing values, matched case-insensitively.
NULL_MARKERS = ("nan", "none", "nat", "null", "<na>")

# (?U) makes \s match all Unicode whitespace, including non-breaking spaces. Possessive quantifiers keep
# matching time linear in the length of the cell.
_BLANK = rf"\s*+(?i:{'|'.join(NULL_MARKERS)})?\s*+"
_CONTENT = rf"(?sU)^(?!{_BLANK}\z)\s*+(-?[0-9]++(?=\.0++\s*+\z)|.*\S)"

_CELL_END, _NO_CELL = "\x1f", "\x1e"


def is_blank(cell: Column) -> Column:
    """Return whether the cell is null, empty, whitespace or a null marker."""
    return cell.isNull() | cell.rlike(rf"(?U)^{_BLANK}\z")


def are_blank(cells: Column, num_cells: int) -> Column:
    """Return whether all `num_cells` cells in an array are blank. A cell containing `|` fails the count check."""
    return F.array_join(cells, "|", "").rlike(
        rf"(?U)^{_BLANK}(?:\|{_BLANK}){{{num_cells - 1}}}\z"
    )


def clean_cell(cell: Column) -> Column:
    """Trim a cell, convert null markers to null and strip the `.0` that spreadsheets add to integers."""
    content = F.get(F.regexp_extract_all(cell, F.lit(_CONTENT), 1), 0)
    # Fast path: most report cells are empty or a flag, so skip the regex for them.
    for raw, cleaned in (("0.0", "0"), ("1", "1"), ("0", "0")):
        content = F.call_function("if", cell == raw, F.lit(cleaned), content)
    return F.nvl2(cell, content, cell)


def digits_only(text: Column) -> Column:
    """Extract the digits 0-9 from a string, or return null if there are none."""
    return F.when(text.rlike("[0-9]"), F.regexp_replace(text, "[^0-9]+", ""))


def clean_tax_id(cell: Column) -> Column:
    """Normalize a tax id to digits only. Does not restore leading zeros or validate check digits."""
    return F.when(cell.rlike(r"^[0-9]++\z"), cell).when(
        cell.rlike("[0-9]"),
        F.regexp_replace(F.regexp_extract(cell, _CONTENT, 1), "[^0-9]+", ""),
    )


@cache
def _build_ascii_mappings() -> tuple[dict[str, str], dict[str, str]]:
    """Build the single-character and multi-character ASCII replacement maps from NFKD decompositions."""
    single_char_map, multi_char_map = {}, {}
    # Only ideographs decompose beyond the first two Unicode planes.
    for char in filter(unicodedata.decomposition, map(chr, range(0x80, 0x20000))):
        ascii_form = "".join(filter(str.isascii, unicodedata.normalize("NFKD", char)))
        if ascii_form:
            (single_char_map if len(ascii_form) == 1 else multi_char_map)[
                char
            ] = ascii_form
    return single_char_map, multi_char_map


def to_ascii(text: Column) -> Column:
    """Apply Unicode NFKD normalization and drop all non-ASCII characters.

    Spark has no normalization function, so decompositions are applied with `translate`. A string is only
    split into characters if it contains a ligature or similar symbol that expands to multiple characters.
    """
    single_char_map, multi_char_map = _build_ascii_mappings()
    entries = "\n".join(
        f"{char}\t{ascii_form}" for char, ascii_form in multi_char_map.items()
    )
    expansions = F.str_to_map(F.lit(entries), F.lit("\n"), F.lit("\t"))
    characters = F.transform(
        F.split(text, ""),
        lambda char: F.coalesce(F.try_element_at(expansions, char), char),
    )
    has_ligature = F.translate(text, "".join(multi_char_map), "") != text
    expanded = F.when(has_ligature, F.array_join(characters, "")).otherwise(text)
    translated = F.translate(
        expanded, "".join(single_char_map), "".join(single_char_map.values())
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, text).otherwise(
        F.regexp_replace(translated, r"\P{ASCII}+", "")
    )


def fold_text(text: Column) -> Column:
    """Build a match key that ignores case, accents and punctuation: `Ltda.` becomes `LTDA`, null becomes `""`."""
    return F.coalesce(
        F.upper(F.trim(F.regexp_replace(to_ascii(text), r"\W+", " "))), F.lit("")
    )


def fold_sheet_name(name: Column) -> Column:
    """Normalize a sheet name by lowercasing it, stripping accents and collapsing whitespace."""
    return F.lower(F.trim(F.regexp_replace(to_ascii(name), r"\s+", " ")))


def standard_name(header: Column) -> Column:
    """Convert a header to snake case: `%_CASH_IN` becomes `pct_cash_in`, `30 dias` becomes `col_30_dias`."""
    normalized = F.replace(F.lower(to_ascii(header)), F.lit("%"), F.lit(" pct "))
    name = F.array_join(F.regexp_extract_all(normalized, F.lit("[a-z0-9]+"), 0), "_")
    return F.regexp_replace(name, "^(?=[0-9])", "col_")


def pack_cells(cells: Column) -> Column:
    r"""Join an array of cells with `|`, escaping `|` and `\` with a backslash and encoding null as `\N`."""

    def escape(cell: Column) -> Column:
        return F.replace(
            F.replace(cell, F.lit("\\"), F.lit(r"\\")), F.lit("|"), F.lit(r"\|")
        )

    # Few rows need escaping, and checking the whole row is faster than two replacements per cell.
    needs_escaping = F.concat_ws("", cells).contains("|") | F.concat_ws(
        "", cells
    ).contains("\\")
    return F.array_join(
        F.when(needs_escaping, F.transform(cells, escape)).otherwise(cells), "|", r"\N"
    )


def serialize_cells(cells: Column) -> Column:
    """Serialize a non-empty array of cells to a string, halving its shuffle size. Inverse of `deserialize_cells`.

    Falls back to JSON for the rare rows that contain the delimiter or the null sentinel.
    """
    concatenated = F.concat_ws("", cells)
    delimited = F.concat(F.array_join(cells, _CELL_END, _NO_CELL), F.lit(_CELL_END))
    return F.when(
        concatenated.contains(_CELL_END) | concatenated.contains(_NO_CELL),
        F.to_json(cells),
    ).otherwise(delimited)


def deserialize_cells(serialized: Column) -> Column:
    """Deserialize the output of `serialize_cells` into an array of cells."""
    tokens = F.split(
        F.substring(serialized.cast("binary"), 1, F.octet_length(serialized) - 1).cast(
            "string"
        ),
        _CELL_END,
    )
    cells = F.transform(tokens, lambda token: F.when(token != _NO_CELL, token))
    return F.when(serialized.endswith(_CELL_END), cells).otherwise(
        F.from_json(serialized, "array<string>")
    )
