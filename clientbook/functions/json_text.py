"""Strict JSON object parsing that rejects malformed input Spark would otherwise accept."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientbook.layout import to_ddl, texts

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unreadable",
}

# Consumes strings and punctuation up to the next unquoted value, so that digits inside a
# string are never matched as a number.
_VALUE_PREFIX = r'\G((?:[^"0-9f\[{-]++|"(?:[^"\\]++|\\.)*+"|[\[{](?!\s*+[\]}]))*+)'
_EMPTY_VALUE = r"false|\[\s*+\]|\{\s*+\}|-?0(?:\.0++)?(?:[eE][+-]?[0-9]++)?"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"


def quote_bare_values(json_str: Column) -> Column:
    """Quote the numbers in a JSON string, and replace zero, false, `[]` and `{}` with an empty string.

    Quoting preserves a number's original format. Spark would otherwise rewrite 25000000.0 as 2.5E7.
    """
    return F.regexp_replace(
        json_str,
        rf"{_VALUE_PREFIX}(?:{_EMPTY_VALUE}|({_NUMBER}))(?=\s*+[,\]}}])",
        '$1"$2"',
    )


def json_members(json_str: Column, fields: Iterable[str]) -> Column:
    """Parse the given top-level fields into a struct of strings. Validate it with `is_json_object` before use."""
    # from_json stops after the first value, so parse the input as a one-element array to reject trailing content.
    is_single_object = json_str.rlike(r"(?s)^\s*+\{.*\}\s*+\z") & (
        F.json_array_length(F.concat(F.lit("["), json_str, F.lit("]"))) == 1
    )
    return F.from_json(
        F.when(is_single_object, json_str),
        to_ddl(texts(*fields, "_unreadable")),
        _STRICT_JSON_OPTIONS,
    )


def is_json_object(parsed: Column) -> Column:
    """Return whether `json_members` parsed exactly one complete JSON object."""
    return parsed.isNotNull() & parsed["_unreadable"].isNull()
