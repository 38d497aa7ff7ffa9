"""Date parsing. All timestamps are `timestamp_ntz`, so results don't depend on the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientbook.functions.text import clean_cell

# Day 0 of spreadsheet serial dates.
SERIAL_EPOCH = datetime(1899, 12, 30)

_TIME = "((?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?)"
_YEAR = "(?!0000)([0-9]{4})"
_STANDARD_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

# Supported date patterns, each with a regex replacement that rewrites it in year-month-day order.
_DATE_FORMAT_REWRITES = (
    (r"([0-9]{1,2})([/.-])([0-9]{1,2})\2" + _YEAR + _TIME, "$4-$3-$1$5"),
    (_YEAR + "(-[0-9]{2}-[0-9]{2})" + _TIME, "$1$2$3"),
    ("([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})" + _TIME, "20$3-$2-$1$4"),
)
_SERIAL = r"([0-9]{1,5}(?:\.[0-9]++)?)"


def _full_match_pattern(pattern: str) -> str:
    return rf"(?U)^\s*+{pattern}\s*+\z"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_date(cell: Column) -> Column:
    """Parse an ISO date, day-first date or spreadsheet serial number as a timestamp, or return null if invalid."""
    parsed = F.when(
        cell.isNull() | cell.rlike(_STANDARD_TIMESTAMP_PATTERN),
        cell.try_cast("timestamp_ntz"),
    )
    for date_pattern, replacement in _DATE_FORMAT_REWRITES:
        pattern = _full_match_pattern(date_pattern)
        parsed = parsed.when(
            cell.rlike(pattern),
            F.regexp_replace(cell, pattern, replacement).try_cast("timestamp_ntz"),
        )
    serial_pattern = _full_match_pattern(_SERIAL)
    seconds = F.round(
        F.regexp_extract(cell, serial_pattern, 1).cast("double") * 86400
    ).cast("bigint")
    return parsed.when(
        cell.rlike(serial_pattern),
        F.timestamp_add("SECOND", seconds, timestamp_ntz_literal(SERIAL_EPOCH)),
    )


def clean_report_date(cell: Column) -> Column:
    """Normalize a report date to a sortable `yyyy-MM-dd HH:mm:ss` string. Unparseable values are only cleaned."""
    return F.when(cell.rlike(_STANDARD_TIMESTAMP_PATTERN), cell).otherwise(
        F.coalesce(parse_date(cell).cast("string"), clean_cell(cell))
    )


def date_in_filename(filename: Column) -> Column:
    """Parse the first `DD.MM.YY` in a file name as a date in 20YY, or return null if missing or invalid."""
    date_str = F.regexp_substr(filename, F.lit(r"[0-9]{2}\.[0-9]{2}\.[0-9]{2}"))
    return F.regexp_replace(date_str, r"(..)\.(..)\.(..)", "20$3-$2-$1").try_cast(
        "date"
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")
