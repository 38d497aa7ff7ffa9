"""Number parsing for Brazilian and plain decimal notation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1

_DECIMAL = r"^-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def parse_amount(cell: Column) -> Column:
    """Parse a cell as a double, or return null. `R$ 1.234,56` is 1234.56, `12,5` is 12.5 and `1.500` is 1.5.

    Everything but digits, commas, dots and minus signs is ignored. If a comma is present, it is the
    decimal separator and dots are thousands separators. Raw and cleaned cells parse to the same value.
    """
    comma_normalized = F.replace(
        F.regexp_replace(cell, "[^0-9,-]+", ""), F.lit(","), F.lit(".")
    )
    normalized = F.when(cell.contains(","), comma_normalized).otherwise(
        F.regexp_replace(cell, "[^0-9.-]+", "")
    )
    # Validate with a regex before casting, because each failed try_cast incurs a JVM exception.
    return (
        F.when((cell == "0") | (cell == "0.0"), 0.0)
        .when(cell.rlike(_DECIMAL), cell.cast("double"))
        .when(normalized.rlike(_DECIMAL), normalized.cast("double"))
    )


def amount_or_zero(cell: Column) -> Column:
    """Parse a cell with `parse_amount`, defaulting to 0 if it is empty or unparseable."""
    return F.coalesce(parse_amount(cell), F.lit(0.0))


def truncate_to_int(number: Column) -> Column:
    """Truncate toward zero and clamp to the int range, preserving nulls."""
    return (
        F.when(number > _INT_MAX, _INT_MAX)
        .when(number < _INT_MIN, _INT_MIN)
        .otherwise(number.try_cast("int"))
    )
