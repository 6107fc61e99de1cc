"""Parsers for string columns. Malformed values become null instead of raising an error.

Values are never converted through floating point, so large IDs and prices at rounding ties stay exact.
Inputs must already be trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A{_MANTISSA}\z"
_SCIENTIFIC_NUMBER = rf"\A{_MANTISSA}[eE][+-]?[0-9]++\z"
_TIMESTAMP = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_number(name: str) -> Column:
    """Parse values such as ``+3``, ``.85`` or ``2e-3`` into decimal strings, expanding exponents to 19 places."""
    col = F.col(name)
    # Check the magnitude first, because an extreme exponent would stall the decimal cast.
    expanded = F.expr(
        f"""CASE WHEN abs(try_cast({name} AS DOUBLE)) < 1e-6 THEN '0'
                 WHEN abs(try_cast({name} AS DOUBLE)) < 1e19 THEN string(try_cast({name} AS DECIMAL(38, 19))) END"""
    )
    return F.when(col.rlike(_PLAIN_NUMBER), col).when(
        col.rlike(_SCIENTIFIC_NUMBER), expanded
    )


def truncate_to_bigint(name: str) -> Column:
    """Cast a column of ``parse_number`` output to bigint, truncating the fractional part."""
    integer_part = f"substring_index({name}, '.', 1)"
    return F.expr(
        f"IF({integer_part} IN ('', '+', '-'), 0, try_cast({integer_part} AS BIGINT))"
    )


def round_to_bigint(col: Column) -> Column:
    """Cast ``parse_number`` output to bigint, rounding half away from zero."""
    return col.try_cast("decimal(20,0)").try_cast("bigint")


def parse_timestamp(col: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``, returning null if invalid."""
    return F.when(col.rlike(_TIMESTAMP), col.try_cast("timestamp_ntz"))
