"""Exact arithmetic helpers. Operands are SQL expressions of integer or decimal type."""

from decimal import Decimal


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return a decimal ratio rounded half away from zero to ``scale`` places (at most 5), or null for a zero divisor.

    Rounding a floating-point or limited-scale decimal quotient can give the wrong result near a tie.
    Truncating the quotient to one extra digit before rounding avoids this double-rounding error.
    """
    scaled = f"(({numerator}) * {10 ** (scale + 1)}BD)"
    truncated = (
        f"try_divide({scaled} - try_mod({scaled}, {denominator}), {denominator})"
    )
    return f"round(CAST({truncated} AS DECIMAL(32, 0)) * {Decimal(1).scaleb(-scale - 1):f}BD, {scale})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the unrounded ratio as a double, or null for a zero divisor."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def floor_log2(value: str) -> str:
    """Return ``floor(log2(value))`` for a positive number with up to two decimal places.

    Uses the bit length, because floating-point ``log2`` can make the result off by one at powers of two.
    """
    return f"""
        CASE WHEN {value} >= {2**62} THEN length(bin({value} DIV {2**62})) + 61
             WHEN {value} >= 1 THEN length(bin(floor({value}))) - 1
             ELSE length(bin(floor({value} * 128))) - 8 END"""
