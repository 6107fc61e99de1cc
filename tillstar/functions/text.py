"""String column expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)


def strip(name: str) -> Column:
    """Strip leading and trailing Unicode whitespace; by default, ``trim`` only removes spaces.

    Trimming by a character list is slow, so it is skipped for strings that start and end with visible ASCII.
    """
    is_trimmed = f"`{name}` BETWEEN '!' AND '~' AND substr(binary(`{name}`), -1) BETWEEN X'21' AND X'7E'"
    return F.expr(f"IF({is_trimmed}, `{name}`, btrim(`{name}`, '{WHITE_SPACE}'))")


def recode(name: str, mapping: Mapping[str, str], default: Column) -> Column:
    """Look up a column's values in ``mapping``, falling back to ``default`` for unmapped values."""
    if not mapping:
        return default
    lookup_map = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(lookup_map, name), default)


def matches(col: Column, pattern: str) -> Column:
    """Check whether the column contains a regex match, with Unicode-aware digits and word boundaries."""
    return col.rlike(f"(?U){pattern}")


def first_match(col: Column, patterns: Mapping[str, str], default: str) -> Column:
    """Return the label of the first matching pattern, or ``default`` if none match."""
    matched_labels = (
        F.when(matches(col, pattern), label) for label, pattern in patterns.items()
    )
    return F.coalesce(*matched_labels, F.lit(default))


def name_at(index_expr: str, names: Sequence[str]) -> Column:
    """Return the name at the 1-based index given by a SQL expression."""
    return F.element_at(F.lit(list(names)), F.expr(index_expr))


def content_hash(columns: Sequence[str]) -> Column:
    """Return the SHA-1 hex digest of pipe-delimited string columns, treating nulls as empty strings."""
    coalesced_cols = ", ".join(f"coalesce(`{name}`, '')" for name in columns)
    return F.expr(f"sha1(concat_ws('|', {coalesced_cols}))")
