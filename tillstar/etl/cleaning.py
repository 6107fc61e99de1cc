"""Main cleaning rules, shared by the raw snapshot and incremental deliveries.

Input lines have the eight source columns and a pass-through metadata column, ``_source_sheet`` or
``_loaded_at``. The metadata column is part of the deduplication key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import alias_exprs
from tillstar.functions.exact import rounded_ratio
from tillstar.functions.text import recode, strip
from tillstar.operators.reshape import repeated, union_by_name, with_copies
from tillstar.rules import MAIN_RULES, Rules

IS_COMPLETE = "(quantity IS NOT NULL AND price IS NOT NULL AND invoice_date IS NOT NULL AND stock_code IS NOT NULL)"
HAS_VALID_SIGN = "IF(is_return = 1, quantity < 0, quantity > 0)"
_IS_PRICED = f"{IS_COMPLETE} AND price > 0"
IS_VALID = f"({_IS_PRICED} AND {HAS_VALID_SIGN})"
RETURN_FLAG = "IF(left(invoice, 1) IN ('C', 'c'), 1, 0)"

_OUTCOME = f"""
    CASE WHEN NOT {IS_COMPLETE} THEN 'missing_value'
         WHEN price <= 0 THEN 'bad_price'
         WHEN NOT {HAS_VALID_SIGN} THEN 'bad_quantity'
         ELSE 'kept' END"""


def normalise(lines: DataFrame) -> DataFrame:
    """Trim the string columns, upper-case the stock code and flag returns in ``is_return``."""
    string_cols = {
        "invoice": strip("invoice"),
        "stock_code": F.upper(strip("stock_code")),
        "description": strip("description"),
        "country": F.coalesce(strip("country"), F.lit("")),
    }
    return lines.withColumns(string_cols).select(
        "*", *alias_exprs(is_return=RETURN_FLAG)
    )


def normalise_valid(lines: DataFrame) -> DataFrame:
    """Return valid lines in the normalised form used for deduplication."""
    return normalise(lines.filter(_IS_PRICED)).filter(HAS_VALID_SIGN)


def standardise_price_and_country(
    normalised: DataFrame, rules: Rules = MAIN_RULES
) -> DataFrame:
    """Round prices to two decimals and map ``country`` to its canonical name, preserving ``_``-prefixed columns."""
    metadata_cols = [name for name in normalised.columns if name.startswith("_")]
    standardised_cols = alias_exprs(
        price="round(price, 2)",
        customer_id="customer_id",
        country_name=country_name(rules),
    )
    return normalised.select(
        "invoice",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        *standardised_cols,
        "is_return",
        *metadata_cols,
    )


def country_name(rules: Rules) -> Column:
    """Map the already trimmed ``country`` column to its canonical name."""
    return recode("country", rules.country_aliases, F.col("country"))


def clean_lines(lines: DataFrame, rules: Rules = MAIN_RULES) -> DataFrame:
    """Return valid, deduplicated sales and returns. Uses a single shuffle with map-side deduplication."""
    return standardise_price_and_country(
        with_copies(normalise_valid(lines), "invoice_date"), rules
    )


def valid_lines(lines: DataFrame, rules: Rules = MAIN_RULES) -> DataFrame:
    """Like ``clean_lines``, but skip deduplication to avoid a shuffle. Prefer this when duplicates are harmless."""
    return standardise_price_and_country(normalise_valid(lines), rules)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return each distinct normalised line, valid or not, with its count in ``copies`` and its ``outcome``."""
    return with_copies(normalise(lines), "invoice_date").select(
        "*", *alias_exprs(outcome=_OUTCOME)
    )


def dropped_lines(lines: DataFrame) -> DataFrame:
    """Return all lines rejected by cleaning, normalised, with the rejection reason in ``outcome``."""
    outcomes = (
        classify_lines(lines)
        .filter("copies > 1 OR outcome <> 'kept'")
        .selectExpr(
            *lines.columns,
            "stack(2, outcome, 1L, 'duplicate', copies - 1) AS (outcome, times)",
        )
    )
    return repeated(outcomes.filter("outcome <> 'kept'"), "times")


def outcome_counts(raw: DataFrame, dropped: DataFrame) -> DataFrame:
    """Count rows per sheet and outcome. The kept count is total minus dropped, which avoids revalidating lines."""
    dropped_counts = dropped.groupBy("_source_sheet", "outcome").count()
    raw_counts = raw.groupBy("_source_sheet").count()
    signed_counts = union_by_name(
        [
            raw_counts.selectExpr("_source_sheet", "'kept' AS outcome", "count"),
            dropped_counts.selectExpr(
                "_source_sheet",
                "stack(2, outcome, count, 'kept', -count) AS (outcome, count)",
            ),
        ]
    )
    counts = (
        signed_counts.groupBy("_source_sheet", "outcome")
        .agg(*alias_exprs(row_count="sum(count)"))
        .filter("row_count > 0")
    )
    sheet_total = "sum(row_count) OVER (PARTITION BY _source_sheet)"
    return counts.select(
        "*", *alias_exprs(pct_of_sheet=rounded_ratio("100 * row_count", sheet_total, 1))
    )
