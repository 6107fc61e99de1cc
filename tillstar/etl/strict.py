"""Strict cleaning rules, applied directly to the string-typed staging data.

These intentionally differ from the main rules: lines are deduplicated across sheets, numbers and dates
must match strict formats, only spaces are trimmed, null countries stay null, and prices keep four
decimal places until the amount is computed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.etl.cleaning import HAS_VALID_SIGN, RETURN_FLAG, country_name
from tillstar.etl.dimensions import classify_products, date_dimension
from tillstar.etl.staging import deduplicate_by_hash
from tillstar.functions import alias_exprs_once, alias_exprs, parsing
from tillstar.operators.ordering import SortedRows
from tillstar.rules import OTHER_CATEGORY, STRICT_RULES, Rules
from tillstar.schemas import LINE_COLUMNS, PRICE, STAR_TABLES, conform_to_schema

_PLAIN_QUANTITY = r"\A-?[0-9]++\z"
_PLAIN_PRICE = r"\A[0-9]++(?:\.[0-9]++)?\z"


def strict_lines(staging: DataFrame, rules: Rules = STRICT_RULES) -> DataFrame:
    """Return valid, deduplicated staging lines, using the same column names as ``clean_lines``."""
    deduplicated = deduplicate_by_hash(
        staging.select("row_id", *LINE_COLUMNS, "_row_hash")
    )
    well_formed = deduplicated.filter(
        F.col("quantity").rlike(_PLAIN_QUANTITY) & F.col("price").rlike(_PLAIN_PRICE)
    )
    parsed = well_formed.withColumn("customer_id", F.trim("customer_id")).select(
        "row_id",
        alias_exprs_once(
            invoice="trim(invoice)",
            stock_code="upper(trim(stock_code))",
            description="nullif(trim(description), '')",
            quantity="try_cast(quantity AS BIGINT)",
            invoice_date=parsing.parse_timestamp(F.trim("invoice_date")),
            price=f"try_cast(price AS {PRICE})",
            customer_id=parsing.round_to_bigint(parsing.parse_number("customer_id")),
            country="trim(country)",
        ),
    )
    flagged = parsed.select(
        "*", *alias_exprs(country_name=country_name(rules), is_return=RETURN_FLAG)
    ).drop("country")
    return flagged.filter(
        f"invoice IS NOT NULL AND invoice_date IS NOT NULL AND price > 0 AND {HAS_VALID_SIGN}"
    )


def with_fact_names(lines: DataFrame) -> DataFrame:
    """Rename columns to match the fact table for analyst-facing output."""
    return lines.withColumnsRenamed(
        {"invoice": "invoice_no", "invoice_date": "invoice_ts", "price": "unit_price"}
    )


def strict_product_dimension(
    lines: DataFrame, rules: Rules = STRICT_RULES
) -> DataFrame:
    """Build the product dimension using each stock code's alphabetically first description.

    Codes without a description sort last and get the fallback category.
    """
    products = (
        lines.filter("stock_code IS NOT NULL")
        .groupBy("stock_code")
        .agg(*alias_exprs(description="min(description)"))
    )
    keyed = SortedRows(products, [F.isnull("description"), "stock_code"]).numbered(
        "product_key"
    )
    category = F.expr(f"IF(description IS NULL, '{OTHER_CATEGORY}', category)")
    classified = (
        classify_products(keyed, rules)
        .withColumn("category", category)
        .fillna({"description": ""})
    )
    return conform_to_schema(classified, STAR_TABLES["dim_product"])


def readable_dates(staging: DataFrame) -> DataFrame:
    """Parse ``invoice_date`` for every staging row, valid or not. Unparseable values become null."""
    return staging.select(
        *alias_exprs(invoice_date=parsing.parse_timestamp(F.trim("invoice_date")))
    )


def strict_date_dimension(staging: DataFrame, rules: Rules = STRICT_RULES) -> DataFrame:
    """Build the date dimension from all staging rows, so rows rejected by cleaning can still extend its range."""
    return date_dimension(readable_dates(staging), rules)
