"""Validate incoming feed rows before they are loaded into the warehouse."""

from pyspark.sql import DataFrame

from tillstar.etl.cleaning import valid_lines
from tillstar.etl.fact import (
    HAS_DIMENSION_KEYS,
    deduplicate_dimension_keys,
    with_dimension_keys,
)
from tillstar.functions import alias_exprs
from tillstar.rules import MAIN_RULES, Rules

# Maps each rejection reason to the SQL condition under which the warehouse would reject a row.
REJECTION_RULES = {
    "null_invoice": "invoice IS NULL",
    "null_stock_code": "stock_code IS NULL",
    "null_quantity": "quantity IS NULL",
    "null_invoice_date": "invoice_date IS NULL",
    "null_price": "price IS NULL",
    "long_invoice": "length(invoice) > 32",
    "long_stock_code": "length(stock_code) > 32",
    "long_description": "length(description) > 512",
    "long_country": "length(country) > 128",
    "quantity_range": f"quantity NOT BETWEEN {-(2**31)} AND {2**31 - 1}",
    "amount_range": f"abs(quantity * price) >= {10**10}",
}


def split_by_limits(feed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into unchanged accepted rows and rejected rows, with every violated rule in ``reasons``."""
    reasons_sql = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in REJECTION_RULES.items()
    )
    flagged_df = feed_df.selectExpr("*", f"concat_ws(',', {reasons_sql}) AS reasons")
    return flagged_df.filter("reasons = ''").drop("reasons"), flagged_df.filter(
        "reasons <> ''"
    )


def split_by_keys(
    feed_df: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    countries: DataFrame,
    rules: Rules = MAIN_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Split valid lines into those with resolved dimension keys and those with an unmatched product or country."""
    lines_df = with_dimension_keys(
        valid_lines(feed_df, rules),
        *deduplicate_dimension_keys(customers, products, countries),
    )
    return lines_df.filter(HAS_DIMENSION_KEYS), lines_df.filter(
        f"NOT {HAS_DIMENSION_KEYS}"
    )


def key_counts(matched_df: DataFrame, unmatched_df: DataFrame) -> DataFrame:
    """Count the dimension lookup outcomes from ``split_by_keys`` for each feed batch."""
    return (
        matched_df.unionByName(unmatched_df)
        .groupBy("_loaded_at")
        .agg(
            *alias_exprs(
                valid_lines="count(*)",
                missing_product="count_if(product_key IS NULL)",
                missing_country="count_if(country_key IS NULL)",
                dropped_lines=f"count_if(NOT {HAS_DIMENSION_KEYS})",
                keyed_lines=f"count_if({HAS_DIMENSION_KEYS})",
                guest_lines=f"count_if({HAS_DIMENSION_KEYS} AND customer_id IS NULL)",
                unknown_customer_lines=f"count_if({HAS_DIMENSION_KEYS} AND customer_id IS NOT NULL AND NOT is_known_customer)",
            )
        )
    )
