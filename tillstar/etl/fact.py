"""Build the sales fact table by replacing the business keys of cleaned lines with surrogate keys."""

from pyspark.sql import DataFrame

from tillstar.functions import alias_exprs
from tillstar.functions.dates import date_key
from tillstar.operators.lookup import lookup_all
from tillstar.rules import GUEST_KEY, MISSING_INVOICE
from tillstar.schemas import STAR_TABLES, conform_to_schema

HAS_DIMENSION_KEYS = "(product_key IS NOT NULL AND country_key IS NOT NULL)"


def deduplicate_dimension_keys(
    customers: DataFrame, products: DataFrame, countries: DataFrame
) -> list[DataFrame]:
    """Return the smallest surrogate key per business key in each dimension, to prevent join fan-out."""
    return [
        customers.groupBy("customer_id").agg(
            *alias_exprs(customer_key="min(customer_key)")
        ),
        products.groupBy("stock_code").agg(
            *alias_exprs(product_key="min(product_key)")
        ),
        countries.groupBy("country_name").agg(
            *alias_exprs(country_key="min(country_key)")
        ),
    ]


def with_dimension_keys(
    lines: DataFrame, customers: DataFrame, products: DataFrame, countries: DataFrame
) -> DataFrame:
    """Add the four dimension keys. Dimensions must have unique business keys; see ``deduplicate_dimension_keys``.

    Unmatched products and countries get a null key. Guests and unmatched customers get the guest
    key, and ``is_known_customer`` is false for both.
    """
    dimensions = {
        "country_name": countries.select("country_name", "country_key"),
        "stock_code": products.select("stock_code", "product_key"),
        "customer_id": customers.select("customer_id", "customer_key"),
    }
    derived_cols = alias_exprs(
        date_key=date_key("invoice_date"), is_known_customer="customer_key IS NOT NULL"
    )
    return (
        lookup_all(lines, dimensions)
        .select("*", *derived_cols)
        .fillna({"customer_key": GUEST_KEY})
    )


def sales_fact(
    lines: DataFrame, customers: DataFrame, products: DataFrame, countries: DataFrame
) -> DataFrame:
    """Build one fact row per line with a matching product and country.

    ``sales_key`` is taken from ``row_id`` if present. Otherwise it is generated non-deterministically, and the
    result must be materialised before it is shuffled or reused. The amount is computed from the input price
    before rounding, which has more than two decimal places in the strict load.
    """
    keyed = with_dimension_keys(
        lines.drop("description"), customers, products, countries
    ).filter(HAS_DIMENSION_KEYS)
    fact_cols = alias_exprs(
        sales_key=(
            "row_id"
            if "row_id" in lines.columns
            else "monotonically_increasing_id() + 1"
        ),
        invoice_no=f"coalesce(invoice, '{MISSING_INVOICE}')",
        invoice_ts="invoice_date",
        unit_price="round(price, 2)",
        gross_amount="round(quantity * price, 2)",
    )
    return conform_to_schema(keyed.select("*", *fact_cols), STAR_TABLES["fact_sales"])
