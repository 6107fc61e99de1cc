"""Predefined queries over the warehouse tables in ``data_dir``: the marts and an invoice drill-down."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import cast_decimals_to_double
from tillstar.sources.inputs import read_table, read_tables
from tillstar.warehouse import adhoc, marts


def mart_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, returns, orders, customers, units and average order value per month."""
    return cast_decimals_to_double(
        marts.revenue_monthly(read_table(spark, data_dir, "wh_sales"))
    )


def mart_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, units and invoice count for each product with transactions, excluding services."""
    return cast_decimals_to_double(
        marts.aggregate_product_sales(
            *read_tables(spark, data_dir, "wh_sales", "wh_products")
        )
    )


def mart_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, order count and customer count per country."""
    return cast_decimals_to_double(
        marts.aggregate_country_sales(
            *read_tables(spark, data_dir, "wh_sales", "wh_countries")
        )
    )


def mart_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value per identified buyer."""
    return cast_decimals_to_double(
        marts.customer_rfm(*read_tables(spark, data_dir, "wh_sales", "wh_customers"))
    )


def mart_returns_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's returns amount and its ratio to that month's gross revenue."""
    return cast_decimals_to_double(
        marts.returns_monthly(read_table(spark, data_dir, "wh_sales"))
    )


def mart_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers by first-purchase month and months since first purchase."""
    return marts.cohort_retention(read_table(spark, data_dir, "wh_sales"))


def adhoc_invoice_query(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2018, 1, 1),
    last_day: date = date(2019, 12, 31),
    countries: Sequence[str] = ("Spain", "United Kingdom", "Côte d'Ivoire"),
    min_amount: Decimal | int = 500,
) -> DataFrame:
    """Find sales invoices of at least ``min_amount`` in the given date range and countries, using parameterised SQL."""
    sales, dim_country = read_tables(spark, data_dir, "wh_sales", "wh_countries")
    adhoc.register_temp_views({"fact_sales": sales, "dim_country": dim_country})
    parameters = dict(
        first_day=first_day,
        last_day=last_day,
        countries=list(countries),
        min_amount=min_amount,
    )
    return cast_decimals_to_double(
        adhoc.run_query(spark, adhoc.LARGE_INVOICES, parameters)
    )
