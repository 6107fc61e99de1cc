"""Sales by country and region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import alias_exprs
from tillstar.functions.dates import month_of, year_month
from tillstar.functions.exact import safe_divide, rounded_ratio
from tillstar.functions.measures import (
    CUSTOMERS,
    GUEST_REVENUE,
    IS_GUEST,
    IS_SALE,
    REVENUE,
    MEASURE_INPUT_COLUMNS,
)
from tillstar.operators.lookup import lookup
from tillstar.operators.ordering import top_ranked
from tillstar.rules import HOME_COUNTRY


def get_top_markets(country_sales_df: DataFrame, top_n: int) -> DataFrame:
    """Return the top ``top_n`` countries in the country mart, ranked by revenue."""
    return top_ranked(
        country_sales_df, [F.desc("revenue"), "country_key"], top_n, "revenue_rank"
    ).drop("country_key")


def get_top_export_markets(
    country_sales_df: DataFrame, top_n: int, home_country: str = HOME_COUNTRY
) -> DataFrame:
    """Apply ``get_top_markets`` excluding the home country, whose revenue would dominate the results."""
    return get_top_markets(
        country_sales_df.filter(F.col("country_name") != home_country), top_n
    )


def region_sales(sales_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Aggregate revenue and revenue share by region.

    ``customers`` sums the per-country counts, so a customer is counted once for each country they appear in;
    ``customers_distinct`` counts each customer once per region.
    """
    spend_df = sales_df.groupBy("country_key", "customer_key").agg(
        *alias_exprs(revenue=REVENUE)
    )
    regions_df = (
        lookup(
            spend_df,
            countries_df.select("country_key", "region"),
            "country_key",
            "inner",
        )
        .groupBy("region")
        .agg(
            *alias_exprs(
                revenue="sum(revenue)",
                customers="count(*)",
                customers_distinct=CUSTOMERS,
                countries="count(DISTINCT country_key)",
            )
        )
    )
    return regions_df.select(
        "*", *alias_exprs(revenue_share=safe_divide("revenue", "sum(revenue) OVER ()"))
    )


def guest_share(sales_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Compute guest (no customer ID) orders, revenue and revenue share by month and country."""
    lines_df = sales_df.filter(IS_SALE).select(
        "country_key",
        "customer_key",
        "invoice_no",
        "invoice_ts",
        *MEASURE_INPUT_COLUMNS,
    )
    enriched_df = lookup(
        lines_df,
        countries_df.select("country_key", "country_name"),
        "country_key",
        "inner",
    )
    orders_df = enriched_df.groupBy(
        *alias_exprs(month=month_of("invoice_ts")), "country_name", "invoice_no"
    ).agg(
        *alias_exprs(
            amount=REVENUE, guest_amount=GUEST_REVENUE, has_guest=f"bool_or({IS_GUEST})"
        )
    )
    markets_df = orders_df.groupBy("month", "country_name").agg(
        *alias_exprs(
            revenue="sum(amount)",
            orders="count(*)",
            guest_revenue="sum(guest_amount)",
            guest_orders="count_if(has_guest)",
        )
    )
    return markets_df.selectExpr(
        f"{year_month('month')} AS ym",
        "* EXCEPT (month)",
        f"{rounded_ratio('guest_revenue', 'revenue', 4)} AS guest_revenue_share",
    )
