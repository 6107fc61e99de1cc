"""Product rankings and category-level metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import alias_exprs
from tillstar.functions.exact import rounded_ratio
from tillstar.functions.measures import RETURNS, REVENUE
from tillstar.operators.ordering import top_ranked
from tillstar.warehouse import marts

LABEL_LENGTH = 34


def ranking_order() -> list[Column]:
    """Return the sort order for all product rankings: revenue descending, with ties broken by product key."""
    return [F.desc("revenue"), F.asc("product_key")]


def filter_products_with_revenue(product_sales_df: DataFrame) -> DataFrame:
    """Return products with positive revenue."""
    return product_sales_df.filter("revenue > 0")


def best_sellers(product_sales_df: DataFrame, top_n: int) -> DataFrame:
    """Return the top ``top_n`` product mart rows with positive revenue, adding a rank and chart label."""
    return top_ranked(
        filter_products_with_revenue(product_sales_df),
        ranking_order(),
        top_n,
        "revenue_rank",
    ).selectExpr(
        "* EXCEPT (product_key)",
        f"concat(left(description, {LABEL_LENGTH}), ' (', stock_code, ')') AS label",
    )


def get_top_products(
    sales_df: DataFrame, products_df: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` product mart rows with the highest revenue.

    Counting invoices for every product would shuffle almost the entire fact table. Instead, the first
    scan selects the top products by revenue, and a second scan counts invoices for those products only.
    """
    top_products_df = (
        marts.aggregate_product_sales(sales_df, products_df)
        .orderBy(*ranking_order())
        .limit(top_n)
    )
    keys_sql = ", ".join(
        str(key) for (key,) in top_products_df.select("product_key").collect()
    )
    return marts.aggregate_product_sales(
        sales_df.filter(f"product_key IN ({keys_sql or 'NULL'})"), products_df
    )


def category_revenue(product_sales_df: DataFrame) -> DataFrame:
    """Aggregate product mart rows with positive revenue by category."""
    metrics = alias_exprs(
        revenue="sum(revenue)", products="count(*)", units="sum(units)"
    )
    return (
        filter_products_with_revenue(product_sales_df).groupBy("category").agg(*metrics)
    )


def category_returns(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Compute the returns amount and return rate for each category with positive revenue, including services."""
    product_totals_df = sales_df.groupBy("product_key").agg(
        *alias_exprs(returned=RETURNS, gross=REVENUE)
    )
    category_totals_df = (
        product_totals_df.join(products_df, "product_key")
        .groupBy("category")
        .agg(*alias_exprs(returns_amount="sum(returned)", gross_revenue="sum(gross)"))
    )
    rate_cols = alias_exprs(
        returns_rate=rounded_ratio("returns_amount", "gross_revenue", 4)
    )
    return category_totals_df.filter("gross_revenue > 0").select("*", *rate_cols)
