"""Pre-aggregated datasets that serve all dashboard filters without scanning the fact table."""

import time
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame

from tillstar.analyses.products import ranking_order, get_top_products
from tillstar.functions import alias_exprs
from tillstar.functions.dates import day_of, year_month
from tillstar.functions.measures import (
    ORDERS,
    RETURNS,
    REVENUE,
    MEASURE_INPUT_COLUMNS,
    UNITS,
)
from tillstar.operators.lookup import lookup, lookup_all
from tillstar.operators.ordering import top_ranked
from tillstar.session import run_concurrently
from tillstar.sources.store import Store, Version
from tillstar.warehouse import marts
from tillstar.warehouse.star import Star

MAX_AGE_SECONDS = 3600
TOP_PRODUCTS_LIMIT = 200
CUBE_INPUT_COLUMNS = (
    "invoice_ts",
    "country_key",
    "product_key",
    *MEASURE_INPUT_COLUMNS,
)
CUBE_DIMENSIONS = ("full_date", "country_name", "region", "category")

DATASETS: dict[str, Callable[[Star], DataFrame]] = {
    "products": lambda star: rank_top_products(
        get_top_products(star.sales, star.products, TOP_PRODUCTS_LIMIT)
    ),
    "cube": lambda star: daily_cube(star.sales, star.products, star.countries),
    "orders": lambda star: daily_orders(star.sales, star.countries),
    "customers": lambda star: marts.customer_rfm(star.sales, star.customers),
}


def refresh(
    store: Store,
    star: Star,
    max_age_seconds: float = MAX_AGE_SECONDS,
    needed: Collection[str] = tuple(DATASETS),
) -> Version:
    """Return a version with the ``needed`` datasets, rebuilding from the star schema only if any is missing or stale.

    A rebuild also includes the datasets already in the store, so that all reflect the same fact table snapshot.
    """
    current_version = store.current()
    if (
        set(needed) <= set(current_version.tables)
        and time.time() - current_version.published_at < max_age_seconds
    ):
        return current_version
    with store.rebuild() as draft:

        def build_dataset(name: str) -> None:
            draft.write(name, DATASETS[name](star))

        run_concurrently(
            store.spark,
            *(
                partial(build_dataset, name)
                for name in DATASETS
                if name in needed or name in current_version
            ),
        )
    return draft


def with_cube_dimensions(
    sales: DataFrame, products: DataFrame, countries: DataFrame
) -> DataFrame:
    """Add the ``CUBE_DIMENSIONS`` columns to fact rows, dropping rows with no matching product or country."""
    dimensions = {
        "country_key": countries.select("country_key", "country_name", "region"),
        "product_key": products.select("product_key", "category"),
    }
    lines = lookup_all(sales, dimensions).filter(
        "country_name IS NOT NULL AND category IS NOT NULL"
    )
    return lines.select("*", *alias_exprs(full_date=day_of("invoice_ts")))


def with_month(df: DataFrame) -> DataFrame:
    """Add the year-month column ``ym`` after ``full_date``."""
    return df.selectExpr(
        "full_date", f"{year_month('full_date')} AS ym", "* EXCEPT (full_date)"
    )


def daily_cube(
    sales: DataFrame, products: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate revenue, returns and units by day, country and category, including services."""
    grouped = with_cube_dimensions(
        sales.select(*CUBE_INPUT_COLUMNS), products, countries
    ).groupBy(*CUBE_DIMENSIONS)
    return with_month(
        grouped.agg(*alias_exprs(revenue=REVENUE, returns_amount=RETURNS, units=UNITS))
    )


def daily_orders(sales: DataFrame, countries: DataFrame) -> DataFrame:
    """Count orders by day and country. Orders span categories, so the count would not be additive in the cube."""
    projected = sales.select("invoice_ts", "country_key", "invoice_no", "is_return")
    lines = lookup(
        projected,
        countries.select("country_key", "country_name"),
        "country_key",
        "inner",
    )
    return lines.groupBy(
        *alias_exprs(full_date=day_of("invoice_ts")), "country_name"
    ).agg(*alias_exprs(orders=ORDERS))


def rank_top_products(
    product_sales: DataFrame, limit: int = TOP_PRODUCTS_LIMIT
) -> DataFrame:
    """Return the top ``limit`` rows of the product mart with an ``overall_rank`` column."""
    return top_ranked(product_sales, ranking_order(), limit, "overall_rank")
