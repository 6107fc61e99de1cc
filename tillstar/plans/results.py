"""Publish star schema analyses as files for analysts and downstream consumers."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.analyses import abc, kpi, markets, products, rfm, trends
from tillstar.learning import tiers
from tillstar.rules import MAIN_RULES, Rules
from tillstar.session import run_concurrently
from tillstar.sources.formats import CSV, JSON
from tillstar.sources.scratch import checkpoint_dataframe, staged
from tillstar.sources.store import Store, Version
from tillstar.warehouse import marts
from tillstar.warehouse.star import Star

KPI = "kpi_summary"

# A topic maps (star schema, invoice totals, rules) to named result tables that share intermediate results.
Topic = Callable[[Star, DataFrame, Rules], dict[str, DataFrame]]


def publish_kpis(sales_df: DataFrame, store: Store) -> Version:
    """Publish the KPIs as a single JSON object (``kpi_summary``) and a labelled CSV table (``kpi_table``)."""
    with store.rebuild() as draft:
        draft.write(KPI, kpi.compute_kpis(sales_df), JSON)
        draft.write("kpi_table", kpi.format_kpis(draft.read(KPI)), CSV)
    return draft


def customer_tables(
    star: Star, invoices: DataFrame, rules: Rules
) -> dict[str, DataFrame]:
    """Build the customer segment and tier tables, running RFM scoring and clustering only once."""
    customers_df = checkpoint_dataframe(
        tiers.with_tiers(
            rfm.with_segments(rfm.paying_customers(invoices, star.customers))
        )
    )
    return {
        "customer_rfm": customers_df.drop("tier"),
        "rfm_segment_profile": rfm.segment_profile(customers_df).orderBy(
            F.desc("total_monetary"), "segment"
        ),
        "rfm_cluster_profile": tiers.tier_profile(customers_df).orderBy(F.desc("tier")),
    }


def product_tables(
    star: Star, invoices: DataFrame, rules: Rules
) -> dict[str, DataFrame]:
    """Build the ABC classification, best seller and category tables."""
    product_sales_df = checkpoint_dataframe(
        marts.aggregate_product_sales(star.sales, star.products)
    )
    classified_df = checkpoint_dataframe(abc.classified_products(product_sales_df))
    returns_df = products.category_returns(star.sales, star.products)
    return {
        "abc_products": classified_df.orderBy("revenue_rank"),
        "abc_summary": abc.class_summary(classified_df).orderBy("abc_class"),
        "top20_products": products.best_sellers(product_sales_df, 20),
        "revenue_by_category": products.category_revenue(product_sales_df).orderBy(
            F.desc("revenue"), "category"
        ),
        "returns_by_category": returns_df.orderBy(F.desc("returns_amount"), "category"),
    }


def time_tables(star: Star, invoices: DataFrame, rules: Rules) -> dict[str, DataFrame]:
    """Build the monthly revenue trend, monthly returns and seasonality tables."""
    return {
        "revenue_monthly": trends.with_trend(marts.revenue_monthly(invoices)).orderBy(
            "ym"
        ),
        "returns_monthly": marts.returns_monthly(invoices).orderBy("ym"),
        "seasonality_by_month": trends.aggregate_by_calendar_month(
            invoices, rules
        ).orderBy("month"),
        "seasonality_by_dow": trends.aggregate_by_weekday(invoices, rules).orderBy(
            "day_of_week"
        ),
    }


def market_tables(
    star: Star, invoices: DataFrame, rules: Rules
) -> dict[str, DataFrame]:
    """Build the top countries and revenue by region tables."""
    return {
        "top15_countries": markets.get_top_markets(
            marts.aggregate_country_sales(invoices, star.countries), 15
        ),
        "revenue_by_region": markets.region_sales(invoices, star.countries).orderBy(
            F.desc("revenue"), "region"
        ),
    }


ALL_TOPICS = (customer_tables, product_tables, time_tables, market_tables)


def publish_analyses(
    star: Star,
    store: Store,
    topics: Iterable[Topic] = ALL_TOPICS,
    rules: Rules = MAIN_RULES,
) -> Version:
    """Publish the tables for ``topics`` (all fourteen tables by default) as CSV, replacing the previous version."""
    with store.rebuild() as draft, staged(
        marts.aggregate_invoice_totals(star.sales)
    ) as invoices:

        def publish_topic(topic: Topic) -> None:
            draft.write_all(topic(star, invoices, rules), CSV)

        run_concurrently(
            store.spark, *(partial(publish_topic, topic) for topic in topics)
        )
    return draft
