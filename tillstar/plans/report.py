"""Summary metrics for the report, computed from published results without reading the fact table."""

from pyspark.sql import DataFrame

from tillstar.analyses import abc, rfm
from tillstar.functions import alias_exprs
from tillstar.functions.exact import safe_divide
from tillstar.functions.measures import first_by, total
from tillstar.operators.reshape import combine_summaries
from tillstar.plans.results import KPI, market_tables
from tillstar.rules import HOME_COUNTRY, HOME_REGION, Rules
from tillstar.sources.formats import JSON
from tillstar.sources.store import Store, Version
from tillstar.warehouse import marts
from tillstar.warehouse.star import Star

FINDINGS = "findings"
# Maps each top-10 table in the report to its source ranking table.
TOP_TENS = {"top10_products": "top20_products", "top10_countries": "top15_countries"}


def publish_findings(kpis: Version, results: Version, store: Store) -> Version:
    """Publish ``findings`` as a single JSON object, along with the top ten of each available ranking."""
    top_ten_tables = {
        name: results.read(source_table).filter("revenue_rank <= 10")
        for name, source_table in TOP_TENS.items()
        if source_table in results
    }
    with store.rebuild() as draft:
        draft.write_all({FINDINGS: findings(kpis, results), **top_ten_tables}, JSON)
    return draft


def findings(kpis: Version, results: Version) -> DataFrame:
    """Return one row of revenue concentration metrics for products, markets and customers. Missing metrics are null."""
    home_revenue_sql = total("revenue", f"country_name = '{HOME_COUNTRY}'")
    return combine_summaries(
        results.read("abc_summary").agg(
            *alias_exprs(
                class_a_products=_cell_sql("products", "abc_class", "A"),
                class_a_products_share=_cell_sql("products_share", "abc_class", "A"),
                class_a_revenue_share=_cell_sql("revenue_share", "abc_class", "A"),
                class_c_revenue_share=_cell_sql("revenue_share", "abc_class", "C"),
            )
        ),
        results.read("top15_countries").agg(
            *alias_exprs(uk_share_top15=safe_divide(home_revenue_sql, "sum(revenue)"))
        ),
        results.read("revenue_by_region").agg(
            *alias_exprs(
                uk_share_all=safe_divide(
                    _cell_sql("revenue", "region", HOME_REGION), "sum(revenue)"
                )
            )
        ),
        results.read("rfm_segment_profile").agg(
            *alias_exprs(
                segments="count(*)",
                top_segment=first_by("segment", "-total_monetary"),
                top_segment_share="max(revenue_share)",
                champions=_cell_sql("customers", "segment", rfm.CHAMPIONS),
                champions_share=_cell_sql("revenue_share", "segment", rfm.CHAMPIONS),
            )
        ),
        kpis.read(KPI).select("guest_revenue_share"),
    )


def _cell_sql(column: str, key_column: str, key_value: str) -> str:
    """Build a SQL aggregate that selects ``column`` from the single row where ``key_column`` equals ``key_value``."""
    return f"max(IF({key_column} = '{key_value}', {column}, NULL))"


def _class_summary(
    star: Star, invoices: DataFrame, rules: Rules
) -> dict[str, DataFrame]:
    product_revenue_df = marts.aggregate_product_sales(
        star.sales, star.products
    ).select("product_key", "revenue")
    return {
        "abc_summary": abc.class_summary(abc.classified_products(product_revenue_df))
    }


def _segment_profile(
    star: Star, invoices: DataFrame, rules: Rules
) -> dict[str, DataFrame]:
    segmented_df = rfm.with_segments(rfm.paying_customers(invoices, star.customers))
    return {"rfm_segment_profile": rfm.segment_profile(segmented_df)}


# The minimum set of topics that must be published before ``findings`` can run.
REQUIRED_TOPICS = (_segment_profile, _class_summary, market_tables)
