"""Eight standard analyses for a newly loaded warehouse, combined into one long-format table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tillstar.analyses import abc, markets, products, rfm, trends
from tillstar.operators.reshape import union_by_name
from tillstar.schemas import Schema, conform_to_schema
from tillstar.session import run_concurrently
from tillstar.warehouse import marts
from tillstar.warehouse.star import Star

METRIC_SCHEMA: Schema = dict(
    analysis="string",
    label="string",
    measure="string",
    value="double",
    abc_class="string",
)

_NON_MEASURE_COLUMNS = ("product_key", "revenue_rank")


@dataclass(frozen=True)
class Analysis:
    """A result table builder and the label columns that identify its rows. Other numeric columns are measures."""

    table: Callable[[Star], DataFrame]
    label: Sequence[str]


def _product_sales(star: Star) -> DataFrame:
    return marts.aggregate_product_sales(star.sales, star.products)


ANALYSES = {
    "mart_revenue_monthly": Analysis(
        lambda star: marts.revenue_monthly(star.sales), ["ym"]
    ),
    "mart_returns_monthly": Analysis(
        lambda star: marts.returns_monthly(star.sales), ["ym"]
    ),
    "mart_product_sales": Analysis(
        lambda star: products.get_top_products(star.sales, star.products, 15),
        ["stock_code"],
    ),
    "top_export_countries": Analysis(
        lambda star: markets.get_top_export_markets(
            marts.aggregate_country_sales(star.sales, star.countries), 10
        ),
        ["country_name"],
    ),
    "abc_exact_leaders": Analysis(
        lambda star: abc.leading_products(_product_sales(star), 30), ["stock_code"]
    ),
    "rfm_monetary_quintiles": Analysis(
        lambda star: rfm.spend_quintiles(
            marts.customer_rfm(star.sales, star.customers)
        ),
        ["monetary_quintile"],
    ),
    "mart_cohort_retention": Analysis(
        lambda star: marts.cohort_retention(star.sales), ["cohort_month", "month_index"]
    ),
    "order_value_by_dow": Analysis(
        lambda star: trends.order_value_by_weekday(star.sales), ["day_of_week"]
    ),
}


def compute_standard_metrics(
    star: Star, names: Sequence[str] | None = None
) -> DataFrame:
    """Run the named ``ANALYSES``, or all of them by default.

    The result has one row per analysis, result row and measure, including measures whose value is null.
    """
    if unknown_names := set(names or ()) - set(ANALYSES):
        raise ValueError(
            f"There is no analysis called {min(unknown_names)}; choose from {', '.join(ANALYSES)}."
        )
    selected_names = dict.fromkeys(names or ANALYSES)
    return union_by_name(
        run_concurrently(
            star.sales.sparkSession,
            *(partial(_compute_metrics, star, name) for name in selected_names),
        )
    )


def _compute_metrics(star: Star, name: str) -> DataFrame:
    table = ANALYSES[name].table(star)
    label_columns = ANALYSES[name].label
    candidate_fields = table.drop(*label_columns, *_NON_MEASURE_COLUMNS).schema
    numeric_columns = (
        field.name
        for field in candidate_fields
        if isinstance(field.dataType, NumericType)
    )
    map_entries = ", ".join(
        f"'{column}', double({column})" for column in numeric_columns
    )
    metrics = table.selectExpr(
        f"'{name}' AS analysis",
        f"concat_ws('+', {', '.join(label_columns)}) AS label",
        f"explode(map({map_entries})) AS (measure, value)",
        "abc_class" if "abc_class" in table.columns else "NULL AS abc_class",
    )
    return conform_to_schema(metrics, METRIC_SCHEMA)
