"""Predefined dashboard queries over the warehouse tables in ``data_dir``.

Each query reads the datasets stored under ``output_dir``, rebuilding those it needs if they are missing or over
an hour old. Subsequent calls within the hour do not scan the fact table.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.dashboard import datasets, slices, widgets
from tillstar.dashboard.page import page
from tillstar.dashboard.widgets import Selection
from tillstar.schemas import cast_decimals_to_double
from tillstar.sources.inputs import read_tables
from tillstar.sources.store import Version, Workspace
from tillstar.warehouse.star import Star

Selections = Mapping[str, Selection]

SELECTIONS: Selections = {
    "all": Selection(),
    "filtered": Selection(
        date(2019, 1, 1), date(2019, 12, 31), ("UK", "Europe"), ("KITCHEN", "LIGHTING")
    ),
}
PAGE_SELECTIONS: Selections = {**SELECTIONS, "cleared": Selection(categories=())}
_CUBE_TABLES = ("wh_sales", "wh_products", "wh_countries")


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the dashboard datasets if they are missing or over an hour old, and return the daily cube."""
    return cast_decimals_to_double(
        _refresh_datasets(spark, data_dir, output_dir, *datasets.DATASETS).read("cube")
    )


def dashboard_page(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selections: Selections = PAGE_SELECTIONS,
) -> DataFrame:
    """Return all dashboard widgets for each named selection of date range, regions and categories."""
    return page(
        _refresh_datasets(spark, data_dir, output_dir, *datasets.DATASETS), selections
    )


def dashboard_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily order counts per country."""
    return _refresh_datasets(spark, data_dir, output_dir, "orders").read("orders")


def dashboard_filter_domain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the date range, regions and categories available as filter options."""
    return widgets.get_filter_options(
        _refresh_datasets(spark, data_dir, output_dir, "cube").read("cube")
    )


def dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selections: Selections = SELECTIONS,
) -> DataFrame:
    """Return the KPIs for each named selection of date range, regions and categories."""
    version = _refresh_datasets(spark, data_dir, output_dir, "cube", "orders")
    return cast_decimals_to_double(
        widgets.headline_figures(
            version.read("cube"), version.read("orders"), selections
        )
    )


def dashboard_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selections: Selections = SELECTIONS,
) -> DataFrame:
    """Return the revenue chart series by month, category and top country for each named filter selection."""
    cube = _refresh_datasets(spark, data_dir, output_dir, "cube").read("cube")
    return cast_decimals_to_double(widgets.revenue_series(cube, selections))


def dashboard_top_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selections: Selections = SELECTIONS,
) -> DataFrame:
    """Return the top 15 products in the selected categories, drawn from the overall top 200."""
    ranked_products = _refresh_datasets(spark, data_dir, output_dir, "products").read(
        "products"
    )
    return cast_decimals_to_double(widgets.product_table(ranked_products, selections))


def dashboard_customer_density(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bin all paying customers into a log-scale grid of frequency and spend, small enough to render in a browser."""
    customers = _refresh_datasets(spark, data_dir, output_dir, "customers").read(
        "customers"
    )
    return cast_decimals_to_double(widgets.customer_density(customers))


def approx_slice_distincts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and roll them up to estimate distinct order and customer counts per slice."""
    with Workspace(spark, output_dir).store("slices").rebuild() as draft:
        draft.write(
            "summaries",
            slices.daily_summaries(*read_tables(spark, data_dir, *_CUBE_TABLES)),
        )
    return cast_decimals_to_double(slices.slice_estimates(draft.read("summaries")))


def _refresh_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None, *dataset_names: str
) -> Version:
    return datasets.refresh(
        Workspace(spark, output_dir).store("dashboard"),
        Star.read(spark, data_dir),
        needed=dataset_names,
    )
