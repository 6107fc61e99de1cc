"""Entry points that merge the deliveries in ``data_dir`` into stored copies of its warehouse tables.

The input tables are never modified. A later call with the same ``output_dir`` resumes from the stored copy.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import year_month
from tillstar.incremental import dimensions, fact, history, ledger, monthly, nightly
from tillstar.incremental.invoices import filter_rows_with_invoice
from tillstar.operators.reshape import literal_rows, union_by_name
from tillstar.schemas import cast_decimals_to_double
from tillstar.sources.inputs import read_table, read_tables
from tillstar.sources.store import Workspace
from tillstar.warehouse.catalog import FACT, Warehouse
from tillstar.warehouse.invoice_index import (
    INDEX,
    ensure_index,
    read_invoice_lines,
    read_lines_in_date_range,
)
from tillstar.warehouse.star import Star


def fact_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the fact table after all deliveries: new invoices inserted, re-sent ones replaced, voided ones deleted."""
    store = Workspace(spark, output_dir).store("merged_fact")
    fact.init_working_copy(store, Star.read(spark, data_dir))
    fact.merge_deliveries(store, read_table(spark, data_dir, "daily_feed"))
    return cast_decimals_to_double(store.current().read(fact.LINES))


def warehouse_nightly_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the deliveries into a warehouse, including its dimensions, and return the surrogate-keyed fact table."""
    warehouse = Warehouse(Workspace(spark, output_dir).store("merged_warehouse"))
    nightly.init_warehouse(warehouse, Star.read(spark, data_dir))
    nightly.merge_into_warehouse(warehouse, read_table(spark, data_dir, "daily_feed"))
    return cast_decimals_to_double(warehouse.store.current().read(FACT))


def delivery_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each delivery's row outcomes, additions and removals, and the resulting fact row count and revenue."""
    store = Workspace(spark, output_dir).store("delivery_ledger")
    ledger.init_ledger(store, read_table(spark, data_dir, "wh_sales"))
    ledger.merge_and_reconcile(store, read_table(spark, data_dir, "daily_feed"))
    return cast_decimals_to_double(store.current().read(ledger.LEDGER))


def invoice_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    invoices: Sequence[str] | None = None,
    first_day: date = date(2019, 11, 25),
    last_day: date = date(2019, 12, 8),
) -> DataFrame:
    """Return the lines for the given invoices (by default, those in the feed) and for a date range.

    Each lookup reads only the relevant monthly partitions.
    """
    if invoices is None:
        requested = read_table(spark, data_dir, "daily_feed")
    else:
        requested = literal_rows(spark, zip(invoices), {"invoice": "string"})
    snapshot = _get_indexed_warehouse(spark, data_dir, output_dir).store.current()
    results = {
        "invoices": read_invoice_lines(
            snapshot, FACT, filter_rows_with_invoice(requested)
        ),
        "period": read_lines_in_date_range(snapshot, FACT, first_day, last_day),
    }
    lines = union_by_name(
        df.selectExpr(f"'{request}' AS request", "*") for request, df in results.items()
    )
    enriched = (
        Star.stored(snapshot)
        .with_business_keys(lines)
        .selectExpr(
            *(
                "request",
                "sales_key",
                "invoice_no",
                "invoice_ts",
                f"{year_month('invoice_ts')} AS ym",
            ),
            *(
                "stock_code",
                "customer_id",
                "country_name",
                "quantity",
                "unit_price",
                "gross_amount",
                "is_return",
            ),
        )
    )
    return cast_decimals_to_double(enriched)


def monthly_mart_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the monthly revenue mart after all deliveries, recomputing only the affected months."""
    store = Workspace(spark, output_dir).store("merged_monthly")
    sales, feed = read_tables(spark, data_dir, "wh_sales", "daily_feed")
    monthly.init_mart(store, sales)
    monthly.refresh_mart(store, feed)
    return cast_decimals_to_double(store.current().read("mart"))


def customer_dim_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the customer dimension with new customers inserted and all order metrics up to date."""
    store = Workspace(spark, output_dir).store("merged_customers")
    dimensions.init_customers(
        store, *read_tables(spark, data_dir, "wh_customers", "wh_sales")
    )
    dimensions.upsert_customers(store, read_table(spark, data_dir, "daily_feed"))
    return dimensions.current_customers(store.current())


def product_dim_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the product dimension with new stock codes inserted and changed descriptions updated."""
    store = Workspace(spark, output_dir).store("merged_products")
    dimensions.init_products(store, read_table(spark, data_dir, "wh_products"))
    dimensions.upsert_products(store, read_table(spark, data_dir, "daily_feed"))
    return dimensions.current_products(store.current())


def customer_country_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the SCD type 2 history of each customer's country, corrected for late-arriving deliveries."""
    store = Workspace(spark, output_dir).store("country_history")
    history.init_history(
        store, *read_tables(spark, data_dir, "wh_sales", "wh_customers", "wh_countries")
    )
    history.merge_history(store, read_table(spark, data_dir, "daily_feed"))
    return history.HISTORY.read(store.current())


def _get_indexed_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    """Return an indexed warehouse: the loaded one if ``data_dir`` is a workspace, else a stored copy of its tables."""
    warehouse = Warehouse(Workspace(spark, data_dir).store("warehouse"))
    if FACT not in warehouse.store.current():
        warehouse = Warehouse(Workspace(spark, output_dir).store("indexed_warehouse"))
        nightly.init_warehouse(warehouse, Star.read(spark, data_dir))
    if INDEX.name not in warehouse.store.current():
        with warehouse.store.update() as draft:
            ensure_index(draft, FACT)
    warehouse.register()
    return warehouse
