"""Merge deliveries directly into the loaded warehouse, so that its marts and analyses include them.

Surrogate keys and manually maintained product names and categories are preserved. All tables are updated atomically.
The first merge after a load scans the whole fact table to index it; later ones read only affected monthly partitions.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.etl import dimensions
from tillstar.etl.fact import sales_fact, deduplicate_dimension_keys
from tillstar.functions import alias_exprs
from tillstar.functions.dates import day_of, month_key
from tillstar.functions.measures import INVOICES, IS_IDENTIFIED
from tillstar.incremental import invoices
from tillstar.incremental.deliveries import receive
from tillstar.incremental.dimensions import get_max_key
from tillstar.operators.lookup import lookup
from tillstar.operators.reshape import union_by_name
from tillstar.rules import MAIN_RULES, Rules
from tillstar.schemas import INPUT_TABLES
from tillstar.session import run_concurrently
from tillstar.sources.scratch import staged
from tillstar.sources.store import DraftVersion
from tillstar.sources.upserts import KeyedTable
from tillstar.warehouse.catalog import FACT, FACT_LAYOUT, Warehouse, write_table
from tillstar.warehouse.invoice_index import ensure_index
from tillstar.warehouse.star import Star

# Key in ``draft.notes`` for the maximum of each surrogate key. It also covers the fact table, so new dimension
# members never match orphaned fact rows.
_MAX_KEYS = "last_keys"
_SURROGATE_KEYS = ("sales_key", "customer_key", "product_key", "country_key")
# First and last timestamps per customer and month, used to recompute order dates after an invoice is deleted.
_ACTIVITY = KeyedTable("customer_months", key=["customer_key"])


def init_warehouse(warehouse: Warehouse, star: Star, rules: Rules = MAIN_RULES) -> None:
    """Populate and index the warehouse from a prebuilt star schema, unless it is already loaded."""
    if FACT in warehouse.store.current():
        return
    tables = star._replace(
        customers=_with_order_metrics(star.customers, star.sales)
    ).by_name()
    tables["dim_date"] = dimensions.date_dimension(
        star.sales.selectExpr("invoice_ts AS invoice_date"), rules
    )
    fact_row_count = star.sales.count()
    with warehouse.store.rebuild() as draft:
        writes = (
            partial(write_table, draft, name, df, fact_row_count)
            for name, df in tables.items()
        )
        run_concurrently(warehouse.spark, *writes)
        ensure_index(draft, FACT)


def merge_into_warehouse(
    warehouse: Warehouse, feed: DataFrame, rules: Rules = MAIN_RULES
) -> None:
    """Merge the feed's new deliveries: insert new dimension members and dates, and replace the referenced invoices.

    A customer's country comes from their latest delivered line, unless the fact table has a later line for them.
    """
    previous = warehouse.store.current()
    with warehouse.store.update() as draft:
        _, received = run_concurrently(
            warehouse.spark,
            partial(_init_merge_state, draft),
            partial(receive, draft, feed),
        )
        with (
            staged(invoices.get_latest_versions(draft, received)) as versions,
            staged(invoices.delivered_lines(received, versions, rules)) as lines,
        ):
            customers, products, countries = _extend_dimensions(draft, lines, rules)
            sales = sales_fact(
                lines, *deduplicate_dimension_keys(customers, products, countries)
            )
            with staged(_offset_keys(draft, sales, "sales_key")) as inserted:
                _record_max_key(draft, inserted, "sales_key")
                months = invoices.replace_invoices(
                    draft, FACT, versions, inserted, FACT_LAYOUT["sorted_by"]
                )
                deleted = invoices.get_replaced_lines(
                    previous.read(FACT, months).select("invoice_no", "customer_key"),
                    versions,
                )
                with staged(_compute_order_deltas(deleted, inserted)) as order_deltas:
                    metrics = order_deltas.join(
                        _refresh_activity(draft, order_deltas, months), "customer_key"
                    )
                    write_table(
                        draft,
                        "dim_customer",
                        _update_customers(customers, metrics, lines),
                    )
    warehouse.register()


def _init_merge_state(draft: DraftVersion) -> None:
    """Build the invoice index, customer activity and maximum keys that merges need, once per full load."""
    if _MAX_KEYS in draft.notes:
        return
    star = Star.stored(draft)
    max_keys = union_by_name(star).agg(
        *alias_exprs(**{key: f"greatest(max({key}), 0)" for key in _SURROGATE_KEYS})
    )
    run_concurrently(
        draft.spark,
        lambda: ensure_index(draft, FACT),
        lambda: _ACTIVITY.upsert(draft, _monthly_activity(star.sales)),
        lambda: draft.notes.update({_MAX_KEYS: max_keys.first().asDict()}),
    )


def _extend_dimensions(
    draft: DraftVersion, lines: DataFrame, rules: Rules
) -> list[DataFrame]:
    """Extend each dimension by applying the full-load logic to lines with unmatched business keys.

    Returns the customers, products and countries. Customers are written later, together with their updated metrics.
    """

    def extend_dimension(
        name: str,
        key_col: str,
        business_key: str,
        build: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        existing = draft.read(name)
        unmatched = lookup(lines, existing.select(business_key), business_key, "anti")
        new_rows = _offset_keys(
            draft, build(unmatched).dropna(subset=business_key), key_col
        )
        if not _record_max_key(draft, new_rows, key_col):
            return existing
        if name != "dim_customer":
            write_table(draft, name, existing.unionByName(new_rows))
        return existing.unionByName(new_rows)

    def build_customers(unmatched: DataFrame) -> DataFrame:
        return dimensions.customer_dimension(unmatched).withColumn(
            "orders_count", F.lit(0)
        )

    dates = (
        draft.read("dim_date")
        .select("full_date")
        .union(lines.selectExpr(day_of("invoice_date")))
    )
    build_products = partial(dimensions.product_dimension, rules=rules)
    build_countries = partial(dimensions.country_dimension, rules=rules)
    *extended_dims, _ = run_concurrently(
        draft.spark,
        lambda: extend_dimension(
            "dim_customer", "customer_key", "customer_id", build_customers
        ),
        lambda: extend_dimension(
            "dim_product", "product_key", "stock_code", build_products
        ),
        lambda: extend_dimension(
            "dim_country", "country_key", "country_name", build_countries
        ),
        lambda: write_table(
            draft,
            "dim_date",
            dimensions.date_dimension(dates.toDF("invoice_date"), rules),
        ),
    )
    return extended_dims


def _compute_order_deltas(deleted: DataFrame, inserted: DataFrame) -> DataFrame:
    """Return each affected customer's net change in order count as ``more_orders``, which may be zero or negative."""
    signed_counts = (
        lines.filter(IS_IDENTIFIED)
        .groupBy("customer_key")
        .agg(*alias_exprs(orders=f"{sign}{INVOICES}"))
        for sign, lines in (("-", deleted), ("+", inserted))
    )
    return (
        union_by_name(signed_counts)
        .groupBy("customer_key")
        .agg(*alias_exprs(more_orders="sum(orders)"))
    )


def _refresh_activity(
    draft: DraftVersion, affected_customers: DataFrame, months: set[int]
) -> DataFrame:
    """Upsert the affected customers' activity for the rewritten months, and return their first and last timestamps."""
    keys = affected_customers.select("customer_key")
    unchanged = _ACTIVITY.read(draft, keys_of=keys).filter(~F.col("month").isin(months))
    recomputed = _monthly_activity(draft.read(FACT, months)).join(
        keys, "customer_key", "semi"
    )
    _ACTIVITY.upsert(draft, union_by_name([unchanged, recomputed, keys]))
    ts_bounds = alias_exprs(first_ts="min(first_ts)", last_ts="max(last_ts)")
    return draft.added(_ACTIVITY.name).groupBy("customer_key").agg(*ts_bounds)


def _monthly_activity(sales: DataFrame) -> DataFrame:
    grouped = sales.filter(IS_IDENTIFIED).groupBy(
        "customer_key", *alias_exprs(month=month_key("invoice_ts"))
    )
    return grouped.agg(
        *alias_exprs(first_ts="min(invoice_ts)", last_ts="max(invoice_ts)")
    )


def _update_customers(
    customers: DataFrame, metrics: DataFrame, lines: DataFrame
) -> DataFrame:
    country_updates = dimensions.customer_activity(lines).selectExpr(
        "customer_id", "country AS moved_to", "last_ts AS moved_at"
    )
    attributes = alias_exprs(
        country="IF(moved_at >= last_ts, moved_to, country)",
        first_order_date=day_of("first_ts"),
        last_order_date=day_of("last_ts"),
        orders_count="orders_count + more_orders",
    )
    affected = lookup(
        customers.join(metrics, "customer_key"), country_updates, "customer_id"
    )
    updated = affected.select("customer_key", "customer_id", "is_guest", *attributes)
    return customers.join(metrics, "customer_key", "anti").unionByName(updated)


def _with_order_metrics(customers: DataFrame, sales: DataFrame) -> DataFrame:
    order_aggs = alias_exprs(
        first_order_date=day_of("min(invoice_ts)"),
        last_order_date=day_of("max(invoice_ts)"),
        orders_count=INVOICES,
    )
    metrics = sales.filter(IS_IDENTIFIED).groupBy("customer_key").agg(*order_aggs)
    base_customers = customers.select(*INPUT_TABLES["wh_customers"])
    return base_customers.join(metrics, "customer_key", "left").fillna(
        {"orders_count": 0}
    )


def _offset_keys(draft: DraftVersion, new_rows: DataFrame, key_col: str) -> DataFrame:
    """Offset 1-based surrogate keys so that they start after the maximum key in use."""
    return new_rows.withColumn(
        key_col, F.col(key_col) + draft.notes[_MAX_KEYS][key_col]
    )


def _record_max_key(draft: DraftVersion, new_rows: DataFrame, key_col: str) -> bool:
    """Record the new rows' maximum key in ``draft.notes``, and return whether there are any new rows."""
    if max_key := get_max_key(new_rows, key_col):
        draft.notes[_MAX_KEYS][key_col] = max_key
    return bool(max_key)
