"""Upsert delivered customers and products into stored dimensions. Surrogate keys never change once assigned.

Deliveries may arrive individually, partially, out of order or more than once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.etl.cleaning import clean_lines, valid_lines
from tillstar.etl.dimensions import classify_products, customer_activity
from tillstar.functions import alias_exprs
from tillstar.functions.dates import day_of
from tillstar.functions.measures import IS_IDENTIFIED, first_by
from tillstar.incremental.deliveries import receive
from tillstar.operators.lookup import lookup
from tillstar.operators.ordering import SortedRows
from tillstar.operators.reshape import union_by_name
from tillstar.rules import MAIN_RULES, Rules
from tillstar.schemas import INPUT_TABLES
from tillstar.sources.scratch import staged
from tillstar.sources.store import DraftVersion, Store, Version
from tillstar.sources.upserts import KeyedTable, append_sorted, append_new_rows

PRODUCTS = KeyedTable("dim_product", key=["stock_code", "product_key"])
CUSTOMERS = KeyedTable("dim_customer", key=["customer_id", "customer_key"])

# The (customer, invoice) pairs already included in ``orders_count``.
_COUNTED_ORDERS = "counted_orders"
# The number of cleaned lines per stock code, delivery and description.
_DESCRIPTION_COUNTS = KeyedTable(
    "name_votes", key=["stock_code", "_loaded_at", "description"]
)


def get_max_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum positive key, or 0 if there is none."""
    return df.selectExpr(f"greatest(max({key_col}), 0)").first()[0]


def init_products(store: Store, products: DataFrame) -> None:
    """Copy the loaded product dimension into the store if it doesn't exist there yet."""
    if PRODUCTS.name not in store.current():
        with store.update() as draft:
            PRODUCTS.upsert(
                draft, products.selectExpr("*", "description AS loaded_description")
            )
            draft.notes["last_product_key"] = get_max_key(products, "product_key")


def upsert_products(store: Store, feed: DataFrame, rules: Rules = MAIN_RULES) -> None:
    """Insert and classify new stock codes, and set each delivered code's description to its most frequent one.

    Frequencies cover all deliveries so far. Manually maintained categories are preserved.
    """
    with store.update() as draft:
        lines = clean_lines(receive(draft, feed).drop("copies"), rules)
        normalised = lines.withColumn("description", F.expr("nullif(description, '')"))
        _DESCRIPTION_COUNTS.upsert(
            draft, normalised.groupBy(*_DESCRIPTION_COUNTS.key).count()
        )
        counts = _DESCRIPTION_COUNTS.read(
            draft, keys_of=draft.added(_DESCRIPTION_COUNTS.name).select("stock_code")
        )
        totals = counts.groupBy("stock_code", "description").agg(
            *alias_exprs(count="sum(count)")
        )
        with staged(
            totals.groupBy("stock_code").agg(
                *alias_exprs(feed_name=first_by("description", "-count"))
            )
        ) as names:
            existing = PRODUCTS.read(draft, keys_of=names)
            inserts = _assign_surrogate_keys(
                draft,
                names.join(existing, "stock_code", "anti"),
                "stock_code",
                "product_key",
            )
            products = union_by_name([existing.join(names, "stock_code"), inserts])
            renamed = products.withColumn(
                "description", F.expr("coalesce(feed_name, description, '')")
            )
            is_loaded = F.col("loaded_description").isNotNull()
            upserts = renamed.filter(is_loaded).unionByName(
                classify_products(renamed.filter(~is_loaded), rules)
            )
            PRODUCTS.upsert(draft, upserts.select(*existing.columns))


def current_products(version: Version) -> DataFrame:
    """Return the product dimension, with each product's status relative to the initial load in ``change``."""
    change_expr = """
        CASE WHEN loaded_description IS NULL THEN 'inserted'
             WHEN loaded_description <> description THEN 'updated'
             ELSE 'unchanged' END"""
    return PRODUCTS.read(version).select(
        *INPUT_TABLES["wh_products"], *alias_exprs(change=change_expr)
    )


def init_customers(store: Store, customers: DataFrame, sales: DataFrame) -> None:
    """Store the loaded customers and their order metrics if not yet stored. Upserts never read the fact table."""
    if CUSTOMERS.name in store.current():
        return
    by_invoice = sales.filter(IS_IDENTIFIED).groupBy("customer_key", "invoice_no")
    ts_bounds = alias_exprs(first_ts="min(invoice_ts)", last_ts="max(invoice_ts)")
    with store.update() as draft, staged(by_invoice.agg(*ts_bounds)) as invoices:
        metrics = invoices.groupBy("customer_key").agg(
            *alias_exprs(
                first_ts="min(first_ts)",
                last_ts="max(last_ts)",
                orders_count="count(*)",
            )
        )
        enriched = customers.join(metrics, "customer_key", "left").fillna(
            {"orders_count": 0}
        )
        CUSTOMERS.upsert(
            draft, enriched.selectExpr("*", "false AS country_from_feed", "0 AS is_new")
        )
        append_sorted(
            draft,
            _COUNTED_ORDERS,
            invoices.select("customer_key", "invoice_no"),
            near="invoice_no",
        )
        draft.notes["last_customer_key"] = get_max_key(
            union_by_name([customers, invoices]), "customer_key"
        )


def upsert_customers(store: Store, feed: DataFrame, rules: Rules = MAIN_RULES) -> None:
    """Insert new customers, and update the country and order metrics of those in the feed.

    New keys start after the maximum in the loaded dimension and fact table, so they never match orphaned fact rows.
    """
    lines = valid_lines(feed, rules)
    with store.update() as draft, staged(
        customer_activity(lines).drop("orders_count")
    ) as activity:
        existing = CUSTOMERS.read(draft, keys_of=activity)
        new_ids = activity.select("customer_id").join(existing, "customer_id", "anti")
        inserts = _assign_surrogate_keys(draft, new_ids, "customer_id", "customer_key")
        defaults = alias_exprs(
            is_guest="0", orders_count="0L", country_from_feed="false", is_new="1"
        )
        with staged(
            union_by_name(
                [existing.filter(IS_IDENTIFIED), inserts.select("*", *defaults)]
            )
        ) as customers:
            invoices = (
                lines.selectExpr("customer_id", "invoice AS invoice_no")
                .dropna()
                .distinct()
            )
            orders = lookup(
                invoices,
                customers.select("customer_id", "customer_key"),
                "customer_id",
                "inner",
            )
            append_new_rows(
                draft,
                _COUNTED_ORDERS,
                orders.select("customer_key", "invoice_no"),
                near="invoice_no",
            )
            CUSTOMERS.upsert(
                draft,
                _update_customers(customers, activity, draft.added(_COUNTED_ORDERS)),
            )


def current_customers(version: Version) -> DataFrame:
    """Return the customer dimension. ``is_new`` flags customers inserted by deliveries."""
    dates = alias_exprs(
        first_order_date=day_of("first_ts"), last_order_date=day_of("last_ts")
    )
    return CUSTOMERS.read(version).select(
        *INPUT_TABLES["wh_customers"], *dates, "orders_count", "is_new"
    )


def _update_customers(
    customers: DataFrame, activity: DataFrame, new_orders: DataFrame
) -> DataFrame:
    """Update each customer's order metrics and take the country from their latest line.

    Timestamp ties prefer the feed over the fact table, then the country name that sorts first.
    """
    feed_activity = activity.withColumnsRenamed(
        {name: f"feed_{name}" for name in ("country", "first_ts", "last_ts")}
    )
    counts = new_orders.groupBy("customer_key").agg(
        *alias_exprs(more_orders="count(*)")
    )
    keep_country = "last_ts > feed_last_ts OR last_ts = feed_last_ts AND country_from_feed AND country <= feed_country"
    update_exprs = {
        "country": f"IF({keep_country}, country, feed_country)",
        "country_from_feed": f"IF({keep_country}, country_from_feed, true)",
        "first_ts": "least(first_ts, feed_first_ts)",
        "last_ts": "greatest(last_ts, feed_last_ts)",
        "orders_count": "orders_count + coalesce(more_orders, 0)",
    }
    joined = lookup(customers, feed_activity, "customer_id", "inner").join(
        counts, "customer_key", "left"
    )
    return joined.select(
        *alias_exprs(
            **{name: update_exprs.get(name, name) for name in customers.columns}
        )
    )


def _assign_surrogate_keys(
    draft: DraftVersion, new_rows: DataFrame, business_key: str, key_col: str
) -> DataFrame:
    """Assign sequential keys in business key order, continuing from the last key tracked in ``draft.notes``."""
    sorted_rows = SortedRows(new_rows, [business_key])
    last_key = draft.notes[f"last_{key_col}"]
    draft.notes[f"last_{key_col}"] += sorted_rows.count
    return sorted_rows.numbered(key_col, start=last_key + 1)
