"""Consolidate multiple shops into one star schema with conformed country and date dimensions.

Customers, products and fact rows keep their source keys, so each is identified by the composite key (``shop``, key).
These keys cannot collide and do not depend on which other shops are loaded or on load order.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.errors import ConstraintError
from tillstar.etl.dimensions import country_dimension, date_dimension
from tillstar.functions import alias_exprs
from tillstar.functions.dates import date_key, day_of, month_of, year_month
from tillstar.functions.measures import (
    IS_IDENTIFIED,
    IS_SALE,
    ORDERS,
    RETURNS,
    REVENUE,
    distinct,
)
from tillstar.incremental.dimensions import get_max_key
from tillstar.operators.lookup import lookup
from tillstar.operators.reshape import literal_rows, union_by_name, with_copies
from tillstar.rules import MAIN_RULES, UNKNOWN_COUNTRY, Rules
from tillstar.schemas import INPUT_TABLES, STAR_TABLES, conform_to_schema
from tillstar.session import run_concurrently
from tillstar.sources.scratch import staged
from tillstar.sources.store import DraftVersion, Store, Version
from tillstar.warehouse.catalog import FACT
from tillstar.warehouse.star import Star

ALL_SHOPS = "all"

# Tables stored in separate directories for each shop.
_PER_SHOP_TABLES = {
    FACT: STAR_TABLES[FACT],
    "dim_customer": INPUT_TABLES["wh_customers"],
    "dim_product": INPUT_TABLES["wh_products"],
}


def load_shop(store: Store, shop: str, star: Star, rules: Rules = MAIN_RULES) -> None:
    """Atomically replace a shop's data with ``star``, leaving other shops' files untouched.

    Fact rows with no match in the shop's country dimension map to the unknown country. The load is rejected if the
    stored fact row count differs from the source.
    """
    if shop == ALL_SHOPS:
        raise ValueError(
            f"{ALL_SHOPS!r} stands for all shops together, and cannot name one."
        )
    day = day_of("invoice_ts")
    date_ranges_df = star.sales.groupBy("country_key").agg(
        *alias_exprs(since=f"min({day})", until=f"max({day})")
    )
    shop_countries_df = date_ranges_df.join(
        star.countries, "country_key", "full"
    ).fillna({"country_name": UNKNOWN_COUNTRY})
    with store.update() as draft, staged(shop_countries_df) as countries_df:
        _insert_new_countries(draft, countries_df, rules)
        shared_keys_df = draft.read("dim_country").selectExpr(
            "country_name", "country_key AS shared_key"
        )
        with staged(
            countries_df.join(shared_keys_df, "country_name").select(
                "country_key", "shared_key"
            )
        ) as key_map_df:
            key_updates = {
                "country_key": F.col("shared_key"),
                "date_key": F.expr(date_key("invoice_ts")),
            }
            tables = star._replace(
                sales=lookup(star.sales, key_map_df, "country_key").withColumns(
                    key_updates
                )
            ).by_name()
            metadata = draft.notes.setdefault("shops", {}).setdefault(
                shop, {"locations": {}}
            )
            run_concurrently(
                store.spark,
                *(
                    partial(_replace, draft, shop, name, tables[name])
                    for name in _PER_SHOP_TABLES
                ),
            )
        metadata["days"] = list(
            countries_df.selectExpr("string(min(since))", "string(max(until))").first()
        )
        metadata["fact_rows"], source_count = (
            draft.added(FACT).count(),
            star.sales.count(),
        )
        if metadata["fact_rows"] != source_count:
            raise ConstraintError(
                f"The shop {shop} has {source_count} lines, but {metadata['fact_rows']} would be stored."
            )
        date_bounds = [
            [bound]
            for shop_metadata in draft.notes["shops"].values()
            for bound in shop_metadata["days"]
        ]
        draft.write(
            "dim_date",
            date_dimension(
                literal_rows(store.spark, date_bounds, {"invoice_date": "date"}), rules
            ),
        )


def trade_by_market(consolidated: Version) -> DataFrame:
    """Aggregate revenue, returns, orders, identified customers and products by month and country, per shop and overall.

    Shops never share an invoice, customer or product, so distinct counts are additive across shops.
    Products rarely repeat within a month and country, so they are counted separately in partitions of bounded size.
    """
    metrics = dict(
        gross_revenue=REVENUE,
        returns_amount=RETURNS,
        orders=ORDERS,
        customers=distinct("customer_key", f"{IS_SALE} AND {IS_IDENTIFIED}"),
        products="0L",
    )
    group_cols = ("shop", "month", "country_key")
    fact_df = consolidated.read(FACT).select(
        "*", *alias_exprs(month=month_of("invoice_ts"))
    )
    sold_products_df = with_copies(
        fact_df.filter(IS_SALE).select(*group_cols, "product_key"), "product_key"
    )
    product_counts_df = sold_products_df.groupBy(*group_cols).agg(
        *alias_exprs(products="count(product_key)")
    )
    shop_metrics_df = union_by_name(
        [fact_df.groupBy(*group_cols).agg(*alias_exprs(**metrics)), product_counts_df]
    )
    with_country_df = shop_metrics_df.join(
        consolidated.read("dim_country"), "country_key"
    )
    rollup_input_df = with_country_df.withColumn(
        "shop", F.explode(F.array("shop", F.lit(ALL_SHOPS)))
    )
    sum_exprs = alias_exprs(**{name: f"sum({name})" for name in metrics})
    return rollup_input_df.groupBy(
        "shop", *alias_exprs(ym=year_month("month")), "country_name"
    ).agg(*sum_exprs)


def _insert_new_countries(
    draft: DraftVersion, countries_df: DataFrame, rules: Rules
) -> None:
    """Insert countries missing from ``dim_country``, using the shop's region and falling back to ``rules``."""
    name = "dim_country"
    schema = STAR_TABLES["dim_country"]
    existing_df = (
        draft.read(name) if name in draft else literal_rows(draft.spark, [], schema)
    )
    regions_df = countries_df.groupBy("country_name").agg(
        *alias_exprs(own_region="min(region)")
    )
    new_df = country_dimension(
        regions_df.join(existing_df, "country_name", "anti"), rules
    ).join(regions_df, "country_name")
    column_updates = {
        "country_key": F.col("country_key") + get_max_key(existing_df, "country_key"),
        "region": F.coalesce("own_region", "region"),
    }
    draft.write(
        name,
        existing_df.unionByName(
            conform_to_schema(new_df.withColumns(column_updates), schema)
        ),
    )


def _replace(draft: DraftVersion, shop: str, name: str, rows: DataFrame) -> None:
    locations = draft.notes["shops"][shop]["locations"]
    if name in locations:
        draft.forget(
            name,
            [folder for folder in draft.folders(name) if locations[name] in folder],
        )
    shop_df = conform_to_schema(rows, _PER_SHOP_TABLES[name]).select(
        F.lit(shop).alias("shop"), "*"
    )
    draft.append(name, shop_df, monthly_by="invoice_ts" if name == FACT else None)
    locations[name] = draft.tables[name]["location"]
