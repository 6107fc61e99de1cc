"""Approximate distinct order and customer counts for any slice of the cube.

Exact distinct counts are not additive across cube cells. Sketches can be merged, at the cost of a small error.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillstar.dashboard.datasets import (
    CUBE_DIMENSIONS,
    with_cube_dimensions,
    with_month,
)
from tillstar.functions import alias_exprs
from tillstar.functions.measures import IS_IDENTIFIED, IS_SALE, REVENUE
from tillstar.functions.sketches import (
    MERGE_GROUP,
    estimate_distinct,
    merge_sketches,
    build_sketch,
)

ROLLUP_LEVELS = {
    "month_region": ("ym", "region"),
    "region_category": ("region", "category"),
    "total": (),
}
_INPUT_COLUMNS = (
    "invoice_ts",
    "country_key",
    "product_key",
    "customer_key",
    "invoice_no",
    "is_return",
    "gross_amount",
)


def daily_summaries(
    sales: DataFrame, products: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute revenue and bounded-size order and customer sketches by day, country and category."""
    lines = with_cube_dimensions(
        sales.filter(IS_SALE).select(*_INPUT_COLUMNS), products, countries
    )
    partial_aggregates = (
        lines.select("*", *alias_exprs(part=MERGE_GROUP))
        .groupBy(*CUBE_DIMENSIONS, "part")
        .agg(
            *alias_exprs(
                revenue=REVENUE,
                orders=build_sketch("invoice_no"),
                customers=build_sketch("customer_key", IS_IDENTIFIED),
            )
        )
    )
    agg_exprs = alias_exprs(
        revenue="sum(revenue)",
        orders=merge_sketches("orders"),
        customers=merge_sketches("customers"),
    )
    return with_month(partial_aggregates.groupBy(*CUBE_DIMENSIONS).agg(*agg_exprs))


def slice_estimates(
    summaries: DataFrame, levels: Mapping[str, Sequence[str]] = ROLLUP_LEVELS
) -> DataFrame:
    """Roll up optionally filtered summaries to each level. Columns that a level does not group by are set to ``ALL``."""
    columns = list(
        dict.fromkeys(
            column for group_columns in levels.values() for column in group_columns
        )
    )
    stack_args = ", ".join(
        ", ".join(
            [
                f"'{level}'",
                *(
                    f"string({column})" if column in group_columns else "'ALL'"
                    for column in columns
                ),
            ]
        )
        for level, group_columns in levels.items()
    )
    stacked = summaries.selectExpr(
        f"stack({len(levels)}, {stack_args}) AS ({', '.join(['level', *columns])})",
        "revenue",
        "orders",
        "customers",
    )
    agg_exprs = alias_exprs(
        revenue="sum(revenue)",
        orders=estimate_distinct("orders"),
        customers=estimate_distinct("customers"),
    )
    return stacked.groupBy("level", *columns).agg(*agg_exprs)
