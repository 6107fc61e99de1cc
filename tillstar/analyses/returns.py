"""Attribute returns to their original sales.

The returns mart records a return in the month it occurs, so high December sales inflate January's return rate.
"""

from pyspark.sql import DataFrame

from tillstar.functions import alias_exprs
from tillstar.functions.dates import day_of, month_of, year_month
from tillstar.functions.exact import rounded_ratio
from tillstar.functions.measures import (
    IS_IDENTIFIED,
    IS_RETURN,
    IS_SALE,
    RETURNS,
    REVENUE,
    total,
)
from tillstar.operators.lookup import lookup
from tillstar.operators.reshape import union_by_name
from tillstar.sources.scratch import materialize_to_parquet

UNMATCHED = "unmatched"
_PURCHASE_KEY = ("customer_key", "product_key")


def aggregate_by_sale_month(sales: DataFrame) -> DataFrame:
    """Aggregate identified customers' revenue, returns and average days to return by month of sale.

    Each return is attributed to the customer's latest purchase of the product on or before the return date.
    Guest returns and returns with no matching purchase are grouped in the ``unmatched`` row.
    """
    purchases = sales.filter(f"{IS_SALE} AND {IS_IDENTIFIED}")
    attributed_returns = _with_sale_date(sales.filter(IS_RETURN), purchases).select(
        "*", *alias_exprs(month=month_of("sold_on"))
    )
    monthly_sales = purchases.groupBy(*alias_exprs(month=month_of("invoice_ts"))).agg(
        *alias_exprs(sold=REVENUE)
    )
    by_month = union_by_name([monthly_sales, attributed_returns]).groupBy(
        *alias_exprs(ym=f"coalesce({year_month('month')}, '{UNMATCHED}')")
    )
    return by_month.agg(
        *alias_exprs(
            identified_revenue=total("sold"),
            returns_amount=total("returned"),
            return_lines=total("lines"),
            returns_rate=rounded_ratio(total("returned"), "sum(sold)", 4),
            avg_days_to_return=rounded_ratio(
                "sum(lines * datediff(day, sold_on))", "sum(lines)", 1
            ),
        )
    )


def _with_sale_date(returns: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add ``sold_on`` to daily returns using a window-based as-of join.

    Both sides are first reduced to daily grain, which bounds the window partition size even for high-volume customers.
    """
    day = alias_exprs(day=day_of("invoice_ts"))
    daily_returns = materialize_to_parquet(
        returns.groupBy(*_PURCHASE_KEY, *day).agg(
            *alias_exprs(returned=RETURNS, lines="count(*)")
        )
    )
    purchase_dates = lookup(
        purchases.select(*_PURCHASE_KEY, *day),
        daily_returns.select(*_PURCHASE_KEY),
        _PURCHASE_KEY,
        "semi",
    ).distinct()
    sold_on = f"max(IF(lines IS NULL, day, NULL)) OVER (PARTITION BY {', '.join(_PURCHASE_KEY)} ORDER BY day) AS sold_on"
    return (
        union_by_name([daily_returns, purchase_dates])
        .selectExpr("*", sold_on)
        .filter("lines IS NOT NULL")
    )
