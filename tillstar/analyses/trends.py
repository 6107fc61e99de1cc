"""Monthly sales trends and seasonality."""

from pyspark.sql import DataFrame

from tillstar.functions import alias_exprs
from tillstar.functions.dates import iso_weekday
from tillstar.functions.exact import rounded_ratio
from tillstar.functions.measures import INVOICES, IS_SALE, REVENUE
from tillstar.functions.text import name_at
from tillstar.rules import MAIN_RULES, Rules


def with_trend(monthly_revenue: DataFrame) -> DataFrame:
    """Add month-on-month growth and a three-month moving average to the monthly mart.

    Unpartitioned windows are safe here: the mart has one row per month regardless of the fact table's size.
    """
    previous_revenue = "lag(gross_revenue) OVER (ORDER BY ym)"
    rolling_window = "OVER (ORDER BY ym ROWS 2 PRECEDING)"
    trend_columns = alias_exprs(
        mom_growth=rounded_ratio(
            f"gross_revenue - {previous_revenue}", previous_revenue, 4
        ),
        revenue_ma3=rounded_ratio(
            f"sum(gross_revenue) {rolling_window}", f"count(*) {rolling_window}", 2
        ),
    )
    return monthly_revenue.select("*", *trend_columns)


def aggregate_by_calendar_month(
    sales: DataFrame, rules: Rules = MAIN_RULES
) -> DataFrame:
    """Aggregate revenue and invoice count by calendar month across all years. Return invoices count as orders."""
    month_totals = sales.groupBy(*alias_exprs(month="month(invoice_ts)")).agg(
        *alias_exprs(revenue=REVENUE, orders=INVOICES)
    )
    return month_totals.select(
        "month",
        *alias_exprs(month_name=name_at("month", rules.month_names)),
        "revenue",
        "orders",
    )


def aggregate_by_weekday(sales: DataFrame, rules: Rules = MAIN_RULES) -> DataFrame:
    """Aggregate revenue, invoice count and revenue per invoice by weekday. Return invoices count as orders."""
    weekday_totals = sales.groupBy(
        *alias_exprs(day_of_week=iso_weekday("invoice_ts"))
    ).agg(*alias_exprs(revenue=REVENUE, orders=INVOICES))
    day_name, avg_order_value = alias_exprs(
        day_name=name_at("day_of_week", rules.day_names),
        avg_order_value=rounded_ratio("revenue", "orders", 2),
    )
    return weekday_totals.select(
        "day_of_week", day_name, "revenue", "orders", avg_order_value
    )


def order_value_by_weekday(sales: DataFrame, rules: Rules = MAIN_RULES) -> DataFrame:
    """Compute average order value by weekday, excluding returns."""
    return aggregate_by_weekday(sales.filter(IS_SALE), rules).drop("revenue")
