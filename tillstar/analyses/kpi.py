"""Key performance indicators (KPIs) for the warehouse."""

from pyspark.sql import DataFrame

from tillstar.functions import alias_exprs
from tillstar.functions.dates import day_of, month_of, year_month
from tillstar.functions.exact import rounded_ratio
from tillstar.functions.measures import (
    CUSTOMERS,
    GUEST_REVENUE,
    INVOICES,
    IS_IDENTIFIED,
    IS_SALE,
    RETURNS,
    REVENUE,
    UNITS,
    first_by,
    total,
)
from tillstar.operators.reshape import combine_summaries

LABELS = {
    "period": "Period covered",
    "months": "Months with trade",
    "gross_revenue": "Gross revenue",
    "returns_amount": "Value returned",
    "net_revenue": "Net revenue",
    "returns_rate": "Returns over gross revenue",
    "orders": "Orders",
    "customers": "Identified buyers",
    "units": "Units sold",
    "avg_order_value": "Average order value",
    "avg_items_per_order": "Units per order",
    "revenue_per_customer": "Revenue per identified buyer",
    "guest_revenue_share": "Share of revenue from guests",
    "mom_growth_last": "Growth in the last month",
    "best_month": "Best month",
    "best_month_revenue": "Revenue of the best month",
}


def compute_kpis(sales_df: DataFrame) -> DataFrame:
    """Return a single row with the sixteen KPIs in ``LABELS``. Ratios with a zero denominator are null.

    The two distinct counts each scan their own column, which is cheaper than a single combined aggregation.
    """
    sale_lines_df = sales_df.filter(IS_SALE)
    totals_df = combine_summaries(
        _aggregate_monthly_totals(sales_df),
        sale_lines_df.agg(*alias_exprs(orders=INVOICES)),
        sale_lines_df.filter(IS_IDENTIFIED).agg(*alias_exprs(customers=CUSTOMERS)),
    )
    derived_metrics = alias_exprs(
        net_revenue="gross_revenue - returns_amount",
        returns_rate=rounded_ratio("returns_amount", "gross_revenue", 4),
        avg_order_value=rounded_ratio("gross_revenue", "orders", 2),
        avg_items_per_order=rounded_ratio("units", "orders", 2),
        revenue_per_customer=rounded_ratio("gross_revenue", "customers", 2),
        guest_revenue_share=rounded_ratio("guest_revenue", "gross_revenue", 4),
    )
    return totals_df.select("*", *derived_metrics).select(*LABELS)


def format_kpis(kpis_df: DataFrame) -> DataFrame:
    """Unpivot the KPIs into ``label`` and ``value`` columns for display."""
    stack_args = ", ".join(
        f"'{label}', CAST({name} AS STRING)" for name, label in LABELS.items()
    )
    return kpis_df.selectExpr(f"stack({len(LABELS)}, {stack_args}) AS (label, value)")


def _aggregate_monthly_totals(sales_df: DataFrame) -> DataFrame:
    monthly_df = sales_df.groupBy(*alias_exprs(month=month_of("invoice_ts"))).agg(
        *alias_exprs(
            first_ts="min(invoice_ts)",
            last_ts="max(invoice_ts)",
            gross=REVENUE,
            returned=RETURNS,
            guests=GUEST_REVENUE,
            sold=UNITS,
        )
    )
    lagged_df = monthly_df.selectExpr(
        "*", "lag(gross) OVER (ORDER BY month) AS previous"
    )
    return lagged_df.agg(
        *alias_exprs(
            period=f"concat({day_of('min(first_ts)')}, ' — ', {day_of('max(last_ts)')})",
            months="count(*)",
            gross_revenue=total("gross"),
            returns_amount=total("returned"),
            guest_revenue=total("guests"),
            units=total("sold"),
            mom_growth_last=f"max_by({rounded_ratio('gross - previous', 'previous', 4)}, month)",
            best_month=year_month(first_by("month", "-gross")),
            best_month_revenue="max(gross)",
        )
    )
