"""Cohort analysis of identified customers, grouped by the month of their first purchase.

After aggregating customers, there is at most one row per (cohort month, activity month) pair, so the
unpartitioned windows only process a small number of rows.
"""

from pyspark.sql import DataFrame

from tillstar.functions import alias_exprs
from tillstar.functions.dates import month_of, calendar_months_between, year_month
from tillstar.functions.exact import safe_divide, rounded_ratio
from tillstar.functions.measures import IS_GUEST, IS_IDENTIFIED, IS_SALE, REVENUE

MATRIX_SIZE = 13


def retention_matrix(retention_df: DataFrame, size: int = MATRIX_SIZE) -> DataFrame:
    """Pivot the cohort mart into retention rates for the earliest ``size`` cohorts.

    Columns ``m0``, ``m1`` ... hold the rate by months since first purchase, or null if no customers were active.
    """

    def active_expr(index: int) -> str:
        return f"max(IF(month_index = {index}, active_customers, NULL))"

    rate_exprs = {
        f"m{index}": rounded_ratio(active_expr(index), active_expr(0), 3)
        for index in range(size)
    }
    matrix_df = retention_df.groupBy("cohort_month").agg(
        *alias_exprs(cohort_size=active_expr(0), **rate_exprs)
    )
    return matrix_df.orderBy("cohort_month").limit(size)


def value_curve(sales_df: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per acquired customer, by cohort and months since acquisition."""
    cohort_expr = "min(month) OVER (PARTITION BY customer_key) AS cohort_month"
    spend_df = _aggregate_monthly_spend(sales_df.filter(IS_IDENTIFIED)).selectExpr(
        "*", cohort_expr
    )
    activity_df = spend_df.groupBy("cohort_month", "month").agg(
        *alias_exprs(buyers="count(*)", spent="sum(spent)")
    )
    cohort_window = "OVER (PARTITION BY cohort_month ORDER BY month)"
    next_month_expr = (
        f"coalesce(lead(month) {cohort_window}, add_months(max(month) OVER (), 1))"
    )
    cumulative_df = activity_df.select(
        "*",
        *alias_exprs(
            cohort_size=f"first(buyers) {cohort_window}",
            spent_so_far=f"sum(spent) {cohort_window}",
            active_index=calendar_months_between("cohort_month", "month"),
            next_index=calendar_months_between("cohort_month", next_month_expr),
        ),
    )
    # Forward-fill cumulative values from each active month into the inactive months that follow it.
    filled_df = cumulative_df.selectExpr(
        "*", "explode(sequence(active_index, next_index - 1)) AS month_index"
    )
    buyers_expr = "IF(month_index = active_index, buyers, 0)"
    metrics = alias_exprs(
        active_customers=buyers_expr,
        revenue="IF(month_index = active_index, spent, 0)",
        retention=safe_divide(buyers_expr, "cohort_size"),
        cum_revenue_per_customer=safe_divide("spent_so_far", "cohort_size"),
    )
    return filled_df.select("cohort_month", "month_index", "cohort_size", *metrics)


def revenue_by_status(sales_df: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by customer status: guest, new, retained or won back.

    A customer is retained if they also purchased in the previous month, and won back after a longer gap.
    """
    prev_month_expr = "lag(month) OVER (PARTITION BY customer_key ORDER BY month)"
    status_expr = f"""
        CASE WHEN {IS_GUEST} THEN 'guest'
             WHEN {prev_month_expr} IS NULL THEN 'new'
             WHEN {prev_month_expr} = add_months(month, -1) THEN 'retained'
             ELSE 'won_back' END"""
    status_df = _aggregate_monthly_spend(sales_df).select(
        "*", *alias_exprs(ym=year_month("month"), status=status_expr)
    )
    return status_df.groupBy("ym", "status").agg(
        *alias_exprs(customers=f"count_if({IS_IDENTIFIED})", revenue="sum(spent)")
    )


def _aggregate_monthly_spend(sales_df: DataFrame) -> DataFrame:
    grouped = sales_df.filter(IS_SALE).groupBy(
        "customer_key", *alias_exprs(month=month_of("invoice_ts"))
    )
    return grouped.agg(*alias_exprs(spent=REVENUE))
