"""The six data marts. Each is defined by one SQL query that backs both a catalog view and a DataFrame function.

To avoid skew, they aggregate the fact table before joining dimensions, so hot customer or product keys never
reach a join. Distinct counts are shuffled by the counted value as well as by the grouping key.
"""

from pyspark.sql import DataFrame

from tillstar.functions import alias_exprs
from tillstar.functions.dates import (
    day_of,
    month_of,
    calendar_months_between,
    year_month,
)
from tillstar.functions.exact import rounded_ratio
from tillstar.functions.measures import (
    BUYERS,
    CUSTOMERS,
    INVOICES,
    IS_IDENTIFIED,
    IS_SALE,
    NET_REVENUE,
    ORDERS,
    RETURNS,
    REVENUE,
    UNITS,
)

_REVENUE_MONTHLY = f"""
    WITH months AS (
        SELECT {month_of("invoice_ts")} AS month, {REVENUE} AS gross_revenue, {RETURNS} AS returns_amount,
               {NET_REVENUE} AS net_revenue, {ORDERS} AS orders, {BUYERS} AS customers, {UNITS} AS units
        FROM {{fact_sales}}
        GROUP BY ALL
    )
    SELECT {year_month("month")} AS ym, gross_revenue, returns_amount, net_revenue, orders, customers, units,
           {rounded_ratio("gross_revenue", "orders", 2)} AS avg_order_value
    FROM months"""

_PRODUCT_SALES = f"""
    WITH sold AS (
        SELECT product_key, {REVENUE} AS revenue, {UNITS} AS units, {INVOICES} AS invoices
        FROM {{fact_sales}}
        GROUP BY ALL
    )
    SELECT product_key, stock_code, description, category, revenue, units, invoices
    FROM sold JOIN {{dim_product}} USING (product_key)
    WHERE is_service = 0"""

_COUNTRY_SALES = f"""
    WITH sold AS (
        SELECT country_key, {REVENUE} AS revenue, {ORDERS} AS orders, {CUSTOMERS} AS customers
        FROM {{fact_sales}}
        GROUP BY ALL
    )
    SELECT country_key, country_name, region, revenue, orders, customers
    FROM sold JOIN {{dim_country}} USING (country_key)"""

_CUSTOMER_RFM = f"""
    WITH bought AS (
        SELECT customer_key, max(invoice_ts) AS last_ts, {ORDERS} AS frequency, {REVENUE} AS monetary
        FROM {{fact_sales}}
        WHERE {IS_IDENTIFIED}
        GROUP BY ALL
    )
    SELECT customer_key, customer_id, country,
           datediff((SELECT {day_of("max(invoice_ts)")} FROM {{fact_sales}}), {day_of("last_ts")}) AS recency_days,
           frequency, monetary
    FROM bought JOIN {{dim_customer}} USING (customer_key)
    WHERE frequency > 0"""

_RETURNS_MONTHLY = f"""
    WITH months AS (
        SELECT {month_of("invoice_ts")} AS month, {RETURNS} AS returns_amount, {REVENUE} AS gross_revenue
        FROM {{fact_sales}}
        GROUP BY ALL
    )
    SELECT {year_month("month")} AS ym, returns_amount, gross_revenue,
           {rounded_ratio("returns_amount", "gross_revenue", 4)} AS returns_rate
    FROM months"""

_COHORT_RETENTION = f"""
    WITH active AS (
        SELECT DISTINCT customer_key, {month_of("invoice_ts")} AS month
        FROM {{fact_sales}}
        WHERE {IS_SALE} AND {IS_IDENTIFIED}
    ), members AS (
        SELECT month, min(month) OVER (PARTITION BY customer_key) AS cohort_month FROM active
    )
    SELECT cohort_month, {calendar_months_between("cohort_month", "month")} AS month_index, count(*) AS active_customers
    FROM members
    GROUP BY ALL"""

# View name -> SQL template, with format placeholders for the source tables.
VIEWS = {
    "v_revenue_monthly": _REVENUE_MONTHLY,
    "v_top_products": _PRODUCT_SALES,
    "v_sales_by_country": _COUNTRY_SALES,
    "v_customer_rfm": _CUSTOMER_RFM,
    "v_returns_monthly": _RETURNS_MONTHLY,
    "v_cohort_retention": _COHORT_RETENTION,
}


def aggregate_invoice_totals(sales: DataFrame) -> DataFrame:
    """Roll the fact table up to invoice grain, about a tenth of its size, for queries that need no product detail."""
    invoices = sales.groupBy(
        "invoice_no", "invoice_ts", "customer_key", "country_key", "is_return"
    )
    return invoices.agg(
        *alias_exprs(quantity="sum(quantity)", gross_amount=NET_REVENUE)
    )


def revenue_monthly(sales: DataFrame) -> DataFrame:
    """Compute gross and net revenue, returns, orders, buyers, units and average order value per month."""
    return sales.sparkSession.sql(_REVENUE_MONTHLY, fact_sales=sales)


def aggregate_product_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue, units and invoice count for each product with transactions, excluding services.

    ``invoices`` is by far the most expensive column to compute. Spark prunes it when it is unused.
    """
    return sales.sparkSession.sql(
        _PRODUCT_SALES, fact_sales=sales, dim_product=products
    )


def aggregate_country_sales(sales: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute revenue, order count and customer count for each country with transactions."""
    return sales.sparkSession.sql(
        _COUNTRY_SALES, fact_sales=sales, dim_country=countries
    )


def customer_rfm(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute recency (days since the last sale or return), frequency and monetary value per identified buyer."""
    return sales.sparkSession.sql(
        _CUSTOMER_RFM, fact_sales=sales, dim_customer=customers
    )


def returns_monthly(sales: DataFrame) -> DataFrame:
    """Compute each month's returns amount and its ratio to that month's gross revenue."""
    return sales.sparkSession.sql(_RETURNS_MONTHLY, fact_sales=sales)


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Count active identified buyers by first-purchase month and months since first purchase."""
    return sales.sparkSession.sql(_COHORT_RETENTION, fact_sales=sales)
