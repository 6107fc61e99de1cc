"""Predefined analytical queries over the warehouse tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.analyses import cohorts, markets, products, returns, rfm, trends
from tillstar.rules import MAIN_RULES, Rules
from tillstar.schemas import cast_decimals_to_double
from tillstar.sources.inputs import read_table, read_tables
from tillstar.warehouse import marts


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with month-on-month growth and a three-month moving average."""
    return cast_decimals_to_double(
        trends.with_trend(
            marts.revenue_monthly(read_table(spark, data_dir, "wh_sales"))
        )
    )


def seasonality_by_month(
    spark: SparkSession, data_dir: str, rules: Rules = MAIN_RULES
) -> DataFrame:
    """Return revenue and invoice counts by calendar month to show seasonal peaks."""
    return cast_decimals_to_double(
        trends.aggregate_by_calendar_month(
            read_table(spark, data_dir, "wh_sales"), rules
        )
    )


def seasonality_by_dow(
    spark: SparkSession, data_dir: str, rules: Rules = MAIN_RULES
) -> DataFrame:
    """Return revenue, invoice count and revenue per invoice by weekday, including return invoices."""
    return cast_decimals_to_double(
        trends.aggregate_by_weekday(read_table(spark, data_dir, "wh_sales"), rules)
    )


def order_value_by_dow(
    spark: SparkSession, data_dir: str, rules: Rules = MAIN_RULES
) -> DataFrame:
    """Return average order value by weekday, excluding returns."""
    return cast_decimals_to_double(
        trends.order_value_by_weekday(read_table(spark, data_dir, "wh_sales"), rules)
    )


def top_products(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top products by revenue, with chart labels."""
    top_product_sales = products.get_top_products(
        *read_tables(spark, data_dir, "wh_sales", "wh_products"), limit
    )
    return cast_decimals_to_double(products.best_sellers(top_product_sales, limit))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, number of products sold and units by category, excluding services."""
    return cast_decimals_to_double(
        products.category_revenue(_product_sales(spark, data_dir))
    )


def returns_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the returned amount and return rate by category, including services."""
    return cast_decimals_to_double(
        products.category_returns(
            *read_tables(spark, data_dir, "wh_sales", "wh_products")
        )
    )


def returns_by_month_of_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns and average days to return by month of the original sale."""
    return cast_decimals_to_double(
        returns.aggregate_by_sale_month(read_table(spark, data_dir, "wh_sales"))
    )


def top_countries(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Return the top countries by revenue, including the domestic market."""
    return cast_decimals_to_double(
        markets.get_top_markets(_country_sales(spark, data_dir), limit)
    )


def top_export_countries(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """The largest markets outside the United Kingdom."""
    return cast_decimals_to_double(
        markets.get_top_export_markets(_country_sales(spark, data_dir), limit)
    )


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up country sales to regions, with each region's share of revenue."""
    return cast_decimals_to_double(
        markets.region_sales(*read_tables(spark, data_dir, "wh_sales", "wh_countries"))
    )


def guest_share_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of revenue with no customer ID (excluded from customer analyses) by market and period."""
    return cast_decimals_to_double(
        markets.guest_share(*read_tables(spark, data_dir, "wh_sales", "wh_countries"))
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency, frequency and monetary (RFM) scores and segment of each paying customer."""
    return cast_decimals_to_double(_segmented(spark, data_dir))


def rfm_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, average RFM values and revenue share by segment."""
    return cast_decimals_to_double(rfm.segment_profile(_segmented(spark, data_dir)))


def rfm_monetary_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and average RFM values by spend quintile."""
    return cast_decimals_to_double(rfm.spend_quintiles(_customer_rfm(spark, data_dir)))


def approx_rfm_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate RFM quintile boundaries so that customers can be scored without a global sort."""
    return rfm.estimate_cutoffs(_customer_rfm(spark, data_dir))


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, lookback_days: int = 365
) -> DataFrame:
    """Return customer count and spend per segment transition over the lookback period (default: one year)."""
    return cast_decimals_to_double(
        rfm.segment_migration(
            *read_tables(spark, data_dir, "wh_sales", "wh_customers"), lookback_days
        )
    )


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and returns by customer segment and product category."""
    sales, product_dim = read_tables(spark, data_dir, "wh_sales", "wh_products")
    return cast_decimals_to_double(
        rfm.category_mix(sales, _segmented(spark, data_dir), product_dim)
    )


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heat map data: retention rates of the first 13 cohorts for months 0 to 12."""
    retention = marts.cohort_retention(read_table(spark, data_dir, "wh_sales"))
    return cast_decimals_to_double(cohorts.retention_matrix(retention))


def cohort_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative value per acquired customer by cohort and months since acquisition."""
    return cast_decimals_to_double(
        cohorts.value_curve(read_table(spark, data_dir, "wh_sales"))
    )


def revenue_by_customer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue split by new, retained, reactivated and guest customers."""
    return cast_decimals_to_double(
        cohorts.revenue_by_status(read_table(spark, data_dir, "wh_sales"))
    )


def _product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.aggregate_product_sales(
        *read_tables(spark, data_dir, "wh_sales", "wh_products")
    )


def _country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.aggregate_country_sales(
        *read_tables(spark, data_dir, "wh_sales", "wh_countries")
    )


def _customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_rfm(*read_tables(spark, data_dir, "wh_sales", "wh_customers"))


def _segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.with_segments(
        rfm.paying_customers(*read_tables(spark, data_dir, "wh_sales", "wh_customers"))
    )
