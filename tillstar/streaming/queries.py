"""Predefined streaming jobs over the tables in ``data_dir``.

Each job processes the available files, stops and returns its stored result. A later call with the same
``output_dir`` resumes from the checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import cast_decimals_to_double
from tillstar.sources.inputs import read_tables, stream_table
from tillstar.sources.store import Workspace
from tillstar.streaming import deliveries, marts


def stream_clean_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming feed lines and append each to a table exactly once."""
    store = Workspace(spark, output_dir).store("streamed_lines")
    return cast_decimals_to_double(
        deliveries.CLEAN_INGEST.catch_up(
            stream_table(spark, data_dir, "daily_feed"), store
        )
    )


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a data quality profile per delivery, counting incomplete, anonymous, non-positive and late rows."""
    store = Workspace(spark, output_dir).store("streamed_quality")
    return deliveries.FEED_QUALITY.catch_up(
        stream_table(spark, data_dir, "daily_feed"), store
    )


def stream_invoice_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain current totals for each invoice in the feed, applying corrections and voids."""
    store = Workspace(spark, output_dir).store("streamed_invoices")
    return cast_decimals_to_double(
        deliveries.INVOICE_TOTALS.catch_up(
            stream_table(spark, data_dir, "daily_feed"), store
        )
    )


def stream_revenue_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the monthly revenue mart from incoming fact rows, with exact order and customer counts."""
    store = Workspace(spark, output_dir).store("streamed_monthly")
    return cast_decimals_to_double(
        marts.REVENUE_MONTHLY.catch_up(stream_table(spark, data_dir, "wh_sales"), store)
    )


def stream_dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the dashboard's daily cube from incoming fact rows."""
    store = Workspace(spark, output_dir).store("streamed_cube")
    job = marts.build_cube_job(
        *read_tables(spark, data_dir, "wh_products", "wh_countries")
    )
    return cast_decimals_to_double(
        job.catch_up(stream_table(spark, data_dir, "wh_sales"), store)
    )


def stream_customer_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each identified buyer's recency, frequency and monetary value from incoming fact rows."""
    store = Workspace(spark, output_dir).store("streamed_customers")
    return cast_decimals_to_double(
        marts.CUSTOMER_RFM.catch_up(stream_table(spark, data_dir, "wh_sales"), store)
    )
