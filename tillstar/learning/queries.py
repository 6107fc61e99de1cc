"""Predefined machine learning queries over the warehouse tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.analyses import rfm
from tillstar.learning import categories, demand, tiers
from tillstar.schemas import cast_decimals_to_double
from tillstar.sources.inputs import read_table, read_tables


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each paying customer to one of four value tiers using k-means on recency, frequency and spend."""
    return cast_decimals_to_double(
        tiers.with_tiers(_read_paying_customers(spark, data_dir)).drop("country")
    )


def rfm_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and average RFM metrics of each value tier."""
    return cast_decimals_to_double(
        tiers.tier_profile(tiers.with_tiers(_read_paying_customers(spark, data_dir)))
    )


def segment_cluster_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate rule-based segments and k-means tiers to check whether they agree on the top customers."""
    return tiers.segment_tier_crosstab(
        tiers.with_tiers(rfm.with_segments(_read_paying_customers(spark, data_dir)))
    )


def rfm_cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate k-means with two to eight clusters to check whether four tiers suit the data."""
    return tiers.cluster_count_sweep(
        _read_paying_customers(spark, data_dir), range(2, 9)
    )


def rfm_tier_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four deterministic customer clusters, initialised from the spend quartiles."""
    return tiers.refined_spend_quartiles(_read_paying_customers(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a three-month demand forecast per product alongside actual sales."""
    return demand.backtest(*read_tables(spark, data_dir, "wh_sales", "wh_products"))


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each product, to fill in missing assignments and cross-check existing ones."""
    return categories.predict_categories(read_table(spark, data_dir, "wh_products"))


def _read_paying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.paying_customers(
        *read_tables(spark, data_dir, "wh_sales", "wh_customers")
    )
