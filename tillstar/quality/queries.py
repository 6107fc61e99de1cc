"""Predefined data quality checks over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.quality import constraints, deliveries, profile, sheets
from tillstar.schemas import cast_decimals_to_double
from tillstar.sources.inputs import read_table, read_tables
from tillstar.sources.store import Workspace
from tillstar.warehouse.star import Star


def raw_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the raw snapshot's nulls, duplicates, ranges and distinct counts, and write the result as JSON."""
    with Workspace(spark, output_dir).store("profile").rebuild() as draft:
        profile.write_profile(draft, read_table(spark, data_dir, "raw_sales"))
    return cast_decimals_to_double(draft.read("profile").drop("columns"))


def approx_profile_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per sheet and overall, for snapshots too large to count exactly."""
    return profile.estimate_distinct_counts(read_table(spark, data_dir, "raw_sales"))


def sheet_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates between each pair of sheets, which the main cleaning rules would double-count."""
    return sheets.find_cross_sheet_duplicates(read_table(spark, data_dir, "sheet_rows"))


def variant_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile star schema row counts between the main and strict loads of the same sheets."""
    return sheets.compare_loads(read_table(spark, data_dir, "sheet_rows"))


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the warehouse's unique, foreign key and row-level constraints."""
    return constraints.audit(Star.read(spark, data_dir))


def split_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices spanning days, customers or countries, which make grouped order counts sum above the total."""
    return cast_decimals_to_double(
        constraints.inconsistent_invoices(read_table(spark, data_dir, "wh_sales"))
    )


def feed_schema_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return feed rows that lack a required value or exceed a size limit; write the rest as accepted."""
    accepted_df, rejected_df = deliveries.split_by_limits(
        read_table(spark, data_dir, "daily_feed")
    )
    with Workspace(spark, output_dir).store("validated_feed").rebuild() as draft:
        draft.write_all({"accepted": accepted_df, "quarantine": rejected_df})
    return cast_decimals_to_double(draft.read("quarantine"))


def feed_key_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the feed's dimension keys, write matched and unmatched lines separately, and count both per batch."""
    tables = read_tables(
        spark, data_dir, "daily_feed", "wh_customers", "wh_products", "wh_countries"
    )
    matched_df, unmatched_df = deliveries.split_by_keys(*tables)
    with Workspace(spark, output_dir).store("keyed_feed").rebuild() as draft:
        draft.write_all({"keyed": matched_df, "dropped": unmatched_df})
    return deliveries.key_counts(draft.read("keyed"), draft.read("dropped"))
