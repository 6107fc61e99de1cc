"""Cleaning, staging and dimension queries over the source tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.etl import cleaning, dimensions, staging, strict
from tillstar.schemas import STAGING_SCHEMA, conform_to_schema, cast_decimals_to_double
from tillstar.sources.inputs import read_table
from tillstar.sources.sheets import first_rows_per_sheet
from tillstar.sources.store import Workspace


def sheet_head_sample(
    spark: SparkSession, data_dir: str, rows_per_sheet: int = 500
) -> DataFrame:
    """Return the first rows of each sheet for smoke-testing the load. A limit of 0 returns all rows."""
    return first_rows_per_sheet(
        read_table(spark, data_dir, "sheet_rows"), rows_per_sheet
    )


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw snapshot's valid sales and returns, normalised and deduplicated."""
    return cast_decimals_to_double(
        cleaning.clean_lines(read_table(spark, data_dir, "raw_sales"))
    )


def cleaning_loss(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count cleaning outcomes per sheet and write rejected rows to a quarantine table for inspection."""
    raw = read_table(spark, data_dir, "raw_sales")
    with Workspace(spark, output_dir).store("cleaning").rebuild() as draft:
        draft.write("quarantine", cleaning.dropped_lines(raw))
    return cast_decimals_to_double(
        cleaning.outcome_counts(raw, draft.read("quarantine"))
    )


def build_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension from the raw snapshot, with canonical names, regions and surrogate keys."""
    return dimensions.country_dimension(_read_valid_lines(spark, data_dir))


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the raw snapshot. Duplicate lines do not affect description frequencies."""
    return dimensions.product_dimension(
        cleaning.clean_lines(read_table(spark, data_dir, "raw_sales"))
    )


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct stock code and description in the raw snapshot, for reviewing the keyword rules."""
    lines = cleaning.normalise(
        read_table(spark, data_dir, "raw_sales").filter("stock_code IS NOT NULL")
    )
    return dimensions.classify_products(
        lines.select("stock_code", "description").fillna("").distinct()
    )


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the raw snapshot, including the guest row."""
    return dimensions.customer_dimension(_read_valid_lines(spark, data_dir))


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension covering the raw snapshot's valid lines."""
    return dimensions.date_dimension(_read_valid_lines(spark, data_dir))


def staging_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with the unmodified sheet rows, adding a load timestamp and row hash."""
    with Workspace(spark, output_dir).store("staging").rebuild() as draft:
        draft.write(
            "staging",
            conform_to_schema(
                staging.staging_rows(read_table(spark, data_dir, "sheet_rows")),
                STAGING_SCHEMA,
            ),
        )
    return draft.read("staging")


def staging_hash_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently merge the sheets into a staging table deduplicated by row hash."""
    store = Workspace(spark, output_dir).store("distinct_staging")
    staging.merge_sheets(store, read_table(spark, data_dir, "sheet_rows"))
    return store.current().read("staging")


def strict_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet rows that pass the strict rules, deduplicated across all sheets."""
    return cast_decimals_to_double(
        strict.with_fact_names(_read_strict_lines(spark, data_dir))
    )


def strict_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the strict load's product dimension. Stock codes without a description sort last."""
    return strict.strict_product_dimension(_read_strict_lines(spark, data_dir))


def strict_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the strict load's customer dimension. Nulls are ignored when selecting the latest country."""
    return dimensions.customer_dimension(_read_strict_lines(spark, data_dir))


def strict_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the strict load's country dimension, excluding null countries."""
    return dimensions.country_dimension(_read_strict_lines(spark, data_dir))


def strict_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the strict load's date dimension, with English names, covering all parseable dates in the sheets."""
    return strict.strict_date_dimension(read_table(spark, data_dir, "sheet_rows"))


def _read_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_lines(read_table(spark, data_dir, "raw_sales"))


def _read_strict_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return strict.strict_lines(
        staging.with_row_hash(read_table(spark, data_dir, "sheet_rows"))
    )
