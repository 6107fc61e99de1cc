"""Data quality profiling for raw sales lines. Values are compared as stored: untrimmed and case-sensitive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import alias_exprs
from tillstar.functions.exact import rounded_ratio
from tillstar.functions.measures import total
from tillstar.functions.sketches import MERGE_GROUP, estimate_distinct, build_sketch
from tillstar.operators.reshape import combine_summaries, union_by_name, with_copies
from tillstar.schemas import LINE_COLUMNS
from tillstar.sources.formats import JSON
from tillstar.sources.store import DraftVersion

_DISTINCT_COUNT_COLUMNS = {
    "invoices": "invoice",
    "stock_codes": "stock_code",
    "customers": "customer_id",
    "countries": "country",
}


def quality_profile(raw_df: DataFrame) -> DataFrame:
    """Return one row of exact metrics: nulls, duplicates, value ranges, returns and distinct counts."""

    def count_rows_sql(condition: str = "true") -> str:
        return total("copies", condition)

    metrics_df = with_copies(raw_df, "invoice_date").agg(
        *alias_exprs(
            row_count=count_rows_sql(),
            **{
                f"null_{name}": count_rows_sql(f"{name} IS NULL")
                for name in LINE_COLUMNS
            },
            missing_customer_pct=rounded_ratio(
                f"100 * {count_rows_sql('customer_id IS NULL')}", count_rows_sql(), 1
            ),
            full_duplicates=f"{count_rows_sql()} - count(*)",
            date_min="min(invoice_date)",
            date_max="max(invoice_date)",
            returns_rows=count_rows_sql("startswith(invoice, 'C')"),
            quantity_min="min(quantity)",
            quantity_max="max(quantity)",
            quantity_le_zero=count_rows_sql("quantity <= 0"),
            price_min="min(price)",
            price_max="max(price)",
            price_le_zero=count_rows_sql("price <= 0"),
        )
    )
    # Separate distinct counts each scan one column; combining them in one aggregation would expand every row.
    # Null counts as a distinct value only for the invoice column.
    distinct_count_dfs = (
        raw_df.select(column)
        .distinct()
        .agg(F.count("*" if column == "invoice" else column).alias(f"distinct_{name}"))
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    return combine_summaries(metrics_df, *distinct_count_dfs)


def write_profile(draft: DraftVersion, raw_df: DataFrame) -> None:
    """Write the quality profile and the column names as a single JSON document named ``profile``."""
    draft.write(
        "profile",
        quality_profile(raw_df).withColumn("columns", F.lit(raw_df.columns)),
        JSON,
    )


def estimate_distinct_counts(raw_df: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct counts per sheet and overall, in one scan shuffling only sketches."""
    sketch_exprs = {
        name: build_sketch(column) for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    grouped = raw_df.select("*", *alias_exprs(part=MERGE_GROUP)).groupBy(
        "_source_sheet", "part"
    )
    sketches_df = grouped.agg(*alias_exprs(row_count="count(*)", **sketch_exprs))
    agg_exprs = alias_exprs(
        row_count=total("row_count"),
        **{name: estimate_distinct(name) for name in _DISTINCT_COUNT_COLUMNS},
    )
    scoped_df = sketches_df.selectExpr(
        "*", "stack(2, 'sheet', _source_sheet, 'all', '') AS (scope, sheet)"
    )
    overall_placeholder_df = raw_df.sparkSession.sql(
        "SELECT 'all' AS scope, '' AS sheet"
    )
    return (
        union_by_name([scoped_df, overall_placeholder_df])
        .groupBy("scope", "sheet")
        .agg(*agg_exprs)
    )
