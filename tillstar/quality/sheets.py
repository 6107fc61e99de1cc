"""Workbook checks: cross-sheet duplicates and reconciliation of the main and strict loads."""

from pyspark.sql import DataFrame

from tillstar.etl import cleaning, strict
from tillstar.etl.staging import with_row_hash
from tillstar.functions import alias_exprs
from tillstar.functions.dates import day_of
from tillstar.functions.measures import total
from tillstar.operators.reshape import combine_summaries
from tillstar.sources.sheets import type_cells

_LINE_MEASURES = {
    "fact_rows": "count(stock_code, country_name)",
    "customers": "count(DISTINCT customer_id) + 1",
    "products": "count(DISTINCT stock_code)",
    "countries": "count(DISTINCT country_name)",
}
_TABLE_SIZES_SQL = f"array({', '.join(_LINE_MEASURES.values())})"
_DAY_COUNT_SQL = f"coalesce(datediff({day_of('max(invoice_date)')}, {day_of('min(invoice_date)')}) + 1, 0L)"


def find_cross_sheet_duplicates(sheets_df: DataFrame) -> DataFrame:
    """For each pair of overlapping sheets, count the shared row hashes and the matching rows in each sheet.

    Hashes are first aggregated by the set of sheets they appear in. Pairs are generated only from these
    few sets, which avoids a row-level self-join.
    """
    hash_counts_df = (
        with_row_hash(sheets_df)
        .groupBy(*alias_exprs(content="unhex(_row_hash)", sheet="_source_sheet"))
        .count()
    )
    hash_sheets_df = hash_counts_df.selectExpr(
        "*", "sort_array(collect_list(sheet) OVER (PARTITION BY content)) AS sheets"
    )
    overlaps_df = (
        hash_sheets_df.filter("size(sheets) > 1")
        .groupBy("sheets", "sheet")
        .agg(*alias_exprs(contents="count(*)", n="sum(count)"))
    )
    sheet_pairs_df = overlaps_df.selectExpr(
        "*", "explode(array_remove(sheets, sheet)) AS other"
    )
    return sheet_pairs_df.groupBy(
        *alias_exprs(sheet_a="least(sheet, other)", sheet_b="greatest(sheet, other)")
    ).agg(
        *alias_exprs(
            shared_contents=total("contents", "sheet < other"),
            rows_in_a=total("n", "sheet < other"),
            rows_in_b=total("n", "sheet > other"),
        )
    )


def compare_loads(sheets_df: DataFrame) -> DataFrame:
    """Compare the five star schema tables' row counts under the main and strict loads, without running either."""
    summary_df = combine_summaries(
        cleaning.clean_lines(type_cells(sheets_df.drop("row_id"))).agg(
            *alias_exprs(main=_TABLE_SIZES_SQL, main_days=_DAY_COUNT_SQL)
        ),
        strict.strict_lines(with_row_hash(sheets_df)).agg(
            *alias_exprs(strict=_TABLE_SIZES_SQL)
        ),
        strict.readable_dates(sheets_df).agg(*alias_exprs(strict_days=_DAY_COUNT_SQL)),
    )
    counts_df = summary_df.selectExpr(
        "*", f"posexplode(array{(*_LINE_MEASURES, 'dates')}) AS (place, measure)"
    ).selectExpr(
        "measure",
        "array_append(main, main_days)[place] AS main_count",
        "array_append(strict, strict_days)[place] AS strict_count",
    )
    return counts_df.selectExpr("*", "main_count - strict_count AS difference")
