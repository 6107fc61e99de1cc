"""Key and row-level constraint checks, needed because file storage does not enforce constraints.

Each audit check produces a row with ``check_name``, ``rows_checked`` and ``violations``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.errors import ConstraintError
from tillstar.functions import alias_exprs
from tillstar.functions.dates import date_key, day_of
from tillstar.functions.measures import NET_REVENUE, total
from tillstar.operators.reshape import literal_rows, union_by_name
from tillstar.warehouse.star import Star

_CHECK_SCHEMA = {
    "check_name": "string",
    "rows_checked": "bigint",
    "violations": "bigint",
}

LINE_RULES = {
    "wrong_date_key": f"date_key <> {date_key('invoice_ts')}",
    "wrong_amount": "gross_amount <> quantity * unit_price",
    "wrong_sign": "NOT (is_return = 0 AND quantity > 0 OR is_return = 1 AND quantity < 0)",
    "price_not_positive": "unit_price <= 0",
}
INVOICE_ATTRIBUTES = {
    "day": day_of("invoice_ts"),
    "customer": "customer_key",
    "country": "country_key",
    "kind": "is_return",
}


def audit(star: Star) -> DataFrame:
    """Run all constraint checks on a star schema and return violation counts without failing the job."""
    return union_by_name(
        [
            key_checks(star),
            check_unique(star.customers, "customer_id"),
            count_rule_violations(star.sales, LINE_RULES),
        ]
    )


def key_checks(star: Star, date_dim_df: DataFrame | None = None) -> DataFrame:
    """Check primary and business key uniqueness, and the referential integrity of the fact table.

    Date and country keys have low cardinality, so their checks share one small pre-aggregation of the fact table.
    """
    small_dims = {"country_key": star.countries} | (
        {} if date_dim_df is None else {"date_key": date_dim_df}
    )
    key_counts_df = star.sales.groupBy(*small_dims).count()
    return union_by_name(
        [
            check_unique_serial(star.sales, "sales_key"),
            check_unique(star.products, "stock_code"),
            check_unique(star.countries, "country_name"),
            check_foreign_key(star.sales, star.customers, "customer_key"),
            check_foreign_key(star.sales, star.products, "product_key"),
            *(
                check_foreign_key(key_counts_df, dim_df, key, lines="count")
                for key, dim_df in small_dims.items()
            ),
        ]
    )


def enforce(checks_df: DataFrame) -> None:
    """Raise ``ConstraintError`` if any check found a violation."""
    failed_checks = sorted(
        f"{name} ({count})" for name, _, count in checks_df.collect() if count
    )
    if failed_checks:
        raise ConstraintError(f"The star breaks its keys: {', '.join(failed_checks)}.")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Count the non-null values that occur more than once."""
    counts_df = df.groupBy(column).count()
    return _evaluate_checks(
        counts_df,
        {
            f"unique_{column}": (
                "sum(count)",
                f"count_if(count > 1 AND {column} IS NOT NULL)",
            )
        },
    )


def check_unique_serial(df: DataFrame, column: str) -> DataFrame:
    """Check the uniqueness of a sequential key in a very large table.

    Each range of 64 consecutive keys is packed into one bitmap to reduce shuffle volume. Falls back to
    ``check_unique`` only if the number of set bits is lower than the row count.
    """
    bitmap_sql = f"bit_or(1L << int({column} & 63))"
    bitmaps_df = df.groupBy(F.expr(f"{column} >> 6")).agg(
        *alias_exprs(size="count(*)", bits=bitmap_sql)
    )
    row_count, distinct_count = bitmaps_df.agg(
        *alias_exprs(size=total("size"), distinct=total("bit_count(bits)"))
    ).first()
    if distinct_count < row_count:
        return check_unique(df, column)
    return literal_rows(
        df.sparkSession, [(f"unique_{column}", row_count, 0)], _CHECK_SCHEMA
    )


def check_foreign_key(
    sales_df: DataFrame, dim_df: DataFrame, key: str, lines: str = "1L"
) -> DataFrame:
    """Count duplicate dimension keys and orphaned fact rows.

    ``lines`` is a SQL expression for the number of fact rows that each row of ``sales_df`` represents.
    Both checks share one aggregation over the union of the tables, avoiding a join that a hot key could skew.
    """
    union_df = union_by_name(
        [
            sales_df.selectExpr(key, f"{lines} AS lines"),
            dim_df.selectExpr(key, "0L AS lines"),
        ]
    )
    key_counts_df = union_df.groupBy(key).agg(
        *alias_exprs(members="count_if(lines = 0)", lines="sum(lines)")
    )
    return _evaluate_checks(
        key_counts_df,
        {
            f"unique_{key}": ("sum(members)", "count_if(members > 1)"),
            f"orphan_{key.removesuffix('_key')}": (
                "sum(lines)",
                f"sum(IF(members = 0 OR {key} IS NULL, lines, 0))",
            ),
        },
    )


def count_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count the rows that match each named SQL condition in a single scan."""
    return _evaluate_checks(
        df,
        {
            name: ("count(*)", f"count_if({condition})")
            for name, condition in rules.items()
        },
    )


def inconsistent_invoices(sales_df: DataFrame) -> DataFrame:
    """Return invoices whose lines have conflicting ``INVOICE_ATTRIBUTES``, listing those in ``differs_in``."""
    conflicts_sql = ", ".join(
        f"IF(min({sql}) < max({sql}), '{name}', NULL)"
        for name, sql in INVOICE_ATTRIBUTES.items()
    )
    agg_exprs = alias_exprs(
        line_count="count(*)",
        amount=NET_REVENUE,
        differs_in=f"concat_ws(',', {conflicts_sql})",
    )
    return sales_df.groupBy("invoice_no").agg(*agg_exprs).filter("differs_in <> ''")


def _evaluate_checks(df: DataFrame, checks: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Evaluate each check's ``(rows_checked, violations)`` SQL aggregates and return one row per check."""
    structs_sql = ", ".join(
        f"struct('{name}' AS check_name, coalesce({checked_sql}, 0) AS rows_checked, coalesce({violations_sql}, 0) AS violations)"
        for name, (checked_sql, violations_sql) in checks.items()
    )
    return df.agg(F.expr(f"array({structs_sql}) AS results")).selectExpr(
        "inline(results)"
    )
