"""Streaming jobs that incrementally update marts from incoming fact rows.

Each micro-batch's sums are added to the stored totals. Distinct counts stay exact because the ``counted``
table tracks the keys already seen, and only new keys increment the counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstar.dashboard.datasets import CUBE_INPUT_COLUMNS, daily_cube
from tillstar.functions import alias_exprs
from tillstar.functions.dates import day_of, month_of, year_month
from tillstar.functions.exact import rounded_ratio
from tillstar.functions.measures import (
    IS_IDENTIFIED,
    IS_SALE,
    NET_REVENUE,
    RETURNS,
    REVENUE,
    MEASURE_INPUT_COLUMNS,
    UNITS,
    total,
)
from tillstar.operators.reshape import union_by_name
from tillstar.schemas import TOTAL_AMOUNT
from tillstar.sources.store import DraftVersion, Version
from tillstar.sources.upserts import KeyedTable, append_new_rows
from tillstar.streaming.runner import StreamJob

_MONTHS = KeyedTable("mart", key=["month"])
_CUSTOMERS = KeyedTable("customers", key=["customer_key"])
_CUBE = KeyedTable(
    "cube", key=["full_date", "ym", "country_name", "region", "category"]
)


def build_cube_job(products: DataFrame, countries: DataFrame) -> StreamJob:
    """Build the job for the dashboard's daily cube, enriching incoming lines with the given dimensions."""
    return StreamJob(
        lambda sales: sales.select(*CUBE_INPUT_COLUMNS),
        lambda draft, lines: _upsert_aggregates(
            draft, _CUBE, daily_cube(lines, products, countries)
        ),
        _CUBE.read,
    )


def _prepare_monthly_lines(sales: DataFrame) -> DataFrame:
    month = alias_exprs(month=month_of("invoice_ts"))
    return sales.select(*month, "invoice_no", "customer_key", *MEASURE_INPUT_COLUMNS)


def _update_months(draft: DraftVersion, lines: DataFrame) -> None:
    keys_to_count = lines.filter(IS_SALE).selectExpr(
        "month",
        "stack(2, invoice_no, NULL, NULL, customer_key) AS (invoice_no, customer_key)",
    )
    append_new_rows(draft, "counted", keys_to_count, near="month", by_month=True)
    counts = alias_exprs(orders="count(invoice_no)", customers="count(customer_key)")
    sums = alias_exprs(
        gross_revenue=REVENUE,
        returns_amount=RETURNS,
        net_revenue=NET_REVENUE,
        units=UNITS,
    )
    changes = [
        lines.groupBy("month").agg(*sums),
        draft.added("counted").groupBy("month").agg(*counts),
    ]
    _upsert_aggregates(draft, _MONTHS, union_by_name(changes))


def _read_revenue_monthly(version: Version) -> DataFrame:
    ym, average = alias_exprs(
        ym=year_month("month"),
        avg_order_value=rounded_ratio("gross_revenue", "orders", 2),
    )
    months = _MONTHS.read(version)
    return months.select(
        ym,
        "gross_revenue",
        "returns_amount",
        "net_revenue",
        "orders",
        "customers",
        "units",
        average,
    )


def _prepare_customer_lines(sales: DataFrame) -> DataFrame:
    return sales.select(
        "customer_key", "invoice_no", "invoice_ts", "gross_amount", "is_return"
    )


def _update_customers(draft: DraftVersion, lines: DataFrame) -> None:
    """Update per-customer RFM aggregates. Guests are included because they may have the latest invoice timestamp."""
    orders = lines.filter(f"{IS_SALE} AND {IS_IDENTIFIED}").select(
        "customer_key", "invoice_no"
    )
    append_new_rows(draft, "counted", orders, near="invoice_no")
    changes = [
        lines.groupBy("customer_key").agg(
            *alias_exprs(last_ts="max(invoice_ts)", monetary=REVENUE)
        ),
        draft.added("counted").selectExpr("customer_key", "1L AS frequency"),
    ]
    _upsert_aggregates(draft, _CUSTOMERS, union_by_name(changes), latest=["last_ts"])


def _read_customer_rfm(version: Version) -> DataFrame:
    """Return RFM metrics. Recency is computed on read, as storing it would mean updating every customer daily."""
    last_day = version.read(_CUSTOMERS.name).selectExpr(day_of("max(last_ts)")).scalar()
    buyers = (
        _CUSTOMERS.read(version)
        .filter(f"{IS_IDENTIFIED} AND frequency > 0")
        .withColumn("last_day", last_day)
    )
    recency = f"datediff(last_day, {day_of('last_ts')}) AS recency_days"
    return buyers.selectExpr(
        "customer_key", "last_ts", recency, "frequency", "monetary"
    )


def _upsert_aggregates(
    draft: DraftVersion,
    table: KeyedTable,
    changes: DataFrame,
    latest: Sequence[str] = (),
) -> None:
    """Merge a batch's aggregates into the table by key, taking the max of ``latest`` columns and summing the rest."""

    def build_merge_expr(name: str, dtype: str) -> str:
        if name in latest:
            return f"max({name})"
        return f"CAST({total(name)} AS {TOTAL_AMOUNT if dtype.startswith('decimal') else dtype})"

    agg_exprs = {
        name: build_merge_expr(name, dtype)
        for name, dtype in changes.dtypes
        if name not in table.key
    }
    table.fold_in(
        draft, changes, lambda df: df.groupBy(*table.key).agg(*alias_exprs(**agg_exprs))
    )


REVENUE_MONTHLY = StreamJob(
    _prepare_monthly_lines, _update_months, _read_revenue_monthly
)
CUSTOMER_RFM = StreamJob(_prepare_customer_lines, _update_customers, _read_customer_rfm)
