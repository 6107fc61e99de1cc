"""Streaming jobs over the delivery feed. A delivery may span micro-batches, and batches may arrive out of order."""

from pyspark.sql import DataFrame

from tillstar.etl import cleaning
from tillstar.functions import alias_exprs
from tillstar.functions.dates import day_of
from tillstar.functions.measures import total
from tillstar.incremental.invoices import filter_rows_with_invoice
from tillstar.operators.reshape import union_by_name
from tillstar.schemas import TOTAL_AMOUNT
from tillstar.sources.store import DraftVersion, Version
from tillstar.sources.upserts import KeyedTable, append_new_rows
from tillstar.streaming.runner import StreamJob

LATE_AFTER_DAYS = 7

_RAW_VALUE_COLUMNS = {"_exact_price": "price", "_country_spelling": "country"}
_PROFILES = KeyedTable("profiles", key=["_loaded_at"])
_INVOICES = KeyedTable("invoices", key=["invoice_no"])


def _prepare_valid_lines(feed: DataFrame) -> DataFrame:
    """Clean lines without deduplicating. Retain the unrounded price and raw country for later deduplication."""
    return cleaning.standardise_price_and_country(
        cleaning.normalise_valid(feed).select("*", *alias_exprs(**_RAW_VALUE_COLUMNS))
    )


def _append_new_lines(draft: DraftVersion, lines: DataFrame) -> None:
    """Append deduplicated lines. Duplicates only occur within a delivery, so older deliveries aren't checked."""
    append_new_rows(draft, "lines", lines, near="_loaded_at", by_month=True)


def _read_clean_lines(version: Version) -> DataFrame:
    return version.read("lines").drop(*_RAW_VALUE_COLUMNS)


def _profile_deliveries(feed: DataFrame) -> DataFrame:
    """Aggregate data quality metrics, keeping one small row of streaming state per delivery."""
    return feed.groupBy("_loaded_at").agg(
        *alias_exprs(
            row_count="count(*)",
            incomplete_rows=f"count_if(NOT {cleaning.IS_COMPLETE})",
            missing_customer_rows="count_if(customer_id IS NULL)",
            returns_rows="count_if(startswith(invoice, 'C'))",
            quantity_le_zero="count_if(quantity <= 0)",
            price_le_zero="count_if(price <= 0)",
            late_rows=f"count_if(datediff({day_of('_loaded_at')}, {day_of('invoice_date')}) > {LATE_AFTER_DAYS})",
            date_min="min(invoice_date)",
            date_max="max(invoice_date)",
        )
    )


def _prepare_invoice_rows(feed: DataFrame) -> DataFrame:
    rows = cleaning.normalise(filter_rows_with_invoice(feed))
    return rows.selectExpr(
        "invoice_no",
        "_loaded_at",
        "quantity",
        "price",
        f"{cleaning.IS_VALID} AS is_valid",
    )


def _upsert_invoices(draft: DraftVersion, rows: DataFrame) -> None:
    """Upsert invoice totals. ``counted`` tracks each invoice's deliveries, so one that spans batches counts once."""
    append_new_rows(
        draft, "counted", rows.select("invoice_no", "_loaded_at"), near="invoice_no"
    )
    totals = rows.groupBy("invoice_no", "_loaded_at").agg(
        *alias_exprs(
            line_count="count_if(is_valid)",
            units=total("quantity", "is_valid"),
            amount=total("quantity * round(price, 2)", "is_valid"),
        )
    )
    changes = union_by_name(
        [totals, draft.added("counted").selectExpr("*", "1L AS deliveries")]
    )
    _INVOICES.fold_in(
        draft,
        changes.withColumnRenamed("_loaded_at", "last_loaded_at"),
        _aggregate_latest_totals,
    )


def _aggregate_latest_totals(sent: DataFrame) -> DataFrame:
    is_last = (
        "last_loaded_at = max(last_loaded_at) OVER (PARTITION BY invoice_no) AS is_last"
    )
    return (
        sent.selectExpr("*", is_last)
        .groupBy("invoice_no")
        .agg(
            *alias_exprs(
                deliveries=total("deliveries"),
                last_loaded_at="max(last_loaded_at)",
                line_count=total("line_count", "is_last"),
                units=total("units", "is_last"),
                amount=f"CAST({total('amount', 'is_last')} AS {TOTAL_AMOUNT})",
            )
        )
    )


CLEAN_INGEST = StreamJob(_prepare_valid_lines, _append_new_lines, _read_clean_lines)
FEED_QUALITY = StreamJob(
    _profile_deliveries, _PROFILES.upsert, _PROFILES.read, state_partitions=4
)
INVOICE_TOTALS = StreamJob(_prepare_invoice_rows, _upsert_invoices, _INVOICES.read)
