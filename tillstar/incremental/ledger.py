"""Reconciliation ledger for the nightly load: row counts by outcome and the fact table's balance per delivery.

A delivery removes whatever the previous one added for the same invoices. The store therefore keeps each invoice's
history, and a late or completed delivery adjusts the ledger by the delta between the old and new histories.
"""

import logging
from decimal import Decimal

from pyspark.sql import DataFrame

from tillstar.etl import cleaning
from tillstar.functions import alias_exprs
from tillstar.functions.measures import NET_REVENUE, total
from tillstar.incremental.deliveries import receive
from tillstar.incremental.fact import LINES, merge_received, write_lines
from tillstar.operators.reshape import union_by_name
from tillstar.schemas import TOTAL_AMOUNT, Schema, conform_to_schema
from tillstar.session import run_concurrently
from tillstar.sources.scratch import staged
from tillstar.sources.store import DraftVersion, Store, Version
from tillstar.sources.upserts import KeyedTable

log = logging.getLogger(__name__)

LEDGER = "ledger"

_ROW_COUNT_COLUMNS = (
    "rows_received",
    "rows_without_invoice",
    "duplicate_rows",
    "invalid_rows",
)
_MOVEMENT_SCHEMA: Schema = {
    **dict.fromkeys((*_ROW_COUNT_COLUMNS, "lines_added", "lines_removed"), "bigint"),
    **dict.fromkeys(("amount_added", "amount_removed"), TOTAL_AMOUNT),
}
# One row per invoice and delivery. The initial load counts as a delivery with a null timestamp, and rows without an
# invoice number are grouped under an empty ``invoice_no``.
_HISTORY = KeyedTable("invoice_history", key=["invoice_no"])
_ENTRY_SCHEMA: Schema = {
    "invoice_no": "string",
    "_loaded_at": "timestamp_ntz",
    **{
        name: dtype
        for name, dtype in _MOVEMENT_SCHEMA.items()
        if not name.endswith("_removed")
    },
}


def init_ledger(store: Store, sales: DataFrame) -> None:
    """Copy the loaded fact table into the store and record its opening balance, unless already initialised."""
    if LINES in store.current():
        return
    by_invoice = sales.filter("invoice_no <> ''").groupBy("invoice_no")
    opening_aggs = alias_exprs(
        _loaded_at="NULL",
        lines_added="count(*)",
        amount_added=NET_REVENUE,
        **dict.fromkeys(_ROW_COUNT_COLUMNS, "0"),
    )
    with store.rebuild() as draft:
        write_lines(draft, sales)
        _HISTORY.upsert(
            draft, conform_to_schema(by_invoice.agg(*opening_aggs), _ENTRY_SCHEMA)
        )
        row_count, revenue = sales.selectExpr("count(*)", NET_REVENUE).first()
        draft.notes.update(opening_rows=row_count, opening_revenue=f"{revenue:f}")


def merge_and_reconcile(store: Store, feed: DataFrame) -> None:
    """Atomically merge the feed into the stored fact table and update the ledger.

    The result of ``compute_imbalance`` is saved in the notes ``unexplained_rows`` and ``unexplained_revenue``, and
    logged if non-zero.
    """
    with store.update() as draft:
        received = receive(draft, feed)
        run_concurrently(
            store.spark,
            lambda: merge_received(draft, received),
            lambda: _update_ledger(draft, received),
        )
        row_diff, revenue_diff = compute_imbalance(draft)
        draft.notes.update(
            unexplained_rows=row_diff, unexplained_revenue=f"{revenue_diff:f}"
        )
    if row_diff or revenue_diff:
        log.error(
            "The fact at %s differs from its ledger by %d rows and %s of revenue.",
            store.path,
            row_diff,
            revenue_diff,
        )


def compute_imbalance(version: Version) -> tuple[int, Decimal]:
    """Return the stored fact table's row count and revenue minus the ledger's latest balance."""
    row_count, revenue = version.read(LINES).selectExpr("count(*)", NET_REVENUE).first()
    latest = (
        version.read(LEDGER)
        .orderBy("_loaded_at", ascending=False)
        .select("fact_rows", "net_revenue")
        .first()
    )
    ledger_rows, ledger_revenue = latest or (
        version.notes["opening_rows"],
        Decimal(version.notes["opening_revenue"]),
    )
    return row_count - ledger_rows, revenue - ledger_revenue


def _update_ledger(draft: DraftVersion, received: DataFrame) -> None:
    with staged(_build_entries(received)) as entries, staged(
        _HISTORY.read(draft, keys_of=entries)
    ) as old_history:
        new_history = entries.unionByName(
            old_history.join(entries, ["invoice_no", "_loaded_at"], "anti")
        )
        _HISTORY.upsert(draft, new_history)
        reversals = _compute_movements(old_history).select(
            "_loaded_at",
            *alias_exprs(**{name: f"-{name}" for name in _MOVEMENT_SCHEMA}),
        )
        movements = union_by_name(
            [
                _compute_movements(new_history),
                reversals,
                *([draft.read(LEDGER)] if LEDGER in draft else []),
            ]
        )
        sums = alias_exprs(
            **{
                name: f"CAST(sum({name}) AS {dtype})"
                for name, dtype in _MOVEMENT_SCHEMA.items()
            }
        )
        running_window = "OVER (ORDER BY _loaded_at)"
        balances = alias_exprs(
            fact_rows=f"{draft.notes['opening_rows']}L + sum(lines_added - lines_removed) {running_window}",
            net_revenue=f"{draft.notes['opening_revenue']}BD + sum(amount_added - amount_removed) {running_window}",
        )
        deliveries = (
            movements.filter("_loaded_at IS NOT NULL").groupBy("_loaded_at").agg(*sums)
        )
        draft.write(LEDGER, deliveries.select("*", *balances))


def _build_entries(received: DataFrame) -> DataFrame:
    normalised = cleaning.normalise(received)
    deduplicated = normalised.groupBy(*normalised.drop("copies").columns).agg(
        *alias_exprs(copies="sum(copies)")
    )
    has_invoice = "invoice_no <> ''"
    is_added = f"{has_invoice} AND {cleaning.IS_VALID}"
    outcome_aggs = alias_exprs(
        rows_received=total("copies"),
        rows_without_invoice=total("copies", f"NOT {has_invoice}"),
        duplicate_rows=total("copies - 1", has_invoice),
        invalid_rows=f"count_if({has_invoice} AND NOT {cleaning.IS_VALID})",
        lines_added=f"count_if({is_added})",
        amount_added=total("quantity * round(price, 2)", is_added),
    )
    grouped = deduplicated.selectExpr(
        "*", "coalesce(invoice, '') AS invoice_no"
    ).groupBy("invoice_no", "_loaded_at")
    return conform_to_schema(grouped.agg(*outcome_aggs), _ENTRY_SCHEMA)


def _compute_movements(history: DataFrame) -> DataFrame:
    window = "OVER (PARTITION BY invoice_no ORDER BY _loaded_at NULLS FIRST)"
    removed_exprs = {
        f"{metric}_removed": f"coalesce(lag({metric}_added) {window}, 0)"
        for metric in ("lines", "amount")
    }
    return history.select("*", *alias_exprs(**removed_exprs))
