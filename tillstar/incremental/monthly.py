"""The stored monthly revenue mart, refreshed incrementally for the months affected by deliveries.

The fact table is read once. Refreshes use its ``totals`` per invoice and month, which are stored alongside the mart.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import alias_exprs
from tillstar.functions.dates import month_key, month_of, year_month
from tillstar.functions.measures import NET_REVENUE, ORDERS, RETURNS, REVENUE, UNITS
from tillstar.incremental import invoices
from tillstar.incremental.deliveries import receive
from tillstar.schemas import TOTAL_AMOUNT
from tillstar.sources.scratch import staged
from tillstar.sources.store import Store
from tillstar.warehouse.invoice_index import ensure_index

_FIRST_DAY = "CAST(ym AS DATE)"
# Key in ``draft.notes`` for the months in which a line from the initial load was replaced.
_MONTHS_WITH_DELETES = "months_with_losses"


def init_mart(store: Store, sales: DataFrame) -> None:
    """Build the ``mart`` from the loaded fact table, partitioned by month, unless it already exists."""
    if "mart" in store.current():
        return
    with store.rebuild() as draft:
        draft.write(
            "totals",
            _aggregate_invoice_totals(sales, is_delivered=False),
            monthly_by="invoice_ts",
        )
        ensure_index(draft, "totals")
        draft.write(
            "mart",
            _compute_monthly_metrics(draft.read("totals"), losses=[]),
            monthly_by=_FIRST_DAY,
        )


def refresh_mart(store: Store, feed: DataFrame) -> None:
    """Recompute the months in which the feed's new deliveries delete or insert lines.

    A month is flagged as ``refreshed`` if a line from the initial load was deleted from it or it contains a
    delivered line, regardless of how the deliveries were split across merges.
    """
    with store.update() as draft:
        received = receive(draft, feed)
        with staged(invoices.get_latest_versions(draft, received)) as versions:
            lines = invoices.as_merged_lines(
                invoices.delivered_lines(received, versions)
            )
            with staged(
                _aggregate_invoice_totals(lines, is_delivered=True)
            ) as new_totals:
                months = invoices.replace_invoices(
                    draft, "totals", versions, new_totals
                )
            months_with_deletes = invoices.stored_months(
                versions.filter("stored_at IS NULL")
            )
        draft.notes[_MONTHS_WITH_DELETES] = sorted(
            months_with_deletes.union(draft.notes.get(_MONTHS_WITH_DELETES, ()))
        )
        metrics = _compute_monthly_metrics(
            draft.read("totals", months), draft.notes[_MONTHS_WITH_DELETES]
        )
        draft.append("mart", metrics, monthly_by=_FIRST_DAY, replacing=months)


def _aggregate_invoice_totals(lines: DataFrame, is_delivered: bool) -> DataFrame:
    """Aggregate lines to one row per invoice, month and ``is_return`` flag, dated to the first of the month."""
    grouped = lines.groupBy(
        "invoice_no", *alias_exprs(invoice_ts=month_of("invoice_ts")), "is_return"
    )
    sums = alias_exprs(
        quantity="sum(quantity)", gross_amount=f"CAST({NET_REVENUE} AS {TOTAL_AMOUNT})"
    )
    return grouped.agg(*sums).withColumn("is_delivered", F.lit(is_delivered))


def _compute_monthly_metrics(totals: DataFrame, losses: list[int]) -> DataFrame:
    is_refreshed = (
        F.bool_or("is_delivered") | F.expr(month_key("month")).isin(losses)
    ).cast("int")
    metrics = (
        totals.withColumn("month", F.expr(month_of("invoice_ts")))
        .groupBy("month")
        .agg(
            *alias_exprs(
                gross_revenue=REVENUE,
                returns_amount=RETURNS,
                net_revenue=NET_REVENUE,
                orders=ORDERS,
                units=UNITS,
            ),
            is_refreshed.alias("refreshed"),
        )
    )
    return metrics.selectExpr(f"{year_month('month')} AS ym", "* EXCEPT (month)")
