"""A working copy of the fact table, ``lines``, updated incrementally from deliveries.

Its rows carry business keys, so a delivery can be merged without changing any dimension.
"""

from pyspark.sql import DataFrame

from tillstar.incremental import invoices
from tillstar.incremental.deliveries import receive
from tillstar.rules import MAIN_RULES, Rules
from tillstar.schemas import conform_to_schema
from tillstar.sources.scratch import staged
from tillstar.sources.store import DraftVersion, Store
from tillstar.warehouse.invoice_index import ensure_index
from tillstar.warehouse.star import Star

LINES = "lines"


def init_working_copy(store: Store, star: Star) -> None:
    """Copy the star schema's fact table into the store, unless ``lines`` already exists."""
    if LINES not in store.current():
        with store.rebuild() as draft:
            write_lines(
                draft,
                star.with_business_keys(star.sales).selectExpr(
                    "*", "NULL AS _loaded_at"
                ),
            )


def write_lines(draft: DraftVersion, lines: DataFrame) -> None:
    """Write and index the lines, keeping only the columns that are also in ``MERGED_LINE_SCHEMA``."""
    schema = {
        name: dtype
        for name, dtype in invoices.MERGED_LINE_SCHEMA.items()
        if name in lines.columns
    }
    draft.write(LINES, conform_to_schema(lines, schema), monthly_by="invoice_ts")
    ensure_index(draft, LINES)


def merge_deliveries(store: Store, feed: DataFrame, rules: Rules = MAIN_RULES) -> None:
    """Atomically merge the feed's new and completed deliveries. Only affected monthly partitions are read."""
    with store.update() as draft:
        merge_received(draft, receive(draft, feed), rules)


def merge_received(
    draft: DraftVersion, received: DataFrame, rules: Rules = MAIN_RULES
) -> None:
    """Replace the invoices referenced by the received rows."""
    with staged(invoices.get_latest_versions(draft, received)) as versions:
        lines = invoices.as_merged_lines(
            invoices.delivered_lines(received, versions, rules)
        )
        with staged(lines.select(*draft.tables[LINES]["schema"])) as new_lines:
            invoices.replace_invoices(draft, LINES, versions, new_lines)
