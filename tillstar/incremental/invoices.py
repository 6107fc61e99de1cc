"""Invoice-level merge logic: the latest delivery that references an invoice replaces all of its stored lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.etl.cleaning import clean_lines
from tillstar.functions import alias_exprs
from tillstar.functions.text import strip
from tillstar.operators.lookup import lookup
from tillstar.rules import MAIN_RULES, Rules
from tillstar.schemas import LINE_AMOUNT, UNIT_PRICE, Schema, conform_to_schema
from tillstar.session import run_concurrently
from tillstar.sources.store import MONTH_KEY, DraftVersion, Version, months_of
from tillstar.warehouse.invoice_index import INDEX, reindex

MERGED_LINE_SCHEMA: Schema = {
    "invoice_no": "string",
    "invoice_ts": "timestamp_ntz",
    "stock_code": "string",
    "customer_id": "bigint",
    "country_name": "string",
    "quantity": "bigint",
    "unit_price": UNIT_PRICE,
    "gross_amount": LINE_AMOUNT,
    "is_return": "int",
    "_loaded_at": "timestamp_ntz",
}


def filter_rows_with_invoice(feed: DataFrame) -> DataFrame:
    """Return all rows, valid or not, that have an invoice number, adding its trimmed value as ``invoice_no``."""
    return feed.withColumn("invoice_no", strip("invoice")).filter("invoice_no <> ''")


def get_latest_versions(snapshot: Version, received: DataFrame) -> DataFrame:
    """Return each ``invoice_no`` that the received rows replace, with the ``_loaded_at`` of its latest delivery.

    ``stored_months`` lists the partitions that currently hold its lines, and ``stored_at`` identifies the delivery
    that wrote them, if any. An out-of-order delivery never overwrites a newer one.
    """
    invoice_rows = filter_rows_with_invoice(received)
    by_invoice = INDEX.read(snapshot, keys_of=invoice_rows).groupBy("invoice_no")
    existing = by_invoice.agg(
        *alias_exprs(
            stored_at="max(_loaded_at)", stored_months=f"collect_set({MONTH_KEY})"
        )
    )
    latest = invoice_rows.groupBy("invoice_no").agg(
        *alias_exprs(_loaded_at="max(_loaded_at)")
    )
    return latest.join(existing, "invoice_no", "left").filter(
        "stored_at IS NULL OR stored_at <= _loaded_at"
    )


def stored_months(versions: DataFrame) -> set[int]:
    """Return the monthly partitions that hold lines of the invoices from ``get_latest_versions``."""
    return {
        month
        for (month,) in versions.select(F.explode("stored_months")).distinct().collect()
    }


def delivered_lines(
    received: DataFrame, versions: DataFrame, rules: Rules = MAIN_RULES
) -> DataFrame:
    """Return the cleaned lines of the versions from ``get_latest_versions``. A voided invoice has none."""
    join_keys = ["invoice_no", "_loaded_at"]
    latest_rows = lookup(
        filter_rows_with_invoice(received.drop("copies")),
        versions.select(*join_keys),
        join_keys,
        "semi",
    )
    return clean_lines(latest_rows.drop("invoice_no"), rules)


def as_merged_lines(lines: DataFrame) -> DataFrame:
    """Conform cleaned lines to ``MERGED_LINE_SCHEMA``."""
    derived_cols = alias_exprs(
        invoice_no="invoice",
        invoice_ts="invoice_date",
        unit_price="price",
        gross_amount="quantity * price",
    )
    return conform_to_schema(lines.select("*", *derived_cols), MERGED_LINE_SCHEMA)


def get_replaced_lines(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the stored lines whose invoice is being replaced."""
    return lookup(lines, versions.select("invoice_no"), "invoice_no", "semi")


def get_retained_lines(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the stored lines whose invoice is not being replaced."""
    return lookup(lines, versions.select("invoice_no"), "invoice_no", "anti")


def replace_invoices(
    draft: DraftVersion,
    name: str,
    versions: DataFrame,
    new_lines: DataFrame,
    sorted_by: Sequence[str] = (),
) -> set[int]:
    """Replace the lines of the invoices in ``versions`` with ``new_lines`` in an indexed table.

    Returns the affected months. No other partitions are read or rewritten.
    """
    months = stored_months(versions) | months_of(new_lines, "invoice_ts")
    if not versions.isEmpty():
        merged = new_lines.unionByName(
            get_retained_lines(draft.read(name, months), versions)
        )
        run_concurrently(
            draft.spark,
            lambda: draft.append(
                name, merged, "invoice_ts", sorted_by, replacing=months
            ),
            lambda: reindex(draft, versions, new_lines),
        )
    return months
