"""An index of the months in which each invoice has lines, used to prune fact partitions in merges and lookups."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import alias_exprs
from tillstar.functions.dates import day_of, month_key
from tillstar.operators.lookup import lookup
from tillstar.sources.store import MONTH_KEY, DraftVersion, Version
from tillstar.sources.upserts import KeyedTable

# One row per invoice and month, with the delivery that last replaced it, if any. A voided invoice has a null month.
INDEX = KeyedTable("invoice_months", key=["invoice_no"])


def ensure_index(draft: DraftVersion, name: str) -> None:
    """Build the index from the month-partitioned table if it is missing. Only this step needs a full table scan."""
    if INDEX.name not in draft:
        null_timestamp = F.lit(None).cast("timestamp_ntz")
        INDEX.upsert(
            draft,
            _get_invoice_months(draft.read(name)).withColumn(
                "_loaded_at", null_timestamp
            ),
        )


def reindex(draft: DraftVersion, invoice_versions: DataFrame, lines: DataFrame) -> None:
    """Upsert index entries for ``invoice_versions``, with their ``_loaded_at`` and their months from ``lines``."""
    entries = _get_invoice_months(lines).join(
        invoice_versions.select("invoice_no", "_loaded_at"), "invoice_no", "right"
    )
    INDEX.upsert(draft, entries)


def read_invoice_lines(version: Version, name: str, invoices: DataFrame) -> DataFrame:
    """Read all lines for each ``invoice_no`` in ``invoices``. Duplicate and unknown invoice numbers are ignored."""
    month_keys = (
        INDEX.read(version, keys_of=invoices).select(MONTH_KEY).dropna().distinct()
    )
    lines = version.read(name, {month for (month,) in month_keys.collect()})
    return lookup(lines, invoices.select("invoice_no").distinct(), "invoice_no", "semi")


def read_lines_in_date_range(
    version: Version, name: str, first_day: date, last_day: date
) -> DataFrame:
    """Read the lines dated between ``first_day`` and ``last_day``, inclusive."""
    first_month, last_month = (
        100 * day.year + day.month for day in (first_day, last_day)
    )
    return version.read(name, range(first_month, last_month + 1)).filter(
        F.expr(day_of("invoice_ts")).between(first_day, last_day)
    )


def _get_invoice_months(lines: DataFrame) -> DataFrame:
    return lines.select(
        "invoice_no", *alias_exprs(**{MONTH_KEY: month_key("invoice_ts")})
    ).distinct()
