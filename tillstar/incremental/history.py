"""Slowly changing dimension (SCD) type 2 history of each customer's country.

A late-arriving delivery can split a validity period that closed long ago. The store therefore keeps the daily
``observations`` alongside the history, and a merge rebuilds the affected customers' versions from them.
"""

from pyspark.sql import DataFrame

from tillstar.etl.cleaning import valid_lines
from tillstar.functions import alias_exprs
from tillstar.functions.dates import day_of
from tillstar.functions.measures import latest_value
from tillstar.operators.lookup import lookup_all
from tillstar.rules import MAIN_RULES, Rules
from tillstar.sources.scratch import staged
from tillstar.sources.store import Store
from tillstar.sources.upserts import (
    KeyedTable,
    append_sorted,
    append_new_rows,
    filter_by_key_ranges,
)

HISTORY = KeyedTable("history", key=["customer_id"])


def init_history(
    store: Store, sales: DataFrame, customers: DataFrame, countries: DataFrame
) -> None:
    """Build and store the history from the loaded fact table, unless it already exists."""
    if HISTORY.name in store.current():
        return
    dimensions = {
        "country_key": countries.select("country_key", "country_name"),
        "customer_key": customers.select("customer_key", "customer_id"),
    }
    activity = sales.groupBy(*dimensions, *alias_exprs(day=day_of("invoice_ts"))).agg(
        *alias_exprs(last_ts="max(invoice_ts)")
    )
    with store.rebuild() as draft, staged(activity) as staged_activity:
        observations = _get_daily_observations(
            lookup_all(staged_activity, dimensions), "last_ts"
        )
        append_sorted(draft, "observations", observations, near="customer_id")
        HISTORY.upsert(draft, _build_scd2_versions(draft.read("observations")))


def merge_history(store: Store, feed: DataFrame, rules: Rules = MAIN_RULES) -> None:
    """Close, split and add versions for the customers in the feed. Handles out-of-order and replayed deliveries."""
    with store.update() as draft:
        append_new_rows(
            draft,
            "observations",
            _get_daily_observations(valid_lines(feed, rules), "invoice_date"),
            "customer_id",
        )
        new_rows = draft.added("observations")
        affected = filter_by_key_ranges(
            draft.read("observations"), new_rows, "customer_id"
        ).join(new_rows, "customer_id", "semi")
        HISTORY.upsert(draft, _build_scd2_versions(affected))


def _get_daily_observations(lines: DataFrame, ts_col: str) -> DataFrame:
    """Return the latest timestamp per customer, day and country."""
    valid = lines.filter("customer_id IS NOT NULL AND country_name IS NOT NULL")
    return valid.groupBy(
        "customer_id", *alias_exprs(day=day_of(ts_col)), "country_name"
    ).agg(*alias_exprs(seen_at=f"max({ts_col})"))


def _build_scd2_versions(observations: DataFrame) -> DataFrame:
    """Collapse consecutive daily observations of the same country into SCD type 2 versions.

    The window functions process one row per customer and day, regardless of how many lines the customer has.
    """
    daily = observations.groupBy("customer_id", "day").agg(
        *alias_exprs(country_name=latest_value("country_name", "seen_at"))
    )
    window = "OVER (PARTITION BY customer_id ORDER BY day)"
    with_previous = daily.selectExpr("*", f"lag(country_name) {window} AS earlier")
    return with_previous.filter("earlier IS DISTINCT FROM country_name").selectExpr(
        "customer_id",
        f"row_number() {window} AS version",
        "country_name",
        "day AS valid_from",
        f"lead(day) {window} AS valid_to",
        f"IF(lead(day) {window} IS NULL, 1, 0) AS is_current",
    )
