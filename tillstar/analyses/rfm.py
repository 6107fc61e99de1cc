"""Customer scores and segments by recency, frequency and monetary value (RFM).

Quintiles are computed exactly without moving all customers to a single partition; see ``quantile_groups``.
"""

from itertools import accumulate

from pyspark.sql import DataFrame

from tillstar.functions import alias_exprs
from tillstar.functions.dates import day_of
from tillstar.functions.exact import safe_divide, rounded_ratio
from tillstar.functions.measures import (
    IS_GUEST,
    ORDERS,
    RETURNS,
    REVENUE,
    MEASURE_INPUT_COLUMNS,
)
from tillstar.operators.lookup import lookup_all
from tillstar.operators.ordering import quantile_groups
from tillstar.operators.reshape import union_by_name
from tillstar.session import run_concurrently
from tillstar.sources.scratch import checkpoint_dataframe, materialize_to_parquet
from tillstar.warehouse import marts

MEASURES = ("recency_days", "frequency", "monetary")
IS_PAYING = "monetary > 0"

# Segment names mapped to SQL conditions, evaluated in order; the first match is used.
CHAMPIONS = "Чемпионы"
SEGMENTS = {
    CHAMPIONS: "r_score >= 4 AND f_score >= 4",
    "Лояльные": "f_score >= 4",
    "Новички": "r_score >= 4 AND f_score <= 2",
    "В зоне риска": "r_score <= 2 AND f_score >= 3",
    "Спящие": "r_score <= 2 AND f_score <= 2",
    "Требуют внимания": "true",
}
NO_SEGMENT = "none"
GUEST_SEGMENT = "guest"

_QUINTILE_LIMITS = (20, 40, 60, 80)
_CUTOFF_ACCURACY = 10_000
# Cap the partition count because a single task merges the quantile summaries of all partitions.
_MAX_SUMMARIES = 1000


def paying_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customer mart rows with positive spend, checkpointed because scoring reads them several times."""
    return checkpoint_dataframe(marts.customer_rfm(sales, customers).filter(IS_PAYING))


def with_segments(customers: DataFrame) -> DataFrame:
    """Add the R, F and M scores (1 to 5), combined score and segment to the output of ``paying_customers``."""
    recency_quintile, frequency_quintile, monetary_quintile = quantile_groups(
        customers, MEASURES, "customer_key", _score_boundaries
    )
    scores = alias_exprs(
        r_score=f"6 - {recency_quintile}",
        f_score=frequency_quintile,
        m_score=monetary_quintile,
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in SEGMENTS.items()
    )
    derived_columns = alias_exprs(
        rfm_score="100 * r_score + 10 * f_score + m_score",
        segment=f"CASE {when_clauses} END",
    )
    return customers.select("*", *scores).select("*", *derived_columns)


def profile_customer_groups(customers: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate customer count, average RFM values and total spend by ``group_columns``."""
    return customers.groupBy(*group_columns).agg(
        *alias_exprs(
            customers="count(*)",
            avg_recency=_mean("recency_days", 2),
            avg_frequency=_mean("frequency", 2),
            avg_monetary=_mean("monetary", 2),
            total_monetary="sum(monetary)",
        )
    )


def segment_profile(segmented: DataFrame) -> DataFrame:
    """Apply ``profile_customer_groups`` by segment and add each segment's share of identified customers' spend."""
    share = alias_exprs(
        revenue_share=rounded_ratio("total_monetary", "sum(total_monetary) OVER ()", 4)
    )
    return profile_customer_groups(segmented, "segment").select("*", *share)


def spend_quintiles(customer_rfm: DataFrame) -> DataFrame:
    """Profile the customer mart by spend quintile. As with ``ntile``, remainder rows go to the first quintiles."""
    customers = checkpoint_dataframe(customer_rfm.select("customer_key", *MEASURES))
    (quintile,) = quantile_groups(
        customers, ["monetary"], "customer_key", _quintile_boundaries
    )
    return (
        customers.select("*", *alias_exprs(monetary_quintile=quintile))
        .groupBy("monetary_quintile")
        .agg(
            *alias_exprs(
                customers="count(*)",
                avg_recency_days=_mean("recency_days", 1),
                avg_frequency=_mean("frequency", 2),
                avg_monetary=_mean("monetary", 2),
            )
        )
    )


def estimate_cutoffs(customer_rfm: DataFrame) -> DataFrame:
    """Estimate quintile boundaries for paying customers without a sort, within a relative rank error of 1/10,000."""
    probabilities = ", ".join(str(pct / 100) for pct in _QUINTILE_LIMITS)
    cutoffs = {
        m: f"percentile_approx(CAST({m} AS DOUBLE), array({probabilities}), {_CUTOFF_ACCURACY})"
        for m in MEASURES
    }
    summary = (
        customer_rfm.filter(IS_PAYING)
        .coalesce(_MAX_SUMMARIES)
        .agg(*alias_exprs(customers="count(*)", **cutoffs))
    )
    exploded = summary.unpivot("customers", MEASURES, "measure", "cutoffs").selectExpr(
        "*", "posexplode(cutoffs)"
    )
    return exploded.selectExpr(
        "measure", f"array{_QUINTILE_LIMITS}[pos] AS pct", "customers", "col AS cutoff"
    )


def segment_migration(
    sales: DataFrame, customers: DataFrame, lookback_days: int
) -> DataFrame:
    """Return customer count and revenue per segment transition over the ``lookback_days`` up to the latest invoice."""

    def build_snapshot(lines: DataFrame, prefix: str) -> DataFrame:
        customer_rfm = checkpoint_dataframe(
            marts.customer_rfm(lines, customers).select("customer_key", *MEASURES)
        )
        segmented = union_by_name(
            [
                with_segments(customer_rfm.filter(IS_PAYING)),
                customer_rfm.filter(f"NOT {IS_PAYING}"),
            ]
        )
        return segmented.selectExpr(
            "customer_key",
            f"segment AS {prefix}_segment",
            f"monetary AS {prefix}_spend",
        )

    cutoff_date = sales.selectExpr(
        f"date_sub({day_of('max(invoice_ts)')}, {int(lookback_days)})"
    ).scalar()
    prior_sales = sales.filter(sales["invoice_ts"].cast("date") <= cutoff_date)
    previous, current = run_concurrently(
        sales.sparkSession,
        lambda: build_snapshot(prior_sales, "from"),
        lambda: build_snapshot(sales, "to"),
    )
    segment_columns = ["from_segment", "to_segment"]
    transitions = (
        current.join(previous, "customer_key", "left")
        .dropna("all", subset=segment_columns)
        .fillna(NO_SEGMENT)
    )
    agg_exprs = alias_exprs(
        customers="count(*)", revenue_since="sum(to_spend - coalesce(from_spend, 0))"
    )
    return transitions.groupBy(*segment_columns).agg(*agg_exprs)


def category_mix(
    sales: DataFrame, segmented: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales and returns by segment and category. Guests and unsegmented customers form two extra segments."""
    dimensions = {
        "product_key": products.select("product_key", "category"),
        "customer_key": materialize_to_parquet(
            segmented.select("customer_key", "segment")
        ),
    }
    segment = alias_exprs(
        segment=f"coalesce(segment, IF({IS_GUEST}, '{GUEST_SEGMENT}', '{NO_SEGMENT}'))"
    )
    lines = sales.select(*dimensions, "invoice_no", *MEASURE_INPUT_COLUMNS)
    aggregated = (
        lookup_all(lines, dimensions)
        .filter("category IS NOT NULL")
        .groupBy(*segment, "category")
        .agg(*alias_exprs(revenue=REVENUE, returns_amount=RETURNS, orders=ORDERS))
    )
    return aggregated.select(
        "*",
        *alias_exprs(
            share_of_segment=safe_divide(
                "revenue", "sum(revenue) OVER (PARTITION BY segment)"
            )
        ),
    )


def _score_boundaries(size: int) -> list[int]:
    """Return four boundaries evenly spaced between ranks 1 and ``size``. A single customer gets the middle score."""
    return (
        [0, 0, 1, 1]
        if size == 1
        else [1 + quintile * (size - 1) // 5 for quintile in range(1, 5)]
    )


def _quintile_boundaries(size: int) -> list[int]:
    return list(accumulate(size // 5 + (group < size % 5) for group in range(4)))


def _mean(measure: str, scale: int) -> str:
    return rounded_ratio(f"sum({measure})", "count(*)", scale)
