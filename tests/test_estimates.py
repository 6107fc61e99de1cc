"""Compare approximate and exact results on inputs that exceed sketch capacity."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import table, values
from tillstar.analyses import rfm
from tillstar.dashboard import slices
from tillstar.quality.profile import estimate_distinct_counts

ROWS = 150_000


def test_distinct_count_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    raw = spark.range(ROWS).selectExpr(
        "string(id) AS invoice",
        "string(id % 50000) AS stock_code",
        "CAST(NULL AS BIGINT) AS customer_id",
        "IF(id = 0, '', NULL) AS country",
        "IF(id < 100000, 'A', 'B') AS _source_sheet",
    )
    columns = ("row_count", "invoices", "stock_codes", "customers", "countries")
    estimates = values(estimate_distinct_counts(raw), *columns)
    exact_counts = [
        (50_000, 50_000, 50_000, 0, 0),
        (100_000, 100_000, 50_000, 0, 1),
        (ROWS, ROWS, 50_000, 0, 1),
    ]
    assert estimates == [pytest.approx(row, rel=0.03) for row in exact_counts]
    estimates_with_duplicates = values(
        estimate_distinct_counts(raw.union(raw).repartition(3)), *columns
    )
    assert estimates_with_duplicates == [
        (2 * row_count, *distinct_counts) for row_count, *distinct_counts in estimates
    ]


def test_order_spanning_multiple_cube_cells_counts_once_per_slice(spark):
    sales = spark.range(ROWS).selectExpr(
        "string(id div 2) AS invoice_no",
        "id % 2 + 1 AS product_key",
        "IF(id % 3 = 0, -1, id div 3) AS customer_key",
        "TIMESTAMP_NTZ '2019-01-01' + make_dt_interval(id % 3) AS invoice_ts",
        *("1L AS country_key", "0.01 AS gross_amount", "0 AS is_return"),
    )
    products = table(spark, "wh_products", [{}, dict(category="GARDEN")])
    summaries = slices.daily_summaries(
        sales, products, table(spark, "wh_countries", [{}])
    )
    estimates = values(slices.slice_estimates(summaries), "orders", "customers")
    assert estimates == [pytest.approx((ROWS / 2, ROWS / 3), rel=0.03)] * 4
    assert max(values(summaries.selectExpr("length(orders) AS size"))) <= 2**17


def test_cutoffs_are_observed_values_within_rank_error_bound(spark):
    customers = spark.range(30_000).selectExpr(
        "pmod(hash(id), 700) AS recency_days",
        "IF(id % 3 = 0, id % 40, 1) AS frequency",
        "id * id * 0.01 AS monetary",
    )
    paying_customers = customers.filter(rfm.IS_PAYING).collect()
    sorted_values = {
        measure: sorted(float(row[measure]) for row in paying_customers)
        for measure in rfm.MEASURES
    }
    cutoffs = values(rfm.estimate_cutoffs(customers))
    assert [row[:3] for row in cutoffs] == [
        (m, pct, len(paying_customers))
        for m in sorted(sorted_values)
        for pct in (20, 40, 60, 80)
    ]
    for measure, pct, size, cutoff in cutoffs:
        min_rank = bisect_left(sorted_values[measure], cutoff) + 1
        max_rank = bisect_right(sorted_values[measure], cutoff)
        assert min_rank <= max_rank
        assert (
            min_rank - size / 1000 - 1 <= size * pct / 100 <= max_rank + size / 1000 + 1
        )
