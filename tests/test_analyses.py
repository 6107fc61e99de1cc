"""Test marts, analyses and dashboard metrics on small fact tables against hand-computed values."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import table, values, write_tables
from tillstar.analyses import cohorts, kpi, queries, rfm, trends
from tillstar.dashboard import datasets, widgets
from tillstar.dashboard.widgets import Selection
from tillstar.quality.queries import split_invoices
from tillstar.schemas import cast_decimals_to_double
from tillstar.warehouse import marts
from tillstar.warehouse.queries import adhoc_invoice_query

RETURN = dict(is_return=1, quantity=-1, invoice_no="C1")


def build_product_mart(spark, revenues):
    sales = [
        dict(product_key=key, gross_amount=revenue)
        for key, revenue in enumerate(revenues, 1)
    ]
    return marts.aggregate_product_sales(
        table(spark, "wh_sales", sales),
        table(spark, "wh_products", [{}] * len(revenues)),
    )


def build_customer_mart(spark, spends):
    sales = [
        dict(customer_key=key, gross_amount=spend)
        for key, spend in enumerate(spends, 1)
    ]
    return marts.customer_rfm(
        table(spark, "wh_sales", sales),
        table(spark, "wh_customers", [{}] * len(spends)),
    )


def test_mom_growth_is_null_for_first_month_and_after_zero_revenue(spark):
    monthly_revenue = {
        "2019-01-15": 100,
        "2019-02-15": 110,
        "2019-03-15": 0,
        "2019-06-15": 55,
    }
    sales = table(
        spark,
        "wh_sales",
        [
            dict(invoice_ts=day, gross_amount=amount)
            for day, amount in monthly_revenue.items()
        ],
    )
    trend = cast_decimals_to_double(trends.with_trend(marts.revenue_monthly(sales)))
    assert values(trend, "ym", "mom_growth", "revenue_ma3") == [
        ("2019-01", None, 100),
        ("2019-02", 0.1, 105),
        ("2019-03", -1, 70),
        ("2019-06", None, 55),
    ]


def test_only_seasonality_tables_count_returns_as_orders(spark):
    sales = table(
        spark, "wh_sales", [dict(gross_amount=10), dict(gross_amount=10), RETURN]
    )
    assert values(
        trends.aggregate_by_weekday(sales), "day_name", "orders", "avg_order_value"
    ) == [("Понедельник", 2, 10)]
    assert values(
        trends.order_value_by_weekday(sales), "orders", "avg_order_value"
    ) == [(1, 20)]


def test_guests_count_as_one_customer_in_mart_and_zero_in_kpis(spark):
    sales = table(
        spark,
        "wh_sales",
        [dict(customer_key=-1), dict(customer_key=-1, invoice_no="2"), {}, RETURN],
    )
    kpis = kpi.compute_kpis(sales).first()
    assert values(marts.revenue_monthly(sales), "customers") == [2]
    assert (kpis.customers, kpis.guest_revenue_share, kpis.net_revenue) == (
        1,
        Decimal("0.6667"),
        2,
    )
    assert (kpis.period, kpis.mom_growth_last) == ("2019-06-03 — 2019-06-03", None)


@pytest.mark.parametrize(
    ("size", "scores"), [(1, [3]), (2, [1, 5]), (7, [1, 1, 2, 3, 4, 5, 5])]
)
def test_rfm_scores_are_rank_quintiles(spark, size, scores):
    segmented = rfm.with_segments(build_customer_mart(spark, range(size, 0, -1)))
    expected = [
        (key, 6 - score, score, scores[-key]) for key, score in enumerate(scores, 1)
    ]
    assert (
        values(segmented, "customer_key", "r_score", "f_score", "m_score") == expected
    )


@pytest.mark.parametrize(("size", "groups"), [(3, [1, 1, 1]), (7, [2, 2, 1, 1, 1])])
def test_spend_quintiles_put_larger_buckets_first(spark, size, groups):
    quintiles = rfm.spend_quintiles(build_customer_mart(spark, range(size)))
    assert values(quintiles, "monetary_quintile", "customers") == list(
        enumerate(groups, 1)
    )


def test_returns_affect_only_recency(spark):
    lines = [
        {},
        dict(RETURN, invoice_ts="2019-06-08 23:00"),
        dict(customer_key=-1, invoice_ts="2019-06-10 01:00"),
    ]
    mart = marts.customer_rfm(
        table(spark, "wh_sales", lines), table(spark, "wh_customers", [{}])
    )
    assert values(mart, *rfm.MEASURES) == [(2, 1, 1)]


def test_cohorts_use_calendar_months_and_value_curve_fills_gaps(spark):
    purchases = [
        (1, "2019-01-31"),
        (1, "2019-02-01"),
        (2, "2019-01-05"),
        (3, "2019-04-01"),
    ]
    sales = table(
        spark,
        "wh_sales",
        [dict(customer_key=key, invoice_ts=day) for key, day in purchases],
    )
    matrix = cohorts.retention_matrix(marts.cohort_retention(sales), size=3)
    assert values(matrix) == [
        (date(2019, 1, 1), 2, 1, 0.5, None),
        (date(2019, 4, 1), 1, 1, None, None),
    ]
    january_cohort = cohorts.value_curve(sales).filter("cohort_size = 2")
    expected = [(0, 1, 1), (1, 0.5, 1.5), (2, 0, 1.5), (3, 0, 1.5)]
    assert (
        values(january_cohort, "month_index", "retention", "cum_revenue_per_customer")
        == expected
    )


def test_dashboard_category_filter_applies_to_orders_only_via_matching_countries(spark):
    lines = [
        dict(gross_amount=10),
        dict(gross_amount=20, product_key=2, invoice_no="2", invoice_ts="2019-07-01"),
        dict(gross_amount=40, product_key=2, invoice_no="3", country_key=2),
    ]
    sales = table(spark, "wh_sales", lines)
    products = table(spark, "wh_products", [{}, dict(category="GARDEN")])
    countries = table(
        spark, "wh_countries", [{}, dict(country_name="Peru", region="World")]
    )
    selections = {
        "june": Selection(last_day=date(2019, 6, 3)),
        "kitchen": Selection(categories=["KITCHEN"]),
        "nothing": Selection(regions=[]),
        "world's": Selection(regions=["World"]),
    }
    cube = datasets.daily_cube(sales, products, countries)
    orders = datasets.daily_orders(sales, countries)
    assert values(
        widgets.headline_figures(cube, orders, selections),
        "selection",
        "revenue",
        "orders",
    ) == [
        ("june", 50, 2),
        ("kitchen", 10, 2),
        ("nothing", 0, 0),
        ("world's", 40, 1),
    ]


def test_query_parameters_prevent_sql_injection(spark, tmp_path):
    # Fake country names that would alter the query if interpolated into the SQL.
    country_names = [
        "x' OR '1'='1",
        ":min_amount",
        "100%",
        "back\\",
        "${spark.app.name}",
        "France",
    ]
    sales = [dict(country_key=key) for key in range(1, len(country_names) + 1)]
    data_dir = write_tables(
        tmp_path,
        wh_sales=sales,
        wh_countries=[dict(country_name=name) for name in country_names],
    )
    actual = adhoc_invoice_query(
        spark, data_dir, countries=country_names[:-1], min_amount=1
    )
    assert values(actual, "country_name") == sorted(country_names[:-1])
    assert adhoc_invoice_query(spark, data_dir, countries=[], min_amount=1).count() == 0


def test_split_invoices_reports_inconsistent_attributes(spark, tmp_path):
    consistent_lines = [
        dict(invoice_no="whole"),
        dict(invoice_no="whole", invoice_ts="2019-06-03 23:59:59"),
    ]
    inconsistent_lines = [
        dict(invoice_no="mixed"),
        dict(RETURN, invoice_no="mixed", country_key=2, customer_key=-1),
    ]
    data_dir = write_tables(
        tmp_path,
        wh_sales=[
            {},
            dict(invoice_ts="2019-06-04"),
            *consistent_lines,
            *inconsistent_lines,
        ],
    )
    assert values(split_invoices(spark, data_dir)) == [
        ("1", 2, 2, "day"),
        ("mixed", 2, 0, "customer,country,kind"),
    ]


def test_returns_are_attributed_to_month_of_latest_prior_purchase(spark, tmp_path):
    purchases = [
        dict(invoice_ts=day, gross_amount=10)
        for day in ("2019-01-10", "2019-02-20", "2019-04-01")
    ]
    returns = [
        dict(RETURN, invoice_ts="2019-03-02", gross_amount=-4, **overrides)
        for overrides in ({}, dict(product_key=2))
    ]
    assert values(
        queries.returns_by_month_of_sale(
            spark, write_tables(tmp_path, wh_sales=purchases + returns)
        )
    ) == [
        ("2019-01", 10, 0, 0, 0, None),
        ("2019-02", 10, 4, 1, 0.4, 10),
        ("2019-04", 10, 0, 0, 0, None),
        ("unmatched", 0, 4, 1, None, None),
    ]


def test_customer_status_is_new_then_retained_then_won_back_after_inactivity(
    spark, tmp_path
):
    days = ("2018-12-31", "2019-01-01", "2019-03-31")
    sales = [dict(invoice_ts=day, gross_amount=n) for n, day in enumerate(days, 1)]
    sales += [
        dict(RETURN, invoice_ts="2019-02-10"),
        dict(customer_key=-1, invoice_ts="2019-03-01", gross_amount=9),
    ]
    assert values(
        queries.revenue_by_customer_status(
            spark, write_tables(tmp_path, wh_sales=sales)
        )
    ) == [
        ("2018-12", "new", 1, 1),
        ("2019-01", "retained", 1, 2),
        ("2019-03", "guest", 0, 9),
        ("2019-03", "won_back", 1, 3),
    ]


@pytest.fixture(scope="module")
def two_buyers_who_swap_places(tmp_path_factory):
    """Write a dataset where customer 1 leads on frequency and recency in 2018, and customer 2 in 2019."""
    purchases = [
        (2, "2018-01-01"),
        (1, "2018-02-01"),
        (1, "2018-03-01"),
        (2, "2019-05-01"),
        (2, "2019-06-01"),
    ]
    sales = [
        dict(
            invoice_no=n,
            customer_key=key,
            invoice_ts=day,
            gross_amount=10 * n,
            product_key=1 + (n == 5),
        )
        for n, (key, day) in enumerate(purchases, 1)
    ]
    sales += [
        dict(customer_key=-1, invoice_no="G", gross_amount=7),
        dict(RETURN, customer_key=3, gross_amount=-2),
    ]
    products = [{}, dict(category="GARDEN")]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        wh_sales=sales,
        wh_customers=[{}] * 3,
        wh_products=products,
    )


def test_rfm_migration_tracks_segment_transitions(spark, two_buyers_who_swap_places):
    transitions = values(
        queries.rfm_segment_migration(spark, two_buyers_who_swap_places)
    )
    assert transitions == [
        ("Спящие", rfm.CHAMPIONS, 1, 90),
        (rfm.CHAMPIONS, "Спящие", 1, 0),
    ]


def test_category_mix_includes_guests_and_unsegmented_customers(
    spark, two_buyers_who_swap_places
):
    assert values(queries.segment_category_mix(spark, two_buyers_who_swap_places)) == [
        ("guest", "KITCHEN", 7, 0, 1, 1),
        ("none", "KITCHEN", 0, 2, 0, None),
        ("Спящие", "KITCHEN", 50, 0, 2, 1),
        (rfm.CHAMPIONS, "GARDEN", 50, 0, 1, 0.5),
        (rfm.CHAMPIONS, "KITCHEN", 50, 0, 2, 0.5),
    ]


def test_rfm_cutoffs_for_two_customers_are_observed_values(
    spark, two_buyers_who_swap_places
):
    cutoffs = values(
        queries.approx_rfm_cutoffs(spark, two_buyers_who_swap_places).filter(
            "measure = 'monetary'"
        )
    )
    assert cutoffs == [
        ("monetary", pct, 2, spend)
        for pct, spend in ((20, 50), (40, 50), (60, 100), (80, 100))
    ]
