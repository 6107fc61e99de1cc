"""Tests validating the models against brute-force reference implementations and held-out data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, settings, table, values, write_tables
from tillstar.analyses import rfm
from tillstar.learning import categories, demand, queries, tiers
from tillstar.operators.reshape import literal_rows
from tillstar.sources.inputs import read_table, read_tables

CUSTOMER = {
    "customer_key": "bigint",
    "recency_days": "int",
    "frequency": "bigint",
    "monetary": "decimal(23,2)",
}


@pytest.fixture(scope="module")
def paying(spark, large_shop):
    with settings(spark, LARGE_DATA_CONF):
        return rfm.paying_customers(
            *read_tables(spark, large_shop, "wh_sales", "wh_customers")
        )


def customers(spark, points):
    return literal_rows(
        spark, [(key, *point) for key, point in enumerate(points)], CUSTOMER
    )


def features(rows):
    logs = np.log1p(
        [[row.recency_days, row.frequency, float(row.monetary)] for row in rows]
    ) * [-1, 1, 1]
    return np.where(
        np.ptp(logs, axis=0) > 0,
        (logs - logs.mean(axis=0)) / np.maximum(logs.std(axis=0), 1e-300),
        0,
    )


def distances_to_means(points, labels):
    """Return squared distances from each point to each centroid, using infinity for empty clusters."""
    distances = np.full((len(points), labels.max() + 1), np.inf)
    for label in np.unique(labels):
        distances[:, label] = np.square(
            points - points[labels == label].mean(axis=0)
        ).sum(axis=1)
    return distances


def run_lloyd_kmeans(points, labels, max_iterations):
    for _ in range(max_iterations):
        labels, previous_labels = (
            distances_to_means(points, labels).round(10).argmin(axis=1),
            labels,
        )
        if (labels == previous_labels).all():
            break
    return labels


def inertia(points, labels):
    return distances_to_means(points, labels)[np.arange(len(points)), labels].sum()


def best_inertia(points, k):
    rng = np.random.default_rng(7)
    initial_labels = (
        np.square(points[:, None] - rng.choice(points, k)).sum(axis=2).argmin(axis=1)
        for _ in range(10)
    )
    return min(
        inertia(points, run_lloyd_kmeans(points, labels, 300))
        for labels in initial_labels
    )


def test_tiers_have_low_inertia_and_are_ordered_by_spend(paying):
    tiered_df = tiers.with_tiers(rfm.with_segments(paying))
    rows = tiered_df.collect()
    points = features(rows)
    labels = np.array([row.tier for row in rows])
    assert len(rows) == paying.count()
    assert (distances_to_means(points, labels).argmin(axis=1) == labels).mean() >= 0.99
    assert inertia(points, labels) <= 1.01 * best_inertia(points, 4)

    profile = values(
        tiers.tier_profile(tiered_df),
        "avg_monetary",
        "tier",
        "cluster_name",
        "customers",
    )
    assert [row[1:] for row in profile] == list(
        zip(range(4), tiers.TIER_NAMES, np.bincount(labels))
    )

    crosstab = tiers.segment_tier_crosstab(tiered_df).collect()
    assert len(crosstab) == 4 * len({row.segment for row in rows})
    for cell in crosstab:
        names = [row.cluster_name for row in rows if row.segment == cell.segment]
        assert (cell.segment_customers, cell.customers) == (
            len(names),
            names.count(cell.cluster_name),
        )
        assert cell.share_of_cluster == cell.customers / sum(
            row.cluster_name == cell.cluster_name for row in rows
        )


def test_tiers_do_not_depend_on_partitioning(paying):
    assert values(tiers.with_tiers(paying.repartition(3))) == values(
        tiers.with_tiers(paying)
    )


def test_cluster_count_sweep_matches_reference_inertia(paying):
    points = features(paying.collect())
    sweep = values(tiers.cluster_count_sweep(paying, range(2, 9)))
    assert [row[:2] for row in sweep] == [(k, len(points)) for k in range(2, 9)]
    assert [row[2] for row in sweep] == sorted((row[2] for row in sweep), reverse=True)
    for k, customer_count, cost, min_cluster_size, max_cluster_size in sweep:
        assert cost == pytest.approx(best_inertia(points, k), rel=0.02)
        assert 0 < min_cluster_size <= customer_count / k <= max_cluster_size


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    customers_df = customers(
        spark, [(5, 1, 10)] * 4 + [(5, 2, 30), (5, 2, 20), (5, 2, 20)]
    )
    assert values(tiers.with_tiers(customers_df), "monetary", "tier") == [
        (10, 0)
    ] * 4 + [(20, 1), (20, 1), (30, 2)]
    sweep = values(tiers.cluster_count_sweep(customers_df, range(2, 9)))
    assert [row[0] for row in sweep] == [2, 3] and sweep[1][1:] == (
        7,
        pytest.approx(0),
        1,
        4,
    )


def test_all_four_tiers_are_populated_despite_extreme_outlier(spark):
    inliers = [(5, 1, f"100.{pence:02}") for pence in range(60)]
    tiered_df = tiers.with_tiers(customers(spark, [*inliers, (900, 500, 10**9)]))
    assert values(tiered_df.select("tier").distinct()) == [0, 1, 2, 3]


@pytest.mark.parametrize("case", ["real", "mostly equal", "two customers"])
def test_refinement_matches_reference_kmeans(spark, paying, case):
    synthetic = {
        "mostly equal": [(3, 1, 10)] * 9 + [(40, 2, 25), (1, 9, 700)],
        "two customers": [(1, 1, 9), (2, 1, 5)],
    }
    customers_df = customers(spark, synthetic[case]) if case in synthetic else paying
    rows = sorted(
        customers_df.collect(), key=lambda row: (row.monetary, row.customer_key)
    )
    points = features(rows)
    initial_labels = 4 * np.arange(len(rows)) // len(rows)
    final_labels = run_lloyd_kmeans(points, initial_labels, tiers.REFINEMENT_ITERATIONS)
    distances = np.sqrt(
        distances_to_means(points, final_labels)[np.arange(len(rows)), final_labels]
    )
    expected = sorted(
        zip((row.customer_key for row in rows), initial_labels, final_labels, distances)
    )
    np.testing.assert_allclose(
        values(tiers.refined_spend_quartiles(customers_df)), expected, rtol=0, atol=1e-9
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.rfm_clusters,
        queries.rfm_cluster_profile,
        queries.segment_cluster_agreement,
        queries.rfm_cluster_count_sweep,
        queries.rfm_tier_refinement,
        queries.category_classifier,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_forecast_outperforms_naive_and_zero_baselines(spark, large_shop):
    backtest_rows = values(
        queries.demand_forecast(spark, large_shop),
        "actual_units",
        "naive_units",
        "forecast_units",
    )
    actual, naive, forecast = np.array(backtest_rows).T
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    assert np.abs(actual - forecast).sum() < 0.8 * min(
        np.abs(actual - naive).sum(), actual.sum()
    )


def test_forecast_has_no_leakage_from_test_months(spark, medium_shop):
    sales_df, products_df = read_tables(spark, medium_shop, "wh_sales", "wh_products")
    columns = ("ym", "product_key", "forecast_units")
    expected = values(demand.backtest(sales_df, products_df), *columns)
    altered_df = sales_df.withColumn(
        "quantity",
        F.expr(f"IF(string(invoice_ts) >= '{expected[0][0]}', 999, quantity)"),
    )
    assert values(demand.backtest(altered_df, products_df), *columns) == expected


def test_constant_demand_produces_constant_forecast(spark):
    constant_sales = [
        dict(invoice_ts=f"2019-{month:02}-01", quantity=9) for month in range(1, 10)
    ]
    negative_sales = [dict(product_key=2, invoice_ts="2019-01-01", quantity=-4)]
    products_df = table(spark, "wh_products", [{}, dict(category="GARDEN")])
    forecast_df = demand.backtest(
        table(spark, "wh_sales", constant_sales + negative_sales), products_df
    )
    assert (
        values(forecast_df, "product_key", "forecast_units")
        == [(1, 9)] * 3 + [(2, 0)] * 3
    )


def test_category_predictions_are_accurate_without_label_leakage(spark, large_shop):
    products_df = read_table(spark, large_shop, "wh_products")
    rows = categories.predict_categories(products_df).collect()
    labelled = [row for row in rows if row.is_labelled]
    assert np.mean([row.predicted_category == row.category for row in labelled]) >= 0.9
    assert {row.predicted_category for row in rows} <= {
        row.category for row in labelled
    }
    assert all(0 <= row.confidence <= 1 for row in rows)

    target = next(row for row in labelled if row.category != "GARDEN")
    is_target = f"product_key = {target.product_key}"
    relabelled_df = products_df.withColumn(
        "category", F.expr(f"IF({is_target}, 'GARDEN', category)")
    )
    rerun = categories.predict_categories(relabelled_df).filter(is_target).first()
    assert (rerun.predicted_category, rerun.confidence) == (
        target.predicted_category,
        pytest.approx(target.confidence),
    )


def test_classifier_handles_edge_case_descriptions_and_one_or_no_labels(spark):
    labelled = [dict(description="RED MUG")] * 3 + [
        dict(description="Red trowel", category="KID'S")
    ] * 2
    unlabelled = [
        dict(description=text, category="OTHER") for text in ("  TROWEL\t", "", "🌿")
    ]
    with settings(spark, LARGE_DATA_CONF):
        predictions_df = categories.predict_categories(
            table(spark, "wh_products", labelled + unlabelled)
        )
        expected = [(6, "KID'S"), (7, "KITCHEN"), (8, "KITCHEN")]
        assert (
            values(
                predictions_df.filter("is_labelled = 0"),
                "product_key",
                "predicted_category",
            )
            == expected
        )
    for rows, expected in (([{}, unlabelled[0]], "KITCHEN"), (unlabelled[:2], None)):
        predictions_df = categories.predict_categories(
            table(spark, "wh_products", rows)
        )
        assert values(predictions_df, "predicted_category") == [expected] * 2
