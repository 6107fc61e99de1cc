"""Tests for physical plan properties that determine query cost on large tables."""

import re

import pytest

from tests.support import LARGE_DATA_CONF, physical_plan, settings
from tillstar.dashboard.datasets import DATASETS
from tillstar.dashboard.queries import SELECTIONS
from tillstar.registry import QUERIES
from tillstar.warehouse.star import Star


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_invoice_lines", 1),
        ("strict_clean_lines", 1),
        ("mart_returns_monthly", 1),
        ("mart_revenue_monthly", 2),
    ],
)
def test_shuffle_count_and_partial_aggregation(spark, small_shop, name, shuffles):
    child_nodes = re.findall(
        r"Exchange hashpartitioning.*\n\W*(\w+)",
        physical_plan(QUERIES[name](spark, small_shop)),
    )
    assert len(child_nodes) == shuffles and all(
        node.endswith("Aggregate") for node in child_nodes
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("revenue_by_category", "invoice_no"),
        ("build_dim_date", "description"),
    ],
)
def test_shared_transforms_allow_column_pruning(spark, small_shop, name, unread):
    assert unread not in physical_plan(QUERIES[name](spark, small_shop))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("sheet_head_sample", "LessThanOrEqual(row_id"),
        ("top_products", "In(product_key"),
        ("mart_cohort_retention", "EqualTo(is_return,0)"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(spark, small_shop, name, pushed):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert pushed in physical_plan(QUERIES[name](spark, small_shop))


@pytest.mark.parametrize("name", ["dashboard_kpis", "dashboard_series"])
def test_dashboard_filters_are_pushed_down_to_materialized_cube(
    spark, small_shop, name
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(
            QUERIES[name](
                spark, small_shop, selections={"filtered": SELECTIONS["filtered"]}
            )
        )
    assert "In(region" in plan and "In(category" in plan and "wh_sales" not in plan


@pytest.mark.parametrize(
    "name",
    ["dashboard_top_products", "dashboard_filter_domain", "dashboard_customer_density"],
)
def test_widgets_do_not_read_fact_table_columns(spark, small_shop, name):
    assert not re.search(
        "invoice_no|invoice_ts|gross_amount",
        physical_plan(QUERIES[name](spark, small_shop)),
    )


@pytest.mark.parametrize("name", ["mart_product_sales", "mart_customer_rfm", "cube"])
def test_large_dimensions_are_not_broadcast(spark, small_shop, name):
    with settings(spark, LARGE_DATA_CONF):
        df = (
            DATASETS[name](Star.read(spark, small_shop))
            if name in DATASETS
            else QUERIES[name](spark, small_shop)
        )
        broadcast_keys = re.findall(r"BroadcastHashJoin \[(\w+)", physical_plan(df))
    assert set(broadcast_keys) <= {"_key_hash"}


def test_drill_down_does_not_shuffle_by_country(spark, small_shop):
    with settings(spark, LARGE_DATA_CONF):
        plan = physical_plan(QUERIES["adhoc_invoice_query"](spark, small_shop))
    assert "Join" not in plan and re.findall(
        r"Exchange hashpartitioning\((\w+)", plan
    ) == ["invoice_no"]
