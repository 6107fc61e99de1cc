"""Tests for multi-step pipelines: stored outputs, skipped steps, validation failures and restarts."""

import csv
import json
from dataclasses import replace
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import (
    assert_same_records,
    collect_records,
    spec_records,
    table,
    values,
    write_tables,
)
from tillstar.analyses.kpi import LABELS
from tillstar.dashboard import datasets
from tillstar.errors import ConstraintError, MissingInputError, TillstarError
from tillstar.plans import consolidate, extract, queries, report, results
from tillstar.plans.load import CLEAN_STAGING_VIEW, load, load_strictly
from tillstar.plans.runs import PipelineRun
from tillstar.plans.transform import transform
from tillstar.quality import constraints
from tillstar.rules import MAIN_RULES
from tillstar.schemas import STAR_TABLES, cast_decimals_to_double
from tillstar.sources.store import Store, Workspace
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.star import Star

RAW = [
    {},
    {},
    dict(_source_sheet="B"),
    dict(price=0),
    dict(invoice="2", customer_id=None, invoice_date="2021-04-02"),
]
RESULT_SPECS = {
    "top20_products": "top_products",
    "top15_countries": "top_countries",
    "revenue_monthly": "revenue_trend",
    "returns_monthly": "mart_returns_monthly",
    "customer_rfm": "rfm_segments",
}


@pytest.fixture(scope="module")
def raw(spark):
    return table(spark, "raw_sales", RAW)


@pytest.fixture(scope="module")
def star(spark, raw, tmp_path_factory):
    return transform(raw, Store(spark, tmp_path_factory.mktemp("star")))


@pytest.fixture(scope="module")
def published(spark, medium_shop, tmp_path_factory):
    return results.publish_analyses(
        Star.read(spark, medium_shop), Store(spark, tmp_path_factory.mktemp("results"))
    )


def get_single_file(version, name):
    (path,) = Path(urlparse(version.location(name)).path).glob("part-*")
    return path


def stop(*_):
    raise RuntimeError("stopped")


def steps(run):
    return [
        (timing["step"], timing["succeeded"])
        for timing in run.stored("timings").notes["steps"]
    ]


def test_extract_reuses_only_complete_snapshots(spark, store, monkeypatch):
    one_row_df = table(spark, "sheet_rows", [{}])
    two_rows_df = table(spark, "sheet_rows", [{}, {}])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(extract, "write_profile", stop)
        extract.extract(two_rows_df, store)
    with pytest.raises(MissingInputError, match="source is needed"):
        extract.extract(None, store)
    assert extract.extract(one_row_df, store).read("raw_sales").count() == 1
    assert extract.extract(two_rows_df, store).number == 1
    profile = json.loads(
        get_single_file(
            extract.extract(two_rows_df, store, force=True), "profile"
        ).read_text()
    )
    assert (
        profile["row_count"],
        profile["full_duplicates"],
        profile["columns"][0],
    ) == (2, 1, "invoice")


def test_transform_reports_dropped_rows_and_writes_valid_star_schema(star):
    drop_metrics = dict(duplicates_removed=1, dropped_share=0.4, lines_without_key=0)
    assert star.notes == dict(raw_rows=5, kept_rows=3, fact_rows=3, **drop_metrics)
    assert {name: dict(star.read(name).dtypes) for name in star.tables} == STAR_TABLES
    assert values(constraints.audit(Star.stored(star)), "violations") == [0] * 14


def test_steps_report_missing_input_by_name(spark, raw, tmp_path):
    run = PipelineRun(Workspace(spark, tmp_path))
    with pytest.raises(MissingInputError, match="raw_sales"):
        run.transform()
    with pytest.raises(MissingInputError, match="dim_date"):
        load(raw, run.stored("star"), run.warehouse)


def test_load_overwrites_previous_load(spark, raw, star, tmp_path):
    warehouse = Warehouse(Store(spark, tmp_path / "a folder's name"))
    counts = dict(
        dim_date=33, dim_country=1, dim_product=1, dim_customer=2, fact_sales=3
    )
    assert load(raw, star, warehouse, with_staging=False) == dict(counts, staging=0)
    with pytest.raises(MissingInputError, match="staging"):
        load_strictly(warehouse)
    assert load(raw, star, warehouse) == dict(counts, staging=5)
    assert values(warehouse.table("v_revenue_monthly"), "ym", "gross_revenue") == [
        ("2021-03", 4),
        ("2021-04", 2),
    ]

    assert load_strictly(warehouse) == dict(counts, fact_sales=2)
    assert values(warehouse.table("v_revenue_monthly"), "ym", "gross_revenue") == [
        ("2021-03", 2),
        ("2021-04", 2),
    ]
    assert values(spark.table(CLEAN_STAGING_VIEW), "invoice_no") == ["1001", "2"]
    assert (warehouse.table("staging").count(), warehouse.view_count()) == (5, 6)


def test_load_rejects_key_constraint_violations(spark, raw, star, store, tmp_path):
    tables = {name: star.read(name) for name in STAR_TABLES}
    tables["dim_product"] = tables["dim_product"].union(tables["dim_product"])
    tables["dim_date"] = tables["dim_date"].filter("month = 3")
    with store.rebuild() as invalid_star:
        invalid_star.write_all(tables)
    warehouse = Warehouse(Store(spark, tmp_path / "warehouse"))
    with pytest.raises(
        ConstraintError,
        match=r"orphan_date \(1\), unique_product_key \(1\), unique_stock_code",
    ):
        load(raw, invalid_star, warehouse)
    assert not warehouse.has_sales()


def test_load_rejects_fact_table_with_missing_rows(raw, star, store):
    with pytest.raises(MissingInputError, match="Files of fact_sales are gone"):
        load(raw, replace(star, notes={"fact_rows": 4}), Warehouse(store))


def test_load_never_drops_managed_table(spark, raw, star, store):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.dim_date")
    with pytest.raises(TillstarError, match="taken.dim_date"):
        load(raw, star, Warehouse(store, "taken"))
    assert spark.table("taken.dim_date").count() == 3


def test_kpis_are_published_as_json_object_and_labelled_csv(spark, store):
    version = results.publish_kpis(
        table(spark, "wh_sales", [dict(gross_amount=12.5)]), store
    )
    kpis = json.loads(get_single_file(version, results.KPI).read_text(encoding="utf-8"))
    assert list(kpis) == list(LABELS)
    assert (kpis["gross_revenue"], kpis["mom_growth_last"]) == (12.5, None)
    with get_single_file(version, "kpi_table").open(encoding="utf-8-sig") as csv_file:
        values_by_label = {
            row["label"]: row["value"] for row in csv.DictReader(csv_file)
        }
    assert (
        list(values_by_label) == list(LABELS.values())
        and values_by_label["Gross revenue"] == "12.50"
    )


def test_published_tables_match_query_specs(published, medium_shop):
    assert len(published.tables) == 14
    for name in published.tables.keys() - {"rfm_cluster_profile"}:
        actual_df = cast_decimals_to_double(published.read(name)).drop("cluster_name")
        assert_same_records(
            collect_records(actual_df),
            spec_records(RESULT_SPECS.get(name, name), medium_shop),
        )
    cluster_sizes_df = published.read("customer_rfm").groupBy("cluster_name").count()
    assert values(cluster_sizes_df) == values(
        published.read("rfm_cluster_profile"), "cluster_name", "customers"
    )


def test_report_contains_top_ten_of_each_ranking(spark, published, store, tmp_path):
    kpis = results.publish_kpis(
        table(spark, "wh_sales", [{}]), Store(spark, tmp_path / "kpis")
    )
    version = report.publish_findings(kpis, published, store)
    for name, ranking in report.TOP_TENS.items():
        assert values(version.read(name)) == values(published.read(ranking))[:10]


def test_refresh_replaces_sampled_snapshot_and_sums_large_amounts(spark, tmp_path):
    sheets_df = table(spark, "sheet_rows", [{}, dict(invoice="2", quantity=10**17)])
    run = PipelineRun(Workspace(spark, tmp_path))
    run.etl(sheets_df, rows_per_sheet=1)
    assert (
        run.warehouse.star().sales.count() == 1
        and run.extract(None, rows_per_sheet=1).number == 1
    )
    run.refresh(sheets_df)
    assert run.stored("snapshot").notes["sheet_rows"] == {"A": 2}
    assert values(run.warehouse.table("v_revenue_monthly"), "gross_revenue") == [
        2 * 10**17 + 2
    ]
    assert values(run.stored("kpis").read(results.KPI), "net_revenue") == [
        2 * 10**17 + 2
    ]


def test_month_name_overrides_apply_to_published_seasonality(spark, store, small_shop):
    rules = MAIN_RULES.with_overrides({"month_names": [*"JFMAMJJASOND"]})
    version = results.publish_analyses(
        Star.read(spark, small_shop), store, [results.time_tables], rules
    )
    assert values(version.read("seasonality_by_month"), "month", "month_name")[1] == (
        2,
        "F",
    )


def test_analysis_runs_from_existing_warehouse_without_reload(
    spark, raw, star, tmp_path
):
    warehouse = PipelineRun(Workspace(spark, tmp_path)).warehouse
    load(raw, star, warehouse)
    df = queries.loaded_warehouse_analyses(
        spark, str(tmp_path / "no source"), tmp_path, ["mart_cohort_retention"]
    )
    assert values(df) == [
        ("mart_cohort_retention", "2021-03-01+0", "active_customers", 1, None)
    ]
    assert warehouse.store.current().number == 1


def test_shops_with_overlapping_keys_are_isolated_and_reload_independently(
    spark, store, tmp_path
):
    def make_shop(name, *sales):
        return Star.read(
            spark,
            write_tables(
                tmp_path / name, wh_sales=sales, wh_countries=[{}], wh_customers=[{}]
            ),
        )

    consolidate.load_shop(
        store, "north", make_shop("old", dict(invoice_ts="2018-01-01"))
    )
    consolidate.load_shop(
        store,
        "south",
        make_shop("south", {}, dict(country_key=9, invoice_ts="2019-06-05")),
    )
    south_files = store.current().read("fact_sales", {201906}).inputFiles()
    consolidate.load_shop(store, "north", make_shop("new", {}))
    version = store.current()
    assert (
        set(south_files) < set(version.read("fact_sales").inputFiles())
        and version.read("dim_date").count() == 3
    )
    assert values(version.read("dim_country")) == [
        (1, "France", "Europe"),
        (2, "Unknown", "Other"),
    ]
    assert values(version.read("dim_customer"), "shop", "customer_key") == [
        ("north", 1),
        ("south", 1),
    ]
    assert values(consolidate.trade_by_market(version))[0] == (
        "all",
        "2019-06",
        "France",
        2,
        0,
        2,
        2,
        2,
    )


def test_dashboard_datasets_are_reused_until_stale(spark, store, tmp_path):
    dimensions = dict(wh_products=[{}], wh_countries=[{}], wh_customers=[{}])
    before, after = (
        Star.read(
            spark, write_tables(tmp_path / str(n), wh_sales=[{}] * n, **dimensions)
        )
        for n in (1, 2)
    )
    assert set(datasets.refresh(store, before).tables) == {
        "cube",
        "orders",
        "products",
        "customers",
    }
    assert values(datasets.refresh(store, after).read("cube"), "units") == [1]
    assert values(
        datasets.refresh(store, after, max_age_seconds=0).read("cube"), "units"
    ) == [2]
