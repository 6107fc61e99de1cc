"""Test that duplicate lines are counted exactly while partition sizes stay bounded."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_records,
    physical_plan,
    collect_records,
    settings,
    spec_records,
    table,
    write_tables,
)
from tillstar.etl import cleaning
from tillstar.incremental.nightly import init_warehouse
from tillstar.operators import reshape
from tillstar.quality import profile
from tillstar.registry import QUERIES
from tillstar.sources.inputs import read_table
from tillstar.sources.store import Workspace
from tillstar.specs import has_spec
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.star import Star

SHARE = 50


def generate_distinct_lines(count):
    return [
        dict(
            invoice=f"{n // 2}",
            quantity=n + 1,
            invoice_date=f"2021-03-01 10:{n // 120:02d}:{n // 2 % 60:02d}",
        )
        for n in range(count)
    ]


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def aggregates_before_shuffles(df):
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*\n\W*(\w+)", physical_plan(df)
    )
    return [operator.endswith("Aggregate") for operator in shuffle_inputs]


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(reshape, "ROWS_PER_TASK", SHARE)
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.mark.parametrize(
    ("rows", "combines"),
    [
        (generate_distinct_lines(200) + generate_distinct_lines(20), [False]),
        (generate_distinct_lines(2000) + generate_distinct_lines(20), [False]),
        (
            [
                dict(quantity=n % 990, invoice_date=None, description=None)
                for n in range(1000)
            ],
            [False],
        ),
        (generate_distinct_lines(1000) + [dict(customer_id=None)] * 500, [False, True]),
    ],
    ids=["few lines", "many lines", "no times", "one hot line"],
)
def test_duplicate_counts_are_exact_with_bounded_partition_size(
    spark, small_tasks, rows, combines
):
    lines = table(spark, "raw_sales", rows)
    line_counts = reshape.with_copies(lines, "invoice_date")
    assert aggregates_before_shuffles(line_counts) == combines
    assert max_partition_rows(line_counts) <= 2 * SHARE
    expected = Counter(
        (*line, count) for line, count in Counter(lines.collect()).items()
    )
    assert Counter(map(tuple, line_counts.collect())) == expected


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_loss",
        "load_warehouse",
        "raw_profile",
        "shop_consolidation",
        "transform_star",
        "clean_invoice_lines",
        "build_dim_product",
    ],
)
def test_jobs_deduplicate_in_bounded_partitions_without_map_side_aggregation(
    spark, small_tasks, monkeypatch, tmp_path, name
):
    captured_dfs = []

    def with_copies_spy(*args):
        captured_dfs.append(reshape.with_copies(*args))
        return captured_dfs[-1]

    for module in (cleaning, profile):
        monkeypatch.setattr(module, "with_copies", with_copies_spy)
    data_dir = write_tables(
        tmp_path, raw_sales=generate_distinct_lines(1000) + generate_distinct_lines(20)
    )
    result = collect_records(QUERIES[name](spark, data_dir))
    if has_spec(name):
        assert_same_records(result, spec_records(name, data_dir))
    (lines,) = captured_dfs
    assert aggregates_before_shuffles(lines) == [False]
    assert max_partition_rows(lines) <= 2 * SHARE and lines.count() == 1000


def load_given_star(spark, shop, output_dir):
    init_warehouse(
        Warehouse(Workspace(spark, output_dir).store("warehouse")),
        Star.read(spark, shop),
    )


@pytest.mark.parametrize(
    "load", [QUERIES["load_warehouse"], QUERIES["strict_star_load"], load_given_star]
)
def test_large_fact_table_is_sorted_with_bounded_partition_size(
    spark, small_tasks, tmp_path, load
):
    large_invoice = [
        dict(invoice="9000", quantity=n + 1, invoice_date="2021-03-02 10:00:00")
        for n in range(400)
    ]
    rows = generate_distinct_lines(800) + large_invoice
    sales = [
        dict(invoice_no=row["invoice"], invoice_ts=row["invoice_date"])
        for row in reversed(rows)
    ]
    load(
        spark,
        write_tables(tmp_path / "in", raw_sales=rows, sheet_rows=rows, wh_sales=sales),
        tmp_path / "out",
    )
    fact = read_table(spark, str(tmp_path / "out"), "wh_sales")
    lines_by_file = defaultdict(list)
    for file, *line in fact.select(
        F.input_file_name(), "invoice_ts", "invoice_no", "sales_key"
    ).collect():
        lines_by_file[file].append(tuple(line))
    # All lines fall in the same month partition, so each task writes one file.
    assert max(map(len, lines_by_file.values())) <= 2 * SHARE
    written_lines = [line for lines in sorted(lines_by_file.values()) for line in lines]
    assert written_lines == sorted(set(written_lines)) and len(written_lines) == 1200


def test_market_products_are_shuffled_before_distinct_count(
    spark, small_tasks, tmp_path
):
    sales = [dict(product_key=n % 300) for n in range(600)] + [
        dict(product_key=900, country_key=2, is_return=1)
    ]
    data_dir = write_tables(tmp_path, wh_sales=sales, wh_countries=[{}])
    report = QUERIES["shop_consolidation"](spark, data_dir)
    assert re.search(r"Exchange hashpartitioning\(_key#", physical_plan(report))
    assert not re.search("Expand.*product_key", physical_plan(report))
    assert_same_records(
        collect_records(report), spec_records("shop_consolidation", data_dir)
    )


def test_cleaning_large_table_keeps_each_invoice_in_one_partition(spark, small_tasks):
    lines = cleaning.classify_lines(
        table(spark, "raw_sales", generate_distinct_lines(1000))
    )
    assert lines.select("invoice", F.spark_partition_id()).distinct().count() == 500
