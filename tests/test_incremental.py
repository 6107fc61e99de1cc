"""Tests that incremental loads produce the same tables when deliveries arrive individually, late or more than once."""

from datetime import date

import pytest

from tests.awkward_shop import DELIVERIES, write_edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_records,
    collect_records,
    settings,
    spec_records,
    corrupt_files,
    table,
    values,
    write_tables,
)
from tillstar.incremental import (
    dimensions,
    fact,
    history,
    invoices,
    ledger,
    monthly,
    nightly,
    queries,
)
from tillstar.quality import constraints
from tillstar.schemas import cast_decimals_to_double
from tillstar.sources.inputs import read_table
from tillstar.sources.store import Store
from tillstar.warehouse.catalog import FACT, Warehouse
from tillstar.warehouse.star import Star


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("shop"), seed=2)


def test_merge_deliveries_is_order_independent_and_idempotent(spark, store, shop):
    feed = read_table(spark, shop, "daily_feed")
    fact.init_working_copy(store, Star.read(spark, shop))
    for batch in (
        feed.filter(f"_loaded_at = '{DELIVERIES[2]}'"),
        feed.filter(f"_loaded_at = '{DELIVERIES[0]}'"),
        feed,
    ):
        fact.merge_deliveries(store, batch)
    merged_df = cast_decimals_to_double(store.current().read("lines"))
    assert_same_records(
        collect_records(merged_df), spec_records("fact_incremental_merge", shop)
    )
    assert store.current().read("deliveries").count() == len(DELIVERIES)


def test_merge_is_atomic_and_rewrites_only_affected_partitions(
    spark, store, tmp_path, monkeypatch
):
    sales = [
        dict(invoice_no=str(month), invoice_ts=f"2021-0{month}-01")
        for month in (1, 2, 3)
    ]
    fact.init_working_copy(
        store, Star.read(spark, write_tables(tmp_path / "in", wh_sales=sales))
    )
    january_files = store.current().read("lines", {202101}).inputFiles()
    feed = table(
        spark,
        "daily_feed",
        [
            dict(invoice="2", quantity=0),
            dict(invoice=" 3", quantity=5),
            dict(invoice=""),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(invoices, "months_of", lambda *_: 1 / 0)
        fact.merge_deliveries(store, feed)
    assert values(store.current().read("lines"), "invoice_no") == ["1", "2", "3"]
    fact.merge_deliveries(store, feed)
    assert values(store.current().read("lines"), "invoice_no", "quantity") == [
        ("1", 1),
        ("3", 5),
    ]
    assert store.current().read("lines", {202101}).inputFiles() == january_files


def test_nightly_merges_preserve_warehouse_integrity(spark, store, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        wh_sales=[
            dict(invoice_ts="2021-01-31"),
            dict(invoice_no="2", invoice_ts="2021-02-01", customer_key=2),
        ],
        wh_customers=[{}, {}, dict(customer_key=-1, customer_id=None, is_guest=1)],
        wh_products=[{}],
        wh_countries=[{}],
    )
    first_batch = [
        dict(invoice="2", quantity=0),
        dict(stock_code="Z1", description="LAMP", country="USA"),
    ]
    second_batch = [
        dict(invoice="3", customer_id=101, stock_code="A1", _loaded_at="2021-03-03")
    ]
    warehouse = Warehouse(store)
    nightly.init_warehouse(warehouse, Star.read(spark, input_dir))
    for feed in (first_batch, first_batch + second_batch):
        nightly.merge_into_warehouse(warehouse, table(spark, "daily_feed", feed))

    assert values(constraints.audit(warehouse.star()), "violations") == [0] * 14
    assert values(warehouse.table("v_revenue_monthly"), "ym", "gross_revenue") == [
        ("2021-01", 1),
        ("2021-03", 4),
    ]
    assert values(warehouse.table("dim_product"), "product_key", "stock_code") == [
        (1, "P1"),
        (2, "Z1"),
        (3, "A1"),
    ]
    assert values(warehouse.table("dim_country"))[1] == (2, "United States", "World")
    assert warehouse.table("dim_date").count() == 30
    assert values(
        warehouse.table("dim_customer"),
        "customer_key",
        "last_order_date",
        "orders_count",
    ) == [
        (-1, None, 0),
        (1, date(2021, 3, 1), 2),
        (2, None, 0),
        (3, date(2021, 3, 1), 1),
    ]


def test_mart_refresh_moves_redated_invoice_and_skips_unaffected_partitions(
    spark, store
):
    sales_df = table(
        spark,
        "wh_sales",
        [dict(invoice_ts="2021-01-01"), dict(invoice_no="2", invoice_ts="2021-03-05")],
    )
    first_batch = [
        dict(invoice_date="2021-02-28"),
        dict(invoice="2", invoice_date="2020-12-01"),
    ]
    corrected_row = dict(invoice_date="2021-03-01", _loaded_at="2021-03-09")
    monthly.init_mart(store, sales_df)
    january_files = store.current().read("mart", {202101}).inputFiles()
    monthly.refresh_mart(store, table(spark, "daily_feed", first_batch))
    december_files = store.current().read("mart", {202012}).inputFiles()
    monthly.refresh_mart(
        store, table(spark, "daily_feed", [*first_batch, corrected_row])
    )
    mart = store.current().read("mart")
    assert values(mart, "ym", "gross_revenue", "refreshed") == [
        ("2020-12", 2, 1),
        ("2021-01", 1, 0),
        ("2021-03", 2, 1),
    ]
    assert {*december_files, *january_files} < set(mart.inputFiles())


@pytest.mark.parametrize(
    "query",
    [
        queries.customer_dim_upsert,
        queries.product_dim_upsert,
        queries.customer_country_history,
    ],
)
def test_dimension_loads_are_idempotent(spark, shop, tmp_path, query):
    query(spark, shop, tmp_path)
    assert_same_records(
        collect_records(query(spark, shop, tmp_path)),
        spec_records(query.__name__, shop),
    )


def test_surrogate_keys_are_stable_when_new_stock_codes_sort_earlier(spark, store):
    dimensions.init_products(
        store, table(spark, "wh_products", [dict(product_key=40, stock_code="M1")])
    )
    feed = [
        dict(stock_code="Z1", description="LAMP"),
        dict(stock_code="A1"),
        dict(stock_code="m1", description="BOX"),
    ]
    for batch in (feed[:1], feed):
        dimensions.upsert_products(store, table(spark, "daily_feed", batch))
    assert values(dimensions.current_products(store.current())) == [
        (40, "M1", "BOX", "KITCHEN", 0, "updated"),
        (41, "Z1", "LAMP", "LIGHTING", 0, "inserted"),
        (42, "A1", "MUG", "KITCHEN", 0, "inserted"),
    ]


def test_product_upsert_uses_most_frequent_description_across_deliveries(spark, store):
    dimensions.init_products(
        store,
        table(spark, "wh_products", [dict(stock_code="20001", description="CUP")]),
    )
    for day, (name, line_count, expected) in enumerate(
        [("JUG", 2, "JUG"), ("CUP", 1, "JUG"), ("CUP", 2, "CUP")], 1
    ):
        feed = [
            dict(description=name, quantity=n + 1, _loaded_at=f"2021-03-0{day}")
            for n in range(line_count)
        ]
        dimensions.upsert_products(store, table(spark, "daily_feed", feed))
        (actual,) = values(
            dimensions.current_products(store.current()), "description", "change"
        )
        assert actual == (expected, "unchanged" if expected == "CUP" else "updated")


def test_late_arriving_rows_split_and_merge_validity_periods(spark, store):
    sales_df = table(
        spark,
        "wh_sales",
        [dict(invoice_ts="2019-01-01"), dict(invoice_ts="2019-03-01")],
    )
    history.init_history(
        store,
        sales_df,
        table(spark, "wh_customers", [{}]),
        table(spark, "wh_countries", [{}]),
    )

    def merge_and_read_history(country, timestamp):
        row = dict(customer_id=101, country=country, invoice_date=timestamp)
        history.merge_history(store, table(spark, "daily_feed", [row]))
        return values(history.HISTORY.read(store.current()).drop("customer_id"))

    assert merge_and_read_history("EIRE", "2019-02-01 09:00:00") == [
        (1, "France", date(2019, 1, 1), date(2019, 2, 1), 0),
        (2, "Ireland", date(2019, 2, 1), date(2019, 3, 1), 0),
        (3, "France", date(2019, 3, 1), None, 1),
    ]
    assert merge_and_read_history("France", "2019-02-01 17:00:00") == [
        (1, "France", date(2019, 1, 1), None, 1)
    ]


@pytest.mark.parametrize("offered", ["all rows so far", "only the new rows"])
def test_partial_deliveries_produce_same_result_as_complete_deliveries(
    spark, store, shop, offered
):
    feed = read_table(spark, shop, "daily_feed")
    is_early = f"pmod(xxhash64(*), 2) = 0 AND _loaded_at <> '{DELIVERIES[1]}'"
    ledger.init_ledger(store, read_table(spark, shop, "wh_sales"))
    for predicate in (
        is_early,
        "true" if offered == "all rows so far" else f"NOT ({is_early})",
        is_early,
    ):
        ledger.merge_and_reconcile(store, feed.filter(predicate))
    snapshot = store.current()
    ledger_df = cast_decimals_to_double(snapshot.read(ledger.LEDGER))
    assert_same_records(
        collect_records(ledger_df), spec_records("delivery_reconciliation", shop)
    )
    lines_df = cast_decimals_to_double(snapshot.read(fact.LINES))
    expected = [
        {name: row[name] for name in lines_df.columns}
        for row in spec_records("fact_incremental_merge", shop)
    ]
    assert_same_records(collect_records(lines_df), expected)
    assert ledger.compute_imbalance(snapshot) == (0, 0)


def test_ledger_reconciles_every_row_and_reports_fact_table_mismatch(
    spark, store, caplog
):
    ledger.init_ledger(
        store,
        table(
            spark,
            "wh_sales",
            [dict(gross_amount=10), dict(invoice_no="2", gross_amount=5)],
        ),
    )
    batch = [
        dict(invoice="1"),
        dict(invoice=" 1"),
        dict(invoice="1", price=0),
        dict(invoice=" "),
        dict(invoice=None),
    ]
    feed = table(
        spark,
        "daily_feed",
        [*batch, dict(invoice="1", quantity=0, _loaded_at="2021-03-03")],
    )
    ledger.merge_and_reconcile(store, feed)
    ledger_rows = [row[1:] for row in values(store.current().read(ledger.LEDGER))]
    assert ledger_rows == [
        (5, 2, 1, 1, 1, 1, 2, 10, 2, 7),
        (1, 0, 0, 1, 0, 1, 0, 2, 1, 5),
    ]
    with store.update() as transaction:
        transaction.forget(fact.LINES, transaction.folders(fact.LINES))
    ledger.merge_and_reconcile(store, feed)
    assert (
        store.current().notes["unexplained_rows"] == -1
        and "by -1 rows and -5.00" in caplog.text
    )


def test_merge_avoids_reusing_orphaned_keys_and_updates_customer_country(
    spark, store, tmp_path
):
    orphan_sale = dict(
        invoice_no="9", customer_key=3, product_key=2, country_key=2, gross_amount=900
    )
    later_sale = dict(invoice_no="2", customer_key=2, invoice_ts="2022-01-01")
    dimension_rows = dict(wh_customers=[{}, {}], wh_products=[{}], wh_countries=[{}])
    input_dir = write_tables(
        tmp_path / "in", wh_sales=[{}, later_sale, orphan_sale], **dimension_rows
    )
    warehouse = Warehouse(store)
    nightly.init_warehouse(warehouse, Star.read(spark, input_dir))
    feed = [
        dict(invoice=f"N{customer}", customer_id=customer, country="Spain")
        for customer in (7, 101, 102)
    ]
    nightly.merge_into_warehouse(warehouse, table(spark, "daily_feed", feed))
    assert values(warehouse.table("v_top_products"), "product_key", "revenue") == [
        (1, 2),
        (3, 6),
    ]
    assert values(warehouse.table("v_sales_by_country"), "country_key", "revenue") == [
        (1, 2),
        (3, 6),
    ]
    customers = values(
        warehouse.table("v_customer_rfm"), "customer_key", "country", "monetary"
    )
    assert customers == [(1, "Spain", 3), (2, "France", 3), (4, "Spain", 2)]


def test_subsequent_merge_prunes_partitions_and_never_drops_fact_table(
    spark, store, tmp_path, monkeypatch
):
    sales = [
        dict(invoice_no=str(month), invoice_ts=f"2020-0{month}-01")
        for month in (1, 2, 3)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        wh_sales=sales,
        wh_customers=[{}],
        wh_products=[{}],
        wh_countries=[{}],
    )
    warehouse = Warehouse(store)
    statements = []
    original_sql = spark.sql
    nightly.init_warehouse(warehouse, Star.read(spark, input_dir))
    nightly.merge_into_warehouse(warehouse, table(spark, "daily_feed", [{}]))
    corrupt_files(store.current().read(FACT, {202001, 202103}).inputFiles())
    second_batch = [
        dict(invoice="3", quantity=0),
        dict(invoice="2", customer_id=101, invoice_date="2020-02-09"),
    ]
    monkeypatch.setattr(
        spark,
        "sql",
        lambda sql, **kwargs: statements.append(sql) or original_sql(sql, **kwargs),
    )
    with settings(spark, LARGE_DATA_CONF):
        feed = table(
            spark,
            "daily_feed",
            [dict(row, _loaded_at="2021-03-09") for row in second_batch],
        )
        nightly.merge_into_warehouse(warehouse, feed)
    affected_df = warehouse.table(FACT).filter("month_key IN (202002, 202003)")
    assert values(affected_df, "invoice_no", "unit_price") == [("2", 2)]
    assert values(warehouse.table("dim_customer"))[0][4:] == (
        date(2020, 1, 1),
        date(2020, 2, 9),
        2,
    )
    assert not [sql for sql in statements if "DROP TABLE" in sql or "202001" in sql]


def test_intermediate_month_of_redated_invoice_is_not_marked_refreshed(spark, tmp_path):
    sales_df = table(spark, "wh_sales", [dict(invoice_ts="2021-01-01")])
    deliveries = [
        dict(invoice_date="2021-01-20"),
        dict(invoice_date="2021-02-20", _loaded_at="2021-03-09"),
    ]
    for name, feeds in {
        "singly": [deliveries[:1], deliveries[1:]],
        "together": [deliveries],
    }.items():
        store = Store(spark, tmp_path / name)
        monthly.init_mart(store, sales_df)
        for feed in feeds:
            monthly.refresh_mart(store, table(spark, "daily_feed", feed))
        mart_rows = values(
            store.current().read("mart"), "ym", "gross_revenue", "refreshed"
        )
        assert mart_rows == [("2021-01", 1, 0), ("2021-02", 2, 1)]


def test_customer_upsert_preserves_history_across_batches(spark, store, shop):
    feed = read_table(spark, shop, "daily_feed")
    dimensions.init_customers(
        store,
        read_table(spark, shop, "wh_customers"),
        read_table(spark, shop, "wh_sales"),
    )
    for predicate in (
        f"_loaded_at > '{DELIVERIES[1]}'",
        f"_loaded_at <= '{DELIVERIES[1]}'",
    ):
        dimensions.upsert_customers(store, feed.filter(predicate))

    def mask_new_keys(rows):
        return [dict(row, customer_key=None) if row["is_new"] else row for row in rows]

    actual = collect_records(dimensions.current_customers(store.current()))
    expected = spec_records("customer_dim_upsert", shop)
    assert_same_records(mask_new_keys(actual), mask_new_keys(expected))


def test_invoice_lookup_reads_only_partitions_for_requested_invoices_and_dates(
    spark, tmp_path
):
    sales = {
        "2020-01-31": "A",
        "2020-02-01": "A",
        "2020-03-01": "a",
        "2020-04-01": "B",
        "2020-04-02": "C",
    }
    input_dir = write_tables(
        tmp_path / "in",
        wh_sales=[dict(invoice_no=inv, invoice_ts=ts) for ts, inv in sales.items()],
    )
    assert not queries.invoice_lookup(spark, input_dir, tmp_path / "out").collect()
    march_df = (
        Store(spark, tmp_path / "out" / "indexed_warehouse")
        .current()
        .read(FACT, {202003})
    )
    corrupt_files([*march_df.inputFiles(), f"{input_dir}/wh_sales.parquet"])
    result_df = queries.invoice_lookup(
        spark,
        input_dir,
        tmp_path / "out",
        ["A", " A", "?"],
        date(2020, 4, 1),
        date(2020, 4, 1),
    )
    assert values(result_df, "request", "ym") == [
        ("invoices", "2020-01"),
        ("invoices", "2020-02"),
        ("period", "2020-04"),
    ]
