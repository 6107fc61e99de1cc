"""Tests for data quality checks, using handcrafted invalid rows."""

import pytest

from tests.support import table, values, write_tables
from tillstar.quality import constraints, queries, sheets
from tillstar.sources.store import Workspace


@pytest.mark.parametrize(
    ("keys", "repeated"),
    [
        (range(-70, 130), 0),
        ([63, 127, -1, 2**62], 0),
        ([5, 5, 5, 69, -3, -3], 2),
        ([None, None, 1], 0),
        ([], 0),
    ],
)
def test_each_duplicate_serial_key_is_counted_once(spark, keys, repeated):
    sales_df = table(spark, "wh_sales", [dict(sales_key=key) for key in keys])
    assert values(constraints.check_unique_serial(sales_df, "sales_key")) == [
        ("unique_sales_key", len(keys), repeated)
    ]


def test_duplicate_across_three_sheets_is_counted_for_each_pair(spark):
    rows = [dict(_source_sheet=name) for name in "AABC"] + [
        dict(invoice="2", _source_sheet=name) for name in "BCC"
    ]
    overlaps_df = sheets.find_cross_sheet_duplicates(
        table(spark, "sheet_rows", [*rows, dict(invoice="3")])
    )
    assert values(overlaps_df) == [
        ("A", "B", 1, 2, 1),
        ("A", "C", 1, 2, 1),
        ("B", "C", 2, 2, 3),
    ]


def test_validation_accepts_boundary_values_and_quarantines_out_of_range_rows(
    spark, tmp_path
):
    valid_rows = [
        dict(invoice="🌿" * 32),
        dict(quantity=-(2**31)),
        dict(quantity=10**6, price="9999.9999"),
    ]
    invalid_rows = [
        dict(invoice=" " * 33, price=None),
        dict(quantity=2**31),
        dict(quantity=-(10**6), price=10**4),
    ]
    input_dir = write_tables(tmp_path / "in", daily_feed=valid_rows + invalid_rows)
    quarantined_df = queries.feed_schema_validation(spark, input_dir, tmp_path / "out")
    accepted_df = (
        Workspace(spark, tmp_path / "out")
        .store("validated_feed")
        .current()
        .read("accepted")
    )
    assert values(quarantined_df, "reasons") == [
        "amount_range",
        "null_price,long_invoice",
        "quantity_range",
    ]
    assert values(accepted_df) == values(table(spark, "daily_feed", valid_rows))


def test_feed_key_lookup_uses_smallest_key_and_quarantines_unmatched_rows(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in",
        daily_feed=[
            {},
            dict(customer_id=8),
            dict(customer_id=None),
            dict(stock_code="X1", country="Peru"),
        ],
        wh_customers=[
            dict(customer_key=5, customer_id=7),
            dict(customer_key=3, customer_id=7),
        ],
        wh_products=[dict(product_key=9, stock_code="20001")],
        wh_countries=[dict(country_key=4)],
    )
    counts_df = queries.feed_key_lookup(spark, input_dir, tmp_path / "out")
    version = Workspace(spark, tmp_path / "out").store("keyed_feed").current()
    keys = values(
        version.read("keyed"), "customer_key", "date_key", "product_key", "country_key"
    )
    assert keys == [(customer_key, 20210301, 9, 4) for customer_key in (-1, -1, 3)]
    assert values(version.read("dropped"), "stock_code") == ["X1"]
    assert values(counts_df.drop("_loaded_at")) == [(4, 1, 1, 1, 3, 1, 1)]
