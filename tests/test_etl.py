"""Tests for cleaning and star schema construction, using small inputs with hand-computed expected values."""

from datetime import UTC, date, datetime
from decimal import Decimal
from hashlib import sha1

import pytest

from tests.support import table, values, write_tables
from tillstar.etl import cleaning, dimensions, queries, strict
from tillstar.etl.fact import sales_fact
from tillstar.etl.staging import with_row_hash, merge_sheets, staging_rows
from tillstar.rules import MAIN_RULES, STRICT_RULES
from tillstar.sources.store import Workspace


def main_lines(spark, rows):
    return cleaning.clean_lines(table(spark, "raw_sales", rows))


def strict_lines(spark, rows):
    return strict.strict_lines(with_row_hash(table(spark, "sheet_rows", rows)))


def test_only_strict_rules_deduplicate_across_sheets(spark):
    rows = [dict(_source_sheet="A"), dict(_source_sheet="A"), dict(_source_sheet="B")]
    assert values(main_lines(spark, rows), "_source_sheet") == ["A", "B"]
    assert values(strict_lines(spark, rows), "row_id") == [1]


def test_deduplication_runs_after_trimming_and_before_rounding_and_country_mapping(
    spark,
):
    duplicate_rows = [dict(stock_code="a1"), dict(stock_code="\N{NO-BREAK SPACE}A1\t")]
    distinct_rows = [
        dict(price=1.2301),
        dict(price=1.2302),
        dict(country="EIRE"),
        dict(country="Ireland"),
    ]
    assert (
        main_lines(spark, duplicate_rows).count(),
        main_lines(spark, distinct_rows).count(),
    ) == (1, 4)


def test_quantity_sign_must_match_invoice_type(spark):
    rows = [
        dict(invoice=invoice, quantity=quantity)
        for invoice in (" c1", "1", None)
        for quantity in (-1, 0, 1)
    ]
    valid_rows = values(main_lines(spark, rows), "invoice", "quantity", "is_return")
    assert valid_rows == [(None, 1, 0), ("1", 1, 0), ("c1", -1, 1)]


def test_strict_gross_amount_uses_unrounded_price(spark):
    rows = [
        dict(quantity=100, price=1.2345),
        dict(quantity=3, price=0.001),
        dict(quantity=1, price=0.125),
    ]
    dimension_dfs = (
        table(spark, "wh_customers", []),
        table(spark, "wh_products", [dict(stock_code="20001")]),
        table(spark, "wh_countries", [{}]),
    )

    def get_amounts(df):
        return [
            tuple(map(str, row))
            for row in values(
                sales_fact(df, *dimension_dfs), "unit_price", "gross_amount"
            )
        ]

    assert get_amounts(main_lines(spark, rows)) == [
        ("0.00", "0.00"),
        ("0.13", "0.13"),
        ("1.23", "123.00"),
    ]
    assert get_amounts(strict_lines(spark, rows)) == [
        ("0.00", "0.00"),
        ("0.13", "0.13"),
        ("1.23", "123.45"),
    ]
    max_values_df = main_lines(spark, [dict(quantity=2**63 - 1, price="99999999.9999")])
    assert get_amounts(max_values_df) == [("100000000.00", f"{(2**63 - 1) * 10**8}.00")]


def test_null_country_defaults_to_unknown_only_under_main_rules(spark):
    rows = [
        dict(country=country, invoice=n)
        for n, country in enumerate([None, "", "EIRE", " USA ", "usa"])
    ]
    assert values(main_lines(spark, rows), "country_name") == [
        "Ireland",
        "United States",
        "Unknown",
        "Unknown",
        "usa",
    ]
    assert values(strict_lines(spark, rows), "country_name") == [
        None,
        "Ireland",
        "United States",
        "Unknown",
        "usa",
    ]


def test_strict_rules_accept_only_plain_decimal_notation(spark):
    # Synthetic cells, each with a single formatting defect.
    invalid = [
        dict(quantity="+3"),
        dict(quantity="3\n"),
        dict(price="1e-3"),
        dict(price=".5"),
        dict(price="0.00004"),
    ]
    accepted = [
        dict(customer_id=" 7.5 "),
        dict(customer_id="walk-in"),
        dict(price="0.00005"),
    ]
    lines_df = strict_lines(spark, invalid + accepted)
    assert values(lines_df, "customer_id", "price") == [
        (None, 2),
        (7, Decimal("0.0001")),
        (8, 2),
    ]


def test_product_description_is_most_frequent_or_alphabetically_first_by_rule_set(
    spark,
):
    texts = {
        "X1": ["B", "B", "A", "A", None, None, None],
        "Y1": ["B", "B", "A"],
        "A1": [None],
    }
    rows = [
        dict(invoice=n, stock_code=code, description=text)
        for code in texts
        for n, text in enumerate(texts[code])
    ]
    columns = ("product_key", "stock_code", "description")
    main_df = dimensions.product_dimension(main_lines(spark, rows))
    strict_df = strict.strict_product_dimension(strict_lines(spark, rows))
    assert values(main_df, *columns) == [(1, "A1", ""), (2, "X1", "A"), (3, "Y1", "B")]
    assert values(strict_df, *columns) == [
        (1, "X1", "A"),
        (2, "Y1", "A"),
        (3, "A1", ""),
    ]


def test_both_rule_sets_classify_by_code_and_first_keyword(spark):
    expected = [
        ("85123A", "GIFT TAG", "GIFT & STATIONERY", "GIFT & STATIONERY"),
        ("85124", "lunch box card", "STORAGE", "STORAGE"),
        ("85125", "ÉTAGÈRE", "OTHER", "GIFT & STATIONERY"),
        ("A1", "TAGLINE", "OTHER", "GIFT & STATIONERY"),
        ("ABC", "MUG", "SERVICE", "KITCHEN"),
        ("POST", "BOX", "SERVICE", "SERVICE"),
    ]
    products_df = table(
        spark,
        "raw_sales",
        [dict(stock_code=code, description=text) for code, text, *_ in expected],
    )
    main_df = dimensions.classify_products(products_df).withColumnRenamed(
        "category", "main"
    )
    classified_df = dimensions.classify_products(main_df, STRICT_RULES)
    assert (
        values(classified_df, "stock_code", "description", "main", "category")
        == expected
    )


def test_rules_can_be_overridden(spark):
    rules = MAIN_RULES.with_overrides(
        {"category_patterns": {"CHEF'S": r"\bMUG\b"}, "country_aliases": {}}
    )
    lines_df = cleaning.clean_lines(
        table(spark, "raw_sales", [dict(country="EIRE")]), rules
    )
    assert values(
        dimensions.classify_products(lines_df, rules), "category", "country_name"
    ) == [("CHEF'S", "EIRE")]
    with pytest.raises(ValueError, match="colours"):
        MAIN_RULES.with_overrides({"colours": []})


def test_customer_dimension_uses_latest_country_and_counts_returns(spark):
    rows = [
        dict(invoice="1", invoice_date="2021-01-01 09:00:00", country="Austria"),
        dict(
            invoice="C2",
            invoice_date="2021-02-01 09:00:00",
            country="Spain",
            quantity=-1,
        ),
        dict(invoice=None, invoice_date="2021-02-01 09:00:00", country="Malta"),
        dict(customer_id=None),
    ]
    assert values(dimensions.customer_dimension(main_lines(spark, rows))) == [
        (-1, None, 1, "Unknown", None, None, 0),
        (1, 7, 0, "Malta", date(2021, 1, 1), date(2021, 2, 1), 2),
    ]


def test_date_dimension_is_contiguous_and_uses_iso_weeks(spark):
    lines_df = table(
        spark,
        "raw_sales",
        [dict(invoice_date="2010-01-01 23:00:00"), dict(invoice_date="2010-01-04")],
    )
    assert values(
        dimensions.date_dimension(lines_df),
        "date_key",
        "week_iso",
        "day_of_week",
        "is_weekend",
    ) == [
        (20100101, 53, 5, 0),
        (20100102, 53, 6, 1),
        (20100103, 53, 7, 1),
        (20100104, 1, 1, 0),
    ]


def test_every_dropped_row_is_quarantined_with_its_reason(spark, tmp_path):
    rows = [
        {},
        {},
        {},
        dict(price=None),
        dict(price=None),
        dict(price=0, quantity=0),
        dict(quantity=-1),
    ]
    counts_df = queries.cleaning_loss(
        spark, write_tables(tmp_path / "in", raw_sales=rows), tmp_path / "out"
    )
    quarantine_df = (
        Workspace(spark, tmp_path / "out")
        .store("cleaning")
        .current()
        .read("quarantine")
    )
    assert values(quarantine_df, "outcome") == [
        "bad_price",
        "bad_quantity",
        *["duplicate"] * 3,
        "missing_value",
    ]
    assert ("kept", 1, 14.3) in values(
        counts_df, "outcome", "row_count", "pct_of_sheet"
    )


def test_staging_adds_row_hash_and_shared_load_timestamp_truncated_to_seconds(spark):
    started_at = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    staged_df = staging_rows(
        table(spark, "raw_sales", [dict(description="É|", country=None)] * 2)
    )
    (loaded_at, row_hash), second_row = values(staged_df, "_loaded_at", "_row_hash")
    assert second_row == (loaded_at, row_hash)
    assert (
        started_at <= loaded_at <= datetime.now(UTC).replace(tzinfo=None)
        and loaded_at.microsecond == 0
    )
    assert (
        row_hash
        == sha1("1001|20001|É||1|2021-03-01 10:00:00|2.0000|7|".encode()).hexdigest()
    )


@pytest.mark.parametrize("order", ["AB", "BABA"])
def test_merge_sheets_is_order_independent_and_idempotent(spark, store, order):
    sheets = {
        "A": [dict(row_id=1, country=None), dict(row_id=9, invoice="2")],
        "B": [
            dict(row_id=5, country=""),
            dict(row_id=6, invoice="2"),
            dict(row_id=7, invoice="3"),
        ],
    }
    for name in order:
        merge_sheets(
            store,
            table(
                spark,
                "sheet_rows",
                [dict(row, _source_sheet=name) for row in sheets[name]],
            ),
        )
    merged = values(
        store.current().read("staging"), "row_id", "_source_sheet", "country"
    )
    assert merged == [(1, "A", None), (6, "B", "France"), (7, "B", "France")]
