"""Tests comparing the shared SQL expressions with Python's exact arithmetic and string handling."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from math import floor

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import table, values
from tillstar.functions import alias_exprs
from tillstar.functions.exact import floor_log2, rounded_ratio
from tillstar.functions.text import WHITE_SPACE, strip
from tillstar.operators.reshape import literal_rows
from tillstar.sources.sheets import type_cells

few_large_examples = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)
amounts = st.decimals(-(10**18), 10**18, places=2) | st.decimals(-10, 10, places=2)


def round_half_up(value, places):
    magnitude = floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(magnitude if value > 0 else -magnitude, 10**places)


@few_large_examples
@given(st.lists(st.tuples(amounts, amounts), min_size=50))
@example(
    [
        (1, 8),
        (-1, 8),
        (1, -8),
        (1, 200000),
        (5, 0),
        (Decimal("1249999999999999999.99"), 10**19),
    ]
)
def test_ratios_round_exactly(spark, pairs):
    df = literal_rows(
        spark,
        [(str(a), str(b)) for a, b in pairs],
        {"a": "decimal(38,2)", "b": "decimal(38,2)"},
    )
    for a, b, ratio_2dp, ratio_5dp in df.select(
        "*",
        *alias_exprs(two=rounded_ratio("a", "b", 2), five=rounded_ratio("a", "b", 5)),
    ).collect():
        expected = [
            round_half_up(Fraction(a) / Fraction(b), places) if b else None
            for places in (2, 5)
        ]
        assert [ratio_2dp, ratio_5dp] == expected


def test_floor_log2_is_exact_at_powers_of_two(spark):
    expected = {
        "0.01": -7,
        "0.12": -4,
        "0.13": -3,
        "0.25": -2,
        "0.99": -1,
        "1": 0,
        "7.99": 2,
        "8": 3,
    }
    expected |= {str(2**55 - 1): 54, str(2**55): 55}
    df = literal_rows(spark, expected.items(), {"x": "decimal(23,2)", "k": "int"})
    assert values(df.filter(f"k <> {floor_log2('x')}")) == []


def test_whitespace_matches_python_except_separator_control_characters():
    assert set(WHITE_SPACE) == {
        chr(code) for code in range(0x3100) if chr(code).isspace()
    } - set("\x1c\x1d\x1e\x1f")


@few_large_examples
@given(st.lists(st.text(WHITE_SPACE + "a~!é🌿\x00\x7f", max_size=6), min_size=100))
def test_strip_removes_only_leading_and_trailing_whitespace(spark, texts):
    rows = (
        literal_rows(spark, zip(texts), {"text": "string"})
        .select("text", strip("text"))
        .collect()
    )
    assert [stripped for _, stripped in rows] == [
        text.strip(WHITE_SPACE) for text, _ in rows
    ]


def cast_cells(spark, column, cells):
    df = table(
        spark, "sheet_rows", [{"invoice": f"#{cell}", column: cell} for cell in cells]
    )
    return {
        label[1:]: value
        for label, value in type_cells(df).select("invoice", column).collect()
    }


# These cell values are synthetic and deliberately malformed.
@pytest.mark.parametrize(
    ("column", "readable", "unreadable"),
    [
        (
            "quantity",
            {
                "+3": 3,
                "\t4 ": 4,
                "12.0": 12,
                "2.9": 2,
                "-2.9": -2,
                "-.5": 0,
                "7.": 7,
                "1.5E1": 15,
                "0e99": 0,
            },
            [
                "6 pcs",
                "1,200",
                "9" * 22,
                "+-1",
                ".",
                "1e",
                "1d",
                "0x10",
                "NaN",
                "Infinity",
                "1e999999999",
                "٣",
                "",
            ],
        ),
        (
            "customer_id",
            {
                "9007199254740993.0": 2**53 + 1,
                f"{2**63 - 1}.9": 2**63 - 1,
                "-9.223372036854775808e18": -(2**63),
            },
            [str(2**63), "9.3e18", "walk-in", " "],
        ),
        (
            "price",
            {
                ".85": Decimal("0.85"),
                "2e-3": Decimal("0.002"),
                "-5e-5": Decimal("-0.0001"),
                "1e-999999999": 0,
            },
            ["£2.5", "2,5", "100000000", "99999999.99995"],
        ),
        (
            "invoice_date",
            {
                " 2018-11-04 00:15:00\n": datetime(2018, 11, 4, 0, 15),
                "2020-02-29 00:00:00": datetime(2020, 2, 29),
            },
            [
                "2021-02-29 10:00:00",
                "2021-03-04",
                "2021-3-4 10:15:00",
                "2021-03-04 24:00:00",
                "2021-03-04T10:15:00",
            ],
        ),
    ],
)
def test_type_cells_casts_valid_values_and_nulls_invalid_values(
    spark, column, readable, unreadable
):
    assert cast_cells(
        spark, column, [*readable, *unreadable]
    ) == readable | dict.fromkeys(unreadable)


@few_large_examples
@given(
    st.lists(
        st.from_regex(r"[+-]?[0-9]{1,5}(\.[0-9]{0,9})?([eE]-?[0-2])?", fullmatch=True),
        min_size=50,
    )
)
def test_numeric_casts_match_decimal_arithmetic(spark, cells):
    assert cast_cells(spark, "quantity", cells) == {
        cell: int(Decimal(cell)) for cell in cells
    }
    assert cast_cells(spark, "price", cells) == {
        c: Decimal(c).quantize(Decimal("0.0001"), ROUND_HALF_UP) for c in cells
    }
