"""Tests for reading source data: landed sheets and input tables."""

from functools import partial

import pytest

from tests.awkward_shop import EDGE_CASE_TEXTS, SHEETS
from tests.support import LARGE_DATA_CONF, settings, table, values
from tillstar.errors import MissingInputError, TillstarError
from tillstar.schemas import LINE_COLUMNS
from tillstar.sources.inputs import read_table
from tillstar.sources.sheets import (
    HEADERS,
    first_rows_per_sheet,
    land_sheets,
    read_sheets,
    type_cells,
)


def test_landed_sheets_round_trip_with_empty_cells_as_null(spark, tmp_path):
    rows = [
        {**dict.fromkeys(LINE_COLUMNS, text), "_source_sheet": sheet}
        for text in EDGE_CASE_TEXTS
        for sheet in SHEETS
    ]
    land_sheets(table(spark, "sheet_rows", rows), str(tmp_path / "sheets"))
    expected = table(
        spark,
        "sheet_rows",
        [{**row, **{name: row[name] or None for name in LINE_COLUMNS}} for row in rows],
    )
    assert values(read_sheets(spark, str(tmp_path / "sheets"))) == values(
        expected.drop("row_id")
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_externally_exported_sheets(spark, tmp_path, line_end):
    (tmp_path / "sheet=Year 1").mkdir()
    lines = [
        ",".join(HEADERS),
        '1,A1,"MUG, ""BIG""",2,2021-03-01 10:00:00,1.5,,France',
        "",
    ]
    (tmp_path / "sheet=Year 1" / "export.csv").write_bytes(
        line_end.join(lines).encode("utf-8-sig")
    )
    expected = (
        "1",
        "A1",
        'MUG, "BIG"',
        "2",
        "2021-03-01 10:00:00",
        "1.5",
        None,
        "France",
        "Year 1",
    )
    assert values(read_sheets(spark, str(tmp_path))) == [expected]


@pytest.mark.parametrize("cap", [2, 1500, 0])
def test_row_limit_applies_per_sheet(spark, cap):
    ids = {"long": range(4000, 0, -2), "short": range(1, 7, 2)}
    df = table(
        spark,
        "sheet_rows",
        [dict(row_id=n, _source_sheet=sheet) for sheet in ids for n in ids[sheet]],
    )
    expected = [
        (sheet, row_no, n)
        for sheet in ids
        for row_no, n in enumerate(sorted(ids[sheet])[: cap or None], 1)
    ]
    with settings(spark, LARGE_DATA_CONF):
        assert (
            values(
                first_rows_per_sheet(df, cap), "_source_sheet", "sheet_row_no", "row_id"
            )
            == expected
        )


def test_long_unicode_sheet_names_round_trip(spark, tmp_path):
    names = [
        "Продажи за весенний сезон, исправленные и сведённые " * 9 + suffix
        for suffix in ("1", "2/%\n")
    ] + ["007"]
    land_sheets(
        table(spark, "sheet_rows", [dict(_source_sheet=name) for name in names]),
        str(tmp_path / "sheets"),
    )
    assert values(
        read_sheets(spark, str(tmp_path / "sheets")), "_source_sheet"
    ) == sorted(names)


def test_columns_are_matched_by_header(spark, tmp_path):
    sheets = {
        "a": "Price,Invoice\n1.5,1\n",
        "b": 'Invoice,"Till, no. 2",Country\n2,x,France\n',
        "c": "",
    }
    for sheet, text in sheets.items():
        (tmp_path / f"sheet={sheet}").mkdir()
        (tmp_path / f"sheet={sheet}" / "export.csv").write_text(text)
    typed_df = type_cells(read_sheets(spark, str(tmp_path)))
    assert typed_df.columns == [*LINE_COLUMNS, "_source_sheet", "Till, no. 2"]
    actual = values(typed_df, "invoice", "price", "country", "`Till, no. 2`")
    assert actual == [("1", 1.5, None, None), ("2", None, "France", "x")]


@pytest.mark.parametrize("headers", ["Invoice,Invoice", "Price,invoice"])
def test_ambiguous_headers_are_rejected(spark, tmp_path, headers):
    (tmp_path / "sheet=a").mkdir()
    (tmp_path / "sheet=a" / "export.csv").write_text(f"{headers}\n1,2\n")
    with pytest.raises(TillstarError, match="sheet=a"):
        read_sheets(spark, str(tmp_path))


@pytest.mark.parametrize("read", [read_sheets, partial(read_table, name="raw_sales")])
def test_missing_source_error_includes_path(spark, tmp_path, read):
    with pytest.raises(MissingInputError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))
