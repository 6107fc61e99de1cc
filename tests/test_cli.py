"""End-to-end CLI tests, from loading source sheets to running analyses and SQL on the warehouse."""

import json

import pytest

from tests.support import values, write_tables
from tillstar.cli import main
from tillstar.registry import QUERIES


def test_list_shows_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES) and "None" not in descriptions.values()


def test_etl_with_custom_rules_then_merge_and_query(spark, tmp_path):
    lines = [
        dict(invoice=n, quantity=2, price=price, country="Gaul")
        for n, price in enumerate([1.5, 4, 100])
    ]
    feed = [dict(price=20, invoice_date="2021-04-06")]
    data_args = [
        "--data",
        write_tables(tmp_path / "in", sheet_rows=lines, daily_feed=feed),
    ]
    (tmp_path / "rules.json").write_text(
        json.dumps({"country_aliases": {"Gaul": "France"}, "day_names": [*"MTWTFSS"]})
    )
    workspace_args = ["--workspace", f"{tmp_path}/workspace"]
    rules_args = ["--rules", f"{tmp_path}/rules.json"]
    main(
        [
            "run",
            "etl",
            *workspace_args,
            *data_args,
            "--rows-per-sheet",
            "2",
            *rules_args,
            "--database",
            "shop",
        ]
    )
    assert spark.table("shop.fact_sales").count() == 2
    main(["run", "merge", *workspace_args, *data_args])

    def run_query(*args):
        output_dir = f"{tmp_path}/answer-{len(list(tmp_path.iterdir()))}"
        main([*args, *workspace_args, "--save", output_dir])
        return spark.read.parquet(output_dir)

    sql = "SELECT region, revenue FROM v_sales_by_country WHERE country_name = :name"
    assert values(run_query("sql", sql, "--parameters", '{"name": "France"}')) == [
        ("Europe", 31)
    ]
    assert values(
        run_query("sql", "SELECT invoice_no FROM fact_sales WHERE month_key = 202104")
    ) == ["1001"]
    assert values(run_query("query", "order_value_by_dow", *rules_args)) == [
        (1, "M", 2, 5.5),
        (2, "T", 1, 20),
    ]
    filtered = run_query(
        "query", "dashboard_kpis", "--from", "2021-04-01", "--regions", "Europe"
    )
    assert values(filtered, "selection", "revenue", "orders") == [("chosen", 20, 1)]
    assert values(
        run_query("query", "invoice_lookup", "--invoices", "1001"), "ym", "unit_price"
    ) == [("2021-04", 20)]
    with pytest.raises(SystemExit, match="takes no regions"):
        run_query("query", "top_countries", "--regions", "UK")


def test_query_prints_result(spark, small_shop, capsys):
    main(["query", "top_countries", "--data", small_shop])
    assert "United Kingdom" in capsys.readouterr().out


def test_outputs_lists_current_and_unused_directories(
    spark, small_shop, tmp_path, capsys
):
    for _ in range(2):
        main(
            [
                "query",
                "staging_load",
                "--data",
                small_shop,
                "--workspace",
                str(tmp_path),
            ]
        )
    capsys.readouterr()
    for extra_args in ([], ["--unused"]):
        main(["outputs", "--workspace", str(tmp_path), *extra_args])
    current_dir, unused_dir = capsys.readouterr().out.splitlines()
    assert "_row_hash" in spark.read.parquet(current_dir).columns
    assert f"{tmp_path}/staging/run-" in unused_dir and not current_dir.startswith(
        unused_dir
    )


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="No complete table fact_sales"):
        main(["run", "kpis", "--workspace", str(tmp_path)])
