"""Helpers for building small input tables and comparing results."""

from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillstar.schemas import INPUT_TABLES, schema_to_ddl
from tillstar.specs import spec_sql

# Disable automatic broadcast joins and partition coalescing so small tables get the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,4)": pa.decimal128(12, 4),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
}
_LINE = dict(
    invoice="1001",
    stock_code="20001",
    description="MUG",
    quantity=1,
    invoice_date="2021-03-01 10:00:00",
    price=2,
    customer_id=7,
    country="France",
)
_DEFAULTS = {
    "raw_sales": {**_LINE, "_source_sheet": "A"},
    "sheet_rows": {**_LINE, "_source_sheet": "A"},
    "daily_feed": {**_LINE, "_loaded_at": "2021-03-02 02:00:00"},
    "wh_sales": dict(
        customer_key=1,
        product_key=1,
        country_key=1,
        invoice_no="1",
        invoice_ts="2019-06-03",
        quantity=1,
        is_return=0,
    ),
    "wh_customers": dict(is_guest=0, country="France"),
    "wh_products": dict(description="MUG", category="KITCHEN", is_service=0),
    "wh_countries": dict(country_name="France", region="Europe"),
}


def arrow_table(name, rows):
    """Build an Arrow input table, filling omitted columns with defaults. Keys auto-increment from 1 unless provided."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in INPUT_TABLES[name].items()
        }
    )
    filled_rows = map(_fill_defaults, [name] * len(rows), count(1), rows)
    return pa.Table.from_pylist(
        [
            {f.name: _cast_value(row[f.name], f.type) for f in schema}
            for row in filled_rows
        ],
        schema,
    )


def table(spark, name, rows):
    return spark.createDataFrame(
        arrow_table(name, rows), schema_to_ddl(INPUT_TABLES[name])
    )


def write_tables(data_dir, **tables):
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def values(df, *columns):
    """Collect rows as a sorted list of tuples, or of scalars for a single column."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns or df.columns).collect()),
        key=_sort_key,
    )
    return [row[0] if len(row) == 1 else row for row in rows]


def collect_records(df):
    return [row.asDict() for row in df.collect()]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Count the rows output by a DataFrame's file scans after Parquet data skipping."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        query = df.select("*")
        query.collect()
    scans = query._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def corrupt_files(paths):
    """Deliberately corrupt test files so that any later attempt to read them fails."""
    for path in paths:
        Path(unquote(urlparse(path).path)).write_bytes(b"not Parquet")


def spec_records(name, data_dir):
    return sql_records(spec_sql(name), data_dir)


def sql_records(sql, data_dir):
    with duckdb.connect() as connection:
        for input_table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {input_table} AS FROM '{data_dir}/{input_table}.parquet'"
            )
        cursor = connection.execute(sql)
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row)) for row in cursor.fetchall()]


def assert_same_records(actual, expected):
    """Assert that records match, including column order but ignoring row order."""
    assert len(actual) == len(expected)
    sorted_records = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_records):
        assert list(actual_row) == list(expected_row)
        if actual_row != expected_row:
            assert actual_row == {
                k: pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
                for k, v in expected_row.items()
            }


@contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _fill_defaults(name, number, given):
    assert set(given) <= set(INPUT_TABLES[name])
    row = {
        next(iter(INPUT_TABLES[name])): number,
        "stock_code": f"P{number}",
        **_DEFAULTS[name],
        **given,
    }
    if name == "wh_customers":
        row.setdefault("customer_id", 100 + row["customer_key"])
    if name == "wh_sales":
        row.setdefault("date_key", int(row["invoice_ts"][:10].replace("-", "")))
        row.setdefault("unit_price", abs(row.get("gross_amount", 1)))
        row.setdefault(
            "gross_amount", row["quantity"] * Decimal(str(row["unit_price"]))
        )
    return row


def _cast_value(value, arrow_type):
    if value is None or pa.types.is_integer(arrow_type):
        return value
    if pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    return Decimal(str(value)) if pa.types.is_decimal(arrow_type) else str(value)


def _sort_key(row):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
