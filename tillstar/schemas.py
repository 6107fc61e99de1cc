"""Explicit schemas for the input and warehouse tables. Schemas are never inferred from files.

A schema is a mapping from column name to Spark SQL type, in column order.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

PRICE = "decimal(12,4)"
# Wide enough for any price rounded to pence, and for any 64-bit quantity times such a price.
UNIT_PRICE = "decimal(11,2)"
LINE_AMOUNT = "decimal(30,2)"
TOTAL_AMOUNT = "decimal(38,2)"

LINE_SCHEMA: Schema = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "timestamp_ntz",
    "price": PRICE,
    "customer_id": "bigint",
    "country": "string",
}
LINE_COLUMNS = tuple(LINE_SCHEMA)
STRING_LINE_SCHEMA: Schema = dict.fromkeys(LINE_COLUMNS, "string")

INPUT_TABLES: Mapping[str, Schema] = {
    "raw_sales": {**LINE_SCHEMA, "_source_sheet": "string"},
    "sheet_rows": {"row_id": "bigint", **STRING_LINE_SCHEMA, "_source_sheet": "string"},
    "daily_feed": {**LINE_SCHEMA, "_loaded_at": "timestamp_ntz"},
    "wh_sales": {
        "sales_key": "bigint",
        "date_key": "int",
        "customer_key": "bigint",
        "product_key": "bigint",
        "country_key": "bigint",
        "invoice_no": "string",
        "invoice_ts": "timestamp_ntz",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "gross_amount": "decimal(12,2)",
        "is_return": "int",
    },
    "wh_customers": {
        "customer_key": "bigint",
        "customer_id": "bigint",
        "is_guest": "int",
        "country": "string",
    },
    "wh_products": {
        "product_key": "bigint",
        "stock_code": "string",
        "description": "string",
        "category": "string",
        "is_service": "int",
    },
    "wh_countries": {
        "country_key": "bigint",
        "country_name": "string",
        "region": "string",
    },
}

STAGING_SCHEMA: Schema = {
    **INPUT_TABLES["sheet_rows"],
    "_loaded_at": "timestamp_ntz",
    "_row_hash": "string",
}

STAR_TABLES: Mapping[str, Schema] = {
    "dim_date": {
        "date_key": "int",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "ym": "string",
        "week_iso": "int",
        "day_of_month": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "int",
    },
    "dim_country": INPUT_TABLES["wh_countries"],
    "dim_product": INPUT_TABLES["wh_products"],
    "dim_customer": {
        **INPUT_TABLES["wh_customers"],
        "first_order_date": "date",
        "last_order_date": "date",
        "orders_count": "bigint",
    },
    "fact_sales": {
        **INPUT_TABLES["wh_sales"],
        "quantity": "bigint",
        "unit_price": UNIT_PRICE,
        "gross_amount": LINE_AMOUNT,
    },
}


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in Spark SQL."""
    return f"`{name.replace('`', '``')}`"


def schema_to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in schema.items()
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types."""
    return df.selectExpr(
        *(
            f"CAST({quote_identifier(name)} AS {dtype}) AS {quote_identifier(name)}"
            for name, dtype in schema.items()
        )
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for client output. Apply this last, after all arithmetic."""
    return conform_to_schema(
        df,
        {
            name: "double" if dtype.startswith("decimal") else dtype
            for name, dtype in df.dtypes
        },
    )
