"""Parameterised ad hoc SQL queries over the star schema."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillstar.warehouse.marts import VIEWS
from tillstar.warehouse.star import TABLE_NAMES

# Look up the few selected markets in a map to avoid skew: a shuffle join would send all home market lines to one task.
LARGE_INVOICES = """
    WITH markets AS (
        SELECT map_from_entries(collect_list(struct(country_key, country_name))) AS names
        FROM dim_country
        WHERE array_contains(CAST(:countries AS ARRAY<STRING>), country_name)
    ), lines AS (
        SELECT invoice_no, invoice_ts, quantity, gross_amount,
               try_element_at((SELECT names FROM markets), country_key) AS country_name
        FROM fact_sales
        WHERE is_return = 0 AND CAST(invoice_ts AS DATE) BETWEEN :first_day AND :last_day
    )
    SELECT invoice_no, country_name, min(invoice_ts) AS first_ts, count(*) AS line_count,
           sum(quantity) AS units, sum(gross_amount) AS amount
    FROM lines
    WHERE country_name IS NOT NULL
    GROUP BY invoice_no, country_name
    HAVING amount >= :min_amount"""


def register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a session-scoped temporary view."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)


def register_mart_views(spark: SparkSession) -> None:
    """Register the six marts as temporary views. The star schema tables must already be registered."""
    table_names = {name: name for name in TABLE_NAMES}
    register_temp_views(
        {view: spark.sql(query.format(**table_names)) for view, query in VIEWS.items()}
    )


def run_query(
    spark: SparkSession, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a query with bound ``:name`` parameters. Values are never interpreted as SQL."""
    return spark.sql(query, args=dict(parameters or {}))
