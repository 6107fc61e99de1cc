"""Load the warehouse from the transformed star schema, or directly from staging using the strict rules."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from tillstar.errors import MissingInputError
from tillstar.etl import dimensions, strict
from tillstar.etl.fact import sales_fact
from tillstar.etl.staging import staging_rows
from tillstar.plans.extract import ROW_CAP
from tillstar.quality import constraints
from tillstar.rules import STRICT_RULES, Rules
from tillstar.schemas import STAR_TABLES
from tillstar.session import run_concurrently
from tillstar.sources.scratch import staged
from tillstar.sources.store import Version
from tillstar.warehouse.catalog import FACT, Warehouse, write_table
from tillstar.warehouse.star import TABLE_NAMES, Star

log = logging.getLogger(__name__)

CLEAN_STAGING_VIEW = "v_clean_staging"


def load(
    raw_df: DataFrame,
    star_version: Version,
    warehouse: Warehouse,
    with_staging: bool = True,
) -> dict[str, int]:
    """Overwrite the six warehouse tables, recreate the views, and return the row count of each table.

    Missing data files, duplicate keys or orphaned fact rows fail the load and leave the warehouse unchanged.
    If ``with_staging`` is false, the staging table is left empty; no mart depends on it.
    """
    tables = {name: star_version.read(name) for name in STAR_TABLES}
    fact_row_count = tables[FACT].count()
    if fact_row_count < star_version.notes.get("fact_rows", 0):
        raise MissingInputError(
            f"Files of {FACT} are gone from {star_version.root}; run the transform again."
        )
    staging_df = staging_rows(raw_df if with_staging else raw_df.filter("false"))
    with warehouse.store.rebuild() as draft:

        def load_star() -> None:
            dimension_writes = (
                partial(write_table, draft, name, df)
                for name, df in tables.items()
                if name != FACT
            )
            run_concurrently(
                warehouse.spark, partial(_enforce_keys, tables), *dimension_writes
            )
            write_table(draft, FACT, tables[FACT], fact_row_count)

        run_concurrently(
            warehouse.spark,
            partial(write_table, draft, "staging", staging_df),
            load_star,
        )
        draft.notes[ROW_CAP] = star_version.notes.get(ROW_CAP, 0)
    return _register_and_count(warehouse, "staging", *STAR_TABLES)


def load_strictly(
    warehouse: Warehouse,
    staging_df: DataFrame | None = None,
    rules: Rules = STRICT_RULES,
) -> dict[str, int]:
    """Rebuild the five star schema tables from staging using the strict rules, and return their row counts.

    ``staging_df`` defaults to the warehouse's staging table. The cleaned rows remain queryable through the
    temporary view ``v_clean_staging``.
    """
    row_limit = 0
    if staging_df is None:
        current_version = warehouse.store.current()
        staging_df, row_limit = current_version.read(
            "staging"
        ), current_version.notes.get(ROW_CAP, 0)
        if staging_df.isEmpty():
            raise MissingInputError(
                "The warehouse's staging table is empty; load it with staging first."
            )
    clean_df = strict.strict_lines(staging_df, rules)
    strict.with_fact_names(clean_df).createOrReplaceTempView(CLEAN_STAGING_VIEW)
    with warehouse.store.rebuild(keeping=["staging"]) as draft, staged(
        clean_df
    ) as lines_df:
        run_concurrently(
            warehouse.spark,
            lambda: write_table(
                draft, "dim_customer", dimensions.customer_dimension(lines_df)
            ),
            lambda: write_table(
                draft, "dim_product", strict.strict_product_dimension(lines_df, rules)
            ),
            lambda: write_table(
                draft, "dim_country", dimensions.country_dimension(lines_df, rules)
            ),
            lambda: write_table(
                draft, "dim_date", strict.strict_date_dimension(staging_df, rules)
            ),
        )
        fact_df = sales_fact(
            lines_df,
            draft.read("dim_customer"),
            draft.read("dim_product"),
            draft.read("dim_country"),
        )
        write_table(draft, FACT, fact_df, lines_df.count())
        draft.notes[ROW_CAP] = row_limit
    return _register_and_count(warehouse, *STAR_TABLES)


def _enforce_keys(tables: dict[str, DataFrame]) -> None:
    constraints.enforce(
        constraints.key_checks(
            Star(*(tables[name] for name in TABLE_NAMES)), tables["dim_date"]
        )
    )


def _register_and_count(warehouse: Warehouse, *tables: str) -> dict[str, int]:
    warehouse.register()
    counts = {name: count for name, _, count in warehouse.row_counts(*tables).collect()}
    log.info(
        "Loaded %s with %d views and these rows: %s",
        warehouse.database,
        warehouse.view_count(),
        counts,
    )
    return counts
