"""Transform the raw snapshot into the five star schema tables."""

import logging

from pyspark.sql import DataFrame

from tillstar.etl import cleaning, dimensions
from tillstar.etl.fact import sales_fact
from tillstar.functions.measures import total
from tillstar.plans.extract import ROW_CAP
from tillstar.rules import MAIN_RULES, Rules
from tillstar.session import run_concurrently
from tillstar.sources.scratch import staged
from tillstar.sources.store import Store, Version

log = logging.getLogger(__name__)


def transform(
    raw_df: DataFrame, store: Store, rules: Rules = MAIN_RULES, rows_per_sheet: int = 0
) -> Version:
    """Overwrite the four dimensions and the fact table, recording dropped-row metrics in the version's ``notes``.

    Rows are deduplicated in a single shuffle and staged, so each table reads only the columns it needs.
    A nonzero ``rows_per_sheet`` records the row limit of a trial run; the limit is not applied here.
    """
    classified_df = cleaning.classify_lines(raw_df).drop("_source_sheet")
    flagged_df = classified_df.selectExpr(
        "*", "copies AS _copies", "outcome = 'kept' AS _is_kept"
    )
    with store.rebuild() as draft, staged(
        cleaning.standardise_price_and_country(flagged_df, rules)
    ) as deduped_df:
        valid_df = deduped_df.filter("_is_kept")
        run_concurrently(
            store.spark,
            lambda: draft.write(
                "dim_customer", dimensions.customer_dimension(valid_df)
            ),
            lambda: draft.write(
                "dim_product", dimensions.product_dimension(valid_df, rules)
            ),
            lambda: draft.write(
                "dim_country", dimensions.country_dimension(valid_df, rules)
            ),
            lambda: draft.write("dim_date", dimensions.date_dimension(valid_df, rules)),
            lambda: draft.notes.update(_cleaning_metrics(deduped_df)),
        )
        fact_df = sales_fact(
            valid_df,
            draft.read("dim_customer"),
            draft.read("dim_product"),
            draft.read("dim_country"),
        )
        draft.write("fact_sales", fact_df)
        fact_row_count = draft.read("fact_sales").count()
        draft.notes.update(
            fact_rows=fact_row_count,
            lines_without_key=draft.notes["kept_rows"] - fact_row_count,
        )
        if rows_per_sheet:
            draft.notes[ROW_CAP] = rows_per_sheet
    log.info("Stored the star at %s: %s", store.path, draft.notes)
    return draft


def _cleaning_metrics(deduped_df: DataFrame) -> dict[str, float]:
    raw_count, distinct_count, valid_count = deduped_df.selectExpr(
        total("_copies"), "count(*)", "count_if(_is_kept)"
    ).first()
    return {
        "raw_rows": raw_count,
        "duplicates_removed": raw_count - distinct_count,
        "kept_rows": valid_count,
        "dropped_share": round(1 - valid_count / raw_count, 4) if raw_count else 0.0,
    }
