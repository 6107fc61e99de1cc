"""Extract the source sheets into a typed snapshot with a data quality profile."""

import logging

from pyspark.sql import DataFrame

from tillstar.errors import MissingInputError, TillstarError
from tillstar.quality.profile import write_profile
from tillstar.schemas import INPUT_TABLES
from tillstar.session import run_concurrently
from tillstar.sources.files import join
from tillstar.sources.sheets import (
    first_rows_per_sheet,
    land_sheets,
    read_sheets,
    type_cells,
)
from tillstar.sources.store import Store, Version

log = logging.getLogger(__name__)

SNAPSHOT = "raw_sales"
# Metadata key that marks a row-limited trial snapshot, and the star schema and warehouse built from it.
ROW_CAP = "rows_per_sheet"

# A directory of landed sheets, or a DataFrame of sheet rows to land. May be None if a snapshot already exists.
Source = str | DataFrame | None


def extract(
    source: Source, store: Store, force: bool = False, rows_per_sheet: int = 0
) -> Version:
    """Write ``raw_sales`` and its ``profile``, reusing an existing committed snapshot unless ``force`` is set.

    ``rows_per_sheet`` limits each sheet for a trial run. A snapshot is reused only by runs with the same limit.
    """
    current_version = store.current()
    if (
        SNAPSHOT in current_version
        and current_version.notes.get(ROW_CAP, 0) == rows_per_sheet
        and not force
    ):
        log.info("Keeping the snapshot at %s.", store.path)
        return current_version
    if source is None:
        raise MissingInputError(
            f"A source is needed to build the snapshot at {store.path}."
        )
    if rows_per_sheet and not isinstance(source, DataFrame):
        raise TillstarError(
            "Only sheet rows with a row_id can be cut short, because landed files have no order."
        )
    with store.rebuild() as draft:
        if isinstance(source, DataFrame):
            landing_dir = join(store.path, draft.run, "sheets")
            land_sheets(
                (
                    first_rows_per_sheet(source, rows_per_sheet)
                    if rows_per_sheet
                    else source
                ),
                landing_dir,
            )
        else:
            landing_dir = source
        draft.write(SNAPSHOT, type_cells(read_sheets(store.spark, landing_dir)))
        raw_df = draft.read(SNAPSHOT)
        _, sheet_counts = run_concurrently(
            store.spark,
            lambda: write_profile(draft, source_lines(draft)),
            raw_df.groupBy("_source_sheet").count().collect,
        )
        draft.notes.update(
            {ROW_CAP: rows_per_sheet},
            sheets=landing_dir,
            columns=raw_df.columns,
            sheet_rows=dict(sheet_counts),
        )
    return draft


def source_lines(snapshot: Version) -> DataFrame:
    """Read the snapshot, dropping any extra source columns that are not in the ``raw_sales`` schema."""
    return snapshot.read(SNAPSHOT).select(*INPUT_TABLES[SNAPSHOT])
