"""Staging layer: source rows stored as strings and identified by a content hash."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import alias_exprs
from tillstar.functions.text import content_hash
from tillstar.schemas import LINE_COLUMNS, INPUT_TABLES, conform_to_schema
from tillstar.sources.scratch import staged
from tillstar.sources.store import Store

_DISPLACING = -1


def with_row_hash(df: DataFrame) -> DataFrame:
    """Cast the source columns to strings and add ``_row_hash``. Generate ``row_id`` if the column is missing."""
    if "row_id" not in df.columns:
        df = df.withColumn("row_id", F.monotonically_increasing_id())
    return conform_to_schema(df, INPUT_TABLES["sheet_rows"]).withColumn(
        "_row_hash", content_hash(LINE_COLUMNS)
    )


def staging_rows(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Apply ``with_row_hash`` and add a constant load timestamp, which defaults to the current UTC time."""
    loaded_at_expr = (
        f"TIMESTAMP_NTZ '{loaded_at or datetime.now(UTC):%Y-%m-%d %H:%M:%S}'"
    )
    return with_row_hash(df).select(
        *INPUT_TABLES["sheet_rows"],
        *alias_exprs(_loaded_at=loaded_at_expr),
        "_row_hash",
    )


def deduplicate_by_hash(df: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``row_id`` per hash. Duplicates are combined map-side before the shuffle."""
    value_cols = ", ".join(name for name in df.columns if name != "_row_hash")
    deduplicated = df.groupBy("_row_hash").agg(
        *alias_exprs(first=f"min_by(struct({value_cols}), row_id)")
    )
    return deduplicated.select("_row_hash", "first.*")


def merge_sheets(store: Store, sheet_rows: DataFrame) -> None:
    """Upsert rows into the store's ``staging`` table, atomically per sheet, following ``deduplicate_by_hash``.

    Rows are hashed and compared with the existing hashes once, regardless of the number of sheets. New rows are then
    appended sheet by sheet. The table is only rewritten when an incoming row has a smaller ``row_id`` than its stored
    duplicate. The merge is therefore idempotent and independent of sheet order.
    """
    incoming = deduplicate_by_hash(with_row_hash(sheet_rows))
    if "staging" not in store.current():
        with store.update() as draft:
            draft.write("staging", incoming.filter("false"))
    existing = (
        store.current().read("staging").selectExpr("_row_hash", "row_id AS stored_id")
    )
    upserts = incoming.join(existing, "_row_hash", "left").filter(
        "stored_id IS NULL OR row_id < stored_id"
    )
    partition_expr = F.expr(
        f"IF(stored_id IS NULL, shiftrightunsigned(xxhash64(_source_sheet), 1), {_DISPLACING})"
    )
    with staged(
        upserts.withColumn("part", partition_expr).drop("stored_id"),
        partition_by=["part"],
    ) as partitioned:
        for partition_id, _ in (
            partitioned.groupBy("part")
            .agg(F.min("row_id"))
            .orderBy("min(row_id)")
            .collect()
        ):
            batch = partitioned.filter(F.col("part") == partition_id).drop("part")
            with store.update() as draft:
                if partition_id == _DISPLACING:
                    draft.write(
                        "staging",
                        draft.read("staging")
                        .join(batch, "_row_hash", "anti")
                        .unionByName(batch),
                    )
                else:
                    draft.append("staging", batch)
