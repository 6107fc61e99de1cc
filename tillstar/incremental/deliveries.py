"""Change detection for new deliveries and for rows added to previously ingested deliveries.

The store keeps ingested rows in ``received`` and each delivery's row count and checksum in ``deliveries``. Incoming
rows for an existing delivery are treated as a replay if they are a subset of the stored rows, as a full snapshot if
they are a superset, and as a delta otherwise. A feed can therefore be either cumulative or incremental.
"""

from pyspark.sql import DataFrame

from tillstar.functions import alias_exprs
from tillstar.functions.measures import total
from tillstar.operators.lookup import lookup
from tillstar.operators.reshape import union_by_name, with_copies
from tillstar.schemas import INPUT_TABLES
from tillstar.sources.scratch import staged
from tillstar.sources.store import DraftVersion, months_of
from tillstar.sources.upserts import append_sorted

DELIVERIES = "deliveries"
RECEIVED = "received"

_FEED_COLUMNS = tuple(INPUT_TABLES["daily_feed"])


def receive(draft: DraftVersion, feed: DataFrame) -> DataFrame:
    """Store what is new in the feed. Returns all rows so far, with their ``copies``, of each grown delivery."""
    feed = feed.select(*_FEED_COLUMNS)
    if RECEIVED not in draft:
        append_sorted(
            draft,
            RECEIVED,
            with_copies(feed, "invoice_date"),
            "_loaded_at",
            by_month=True,
        )
        draft.write(
            DELIVERIES, _aggregate_checksums(_compute_checksums(draft.read(RECEIVED)))
        )
        return draft.read(RECEIVED)
    stored_checksums = draft.read(DELIVERIES)
    incoming_checksums = _aggregate_checksums(
        _compute_checksums(feed.selectExpr("*", "1L AS copies"))
    )
    with staged(
        incoming_checksums.join(
            stored_checksums, stored_checksums.columns, "anti"
        ).select("_loaded_at")
    ) as changed_keys:
        stored_rows = draft.read(
            RECEIVED,
            months_of(
                stored_checksums.join(changed_keys, "_loaded_at", "semi"), "_loaded_at"
            ),
        )
        combined = union_by_name(
            [
                feed.selectExpr("*", "1L AS offered"),
                stored_rows.withColumnRenamed("copies", "held"),
            ]
        )
        grouped = lookup(combined, changed_keys, "_loaded_at", "semi").groupBy(
            *_FEED_COLUMNS
        )
        with staged(
            grouped.agg(*alias_exprs(offered=total("offered"), held=total("held")))
        ) as row_counts:
            append_sorted(
                draft, RECEIVED, _get_new_rows(row_counts), "_loaded_at", by_month=True
            )
    new_rows = draft.added(RECEIVED)
    draft.write(
        DELIVERIES,
        _aggregate_checksums(
            stored_checksums.unionByName(_compute_checksums(new_rows))
        ),
    )
    return new_rows.unionByName(
        lookup(
            stored_rows, new_rows.select("_loaded_at").distinct(), "_loaded_at", "semi"
        )
    )


def _get_new_rows(row_counts: DataFrame) -> DataFrame:
    flag_exprs = alias_exprs(
        has_more="bool_or(offered > held)", is_whole="bool_and(offered >= held)"
    )
    changed_deliveries = (
        row_counts.groupBy("_loaded_at").agg(*flag_exprs).filter("has_more")
    )
    joined = lookup(row_counts, changed_deliveries, "_loaded_at", "inner")
    return joined.selectExpr(
        *_FEED_COLUMNS, "IF(is_whole, offered - held, offered) AS copies"
    ).filter("copies > 0")


def _compute_checksums(df: DataFrame) -> DataFrame:
    checksum = f"CAST(xxhash64({', '.join(_FEED_COLUMNS)}) AS DECIMAL(38, 0)) * copies"
    return df.select("_loaded_at", *alias_exprs(row_count="copies", checksum=checksum))


def _aggregate_checksums(checksums: DataFrame) -> DataFrame:
    return checksums.groupBy("_loaded_at").agg(
        *alias_exprs(row_count="sum(row_count)", checksum="sum(checksum)")
    )
