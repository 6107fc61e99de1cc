"""Incremental updates to Parquet tables that write only changed rows and read only the relevant key ranges.

Every write is sorted by the table's lookup column. Lookups push down literal range predicates on that column, so
Parquet statistics can be used to skip other files and pages. Small writes are compacted periodically.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.sources.files import Files
from tillstar.sources.formats import SEARCHABLE_PARQUET
from tillstar.sources.scratch import staged
from tillstar.sources.store import (
    DraftVersion,
    Version,
    parse_partition_month,
    months_of,
)

MAX_FOLDERS = 16

_WRITE_NO = "_write_no"
_MAX_RANGES = 64

# Range bucketing expressions, from finest to coarsest, for types that support Parquet predicate pushdown.
# Filters on timestamp_ntz are not pushed down.
_RANGE_BUCKET_EXPRS = {
    "string": [
        f"left({{}}, {length})" for length in (64, 32, 24, 16, *range(12, -1, -1))
    ],
    "bigint": [f"{{}} >> {bits}" for bits in range(0, 64, 4)],
    "int": [f"{{}} >> {bits}" for bits in range(0, 32, 4)],
    "date": [f"unix_date({{}}) >> {bits}" for bits in range(0, 32, 4)],
}


def append_sorted(
    draft: DraftVersion,
    name: str,
    df: DataFrame,
    near: str,
    by_month: bool = False,
    max_folders: int = MAX_FOLDERS,
    thinned: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append rows sorted by the column ``near``, compacting to at most ``max_folders`` folders per table or month.

    The ``thinned`` transform is applied to rows rewritten during compaction.
    """
    layout_options = {
        "monthly_by": near if by_month else None,
        "sorted_by": [near, F.xxhash64(*df.columns)],
    }
    append = partial(
        draft.append, name, file_format=SEARCHABLE_PARQUET, **layout_options
    )
    for folders in _select_folders_to_compact(draft, name, max_folders):
        append(thinned(draft.read_folders(name, folders)))
        draft.forget(name, folders)
    append(df)


def append_new_rows(
    draft: DraftVersion, name: str, df: DataFrame, near: str, by_month: bool = False
) -> None:
    """Append distinct rows not already in the table, using null-safe equality. ``draft.added`` then returns them.

    Existing rows are pruned with ``filter_by_key_ranges`` on the non-null column ``near`` before comparison. With
    ``by_month``, that column also partitions the table.
    """
    if name not in draft:
        append_sorted(draft, name, df.distinct(), near, by_month)
        return
    with staged(df.distinct()) as incoming_df:
        existing_df = filter_by_key_ranges(
            draft.read(name, months_of(incoming_df, near) if by_month else None),
            incoming_df,
            near,
        )
        join_conditions = [
            incoming_df[column].eqNullSafe(existing_df[column])
            for column in incoming_df.columns
        ]
        append_sorted(
            draft,
            name,
            incoming_df.join(existing_df, join_conditions, "anti"),
            near,
            by_month,
        )


def filter_by_key_ranges(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to a few dozen narrow ranges that cover all values of ``column`` in ``keys_df``."""
    bucket_exprs = [
        F.expr(template.format(column))
        for template in _RANGE_BUCKET_EXPRS.get(dict(df.dtypes)[column], ())
    ]
    if not bucket_exprs:
        return df
    bucket_counts = keys_df.agg(
        *(F.approx_count_distinct(expr, 0.2) for expr in bucket_exprs)
    ).first()
    finest_bucket_expr = next(
        expr for expr, count in zip(bucket_exprs, bucket_counts) if count <= _MAX_RANGES
    )
    ranges = (
        keys_df.groupBy(finest_bucket_expr).agg(F.min(column), F.max(column)).collect()
    )
    return df.filter(
        reduce(
            or_,
            (F.col(column).between(low, high) for _, low, high in ranges),
            F.lit(False),
        )
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with last-write-wins semantics per key. Lookups use the first key column.

    Upserts append the changed rows and reads keep the latest write for each key. Compaction removes superseded
    rows. A key may have a bounded number of rows, which are replaced together.
    """

    name: str
    key: Sequence[str]
    max_writes: int = MAX_FOLDERS

    def upsert(self, draft: DraftVersion, df: DataFrame) -> None:
        """Insert the rows in ``df``, replacing any existing rows with the same key."""
        write_counts = draft.notes.setdefault("writes", {})
        write_counts[self.name] = (
            write_counts.get(self.name, len(draft.folders(self.name))) + 1
        )
        versioned_df = df.withColumn(_WRITE_NO, F.lit(write_counts[self.name]))
        append_sorted(
            draft,
            self.name,
            versioned_df,
            self.key[0],
            max_folders=self.max_writes,
            thinned=self._newest,
        )

    def fold_in(
        self,
        draft: DraftVersion,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge ``df`` with the existing rows for its keys using ``combine``, and upsert the result.

        ``combine`` must return one row per key and accept its own output as input.
        """
        if self.name not in draft:
            self.upsert(draft, combine(df))
            return
        with staged(combine(df)) as changes_df:
            self.upsert(
                draft,
                combine(changes_df.unionByName(self.read(draft, keys_of=changes_df))),
            )

    def read(self, version: Version, keys_of: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``keys_of`` on the key columns it contains.

        ``keys_of`` must include the first key column.
        """
        df = version.read(self.name)
        if keys_of is not None:
            join_keys = [column for column in self.key if column in keys_of.columns]
            df = filter_by_key_ranges(df, keys_of, self.key[0]).join(
                keys_of.select(*join_keys).distinct(), join_keys, "semi"
            )
        return (self._newest(df) if len(version.folders(self.name)) > 1 else df).drop(
            _WRITE_NO
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_write_no = F.max(_WRITE_NO).over(Window.partitionBy(*self.key))
        return (
            df.withColumn("_newest", latest_write_no)
            .filter(f"{_WRITE_NO} = _newest")
            .drop("_newest")
        )


def _select_folders_to_compact(
    version: Version, name: str, max_folders: int
) -> Iterator[list[str]]:
    """Yield the most recent folders to compact for each partition that has reached ``max_folders``.

    Compaction starts at the oldest folder no larger than all later ones combined, or else covers the last two.
    """
    folders_by_month: dict[int | None, list[str]] = {}
    for folder in version.folders(name):
        folders_by_month.setdefault(parse_partition_month(folder), []).append(folder)
    for folders in folders_by_month.values():
        if len(folders) >= max_folders:
            sizes = list(map(Files(version.spark, version.root).size, folders))
            yield folders[
                next(
                    (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                    -2,
                ) :
            ]
