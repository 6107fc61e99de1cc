"""Row numbers, running sums and quantile groups over a global order, without a single-partition shuffle.

An unpartitioned window would send every row through one task. Instead, rows are range-partitioned, each
partition is processed independently, and only per-partition subtotals are combined to compute the offsets.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions import alias_exprs
from tillstar.sources.scratch import checkpoint_dataframe

_RANGE_ID = "_range"
_POSITION = "_place"


class SortedRows:
    """Rows sorted by the ``groups`` columns, which must be non-null, and then by ``order_by``.

    ``order_by`` should end in a unique key. This makes results deterministic and lets a hot value or a
    large group span multiple partitions. Spark resamples the range boundaries on every run, so the
    sorted rows are checkpointed to keep the partitioning stable across later passes and retries.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        groups: Sequence[str] = (),
    ):
        self._groups = list(groups)
        sorted_df = df.repartitionByRange(*groups, *order_by).sortWithinPartitions(
            *groups, *order_by
        )
        self._ranged = checkpoint_dataframe(
            sorted_df.selectExpr(
                "*",
                f"spark_partition_id() AS {_RANGE_ID}",
                f"monotonically_increasing_id() AS {_POSITION}",
            )
        )

    @property
    def rows(self) -> DataFrame:
        """The checkpointed rows, for aggregating without recomputing the input."""
        return self._ranged.drop(_RANGE_ID, _POSITION)

    @property
    def count(self) -> int:
        return sum(size for size, _ in self._ranges)

    def numbered(self, name: str, start: int = 1) -> DataFrame:
        """Add consecutive global row numbers without another shuffle."""
        first_numbers = accumulate((size for size, _ in self._ranges), initial=start)
        offsets = ", ".join(
            f"{number - min_position}L"
            for number, (_, min_position) in zip(first_numbers, self._ranges)
        )
        return self._ranged.selectExpr(
            f"{_POSITION} + array({offsets})[{_RANGE_ID}] AS `{name}`", "*"
        ).drop(_RANGE_ID, _POSITION)

    def running_sums(self, **exprs: str) -> DataFrame:
        """Add the running sum of each SQL expression within each group, including the current row.

        A keyword ``x`` adds the columns ``x`` (the running sum) and ``x_total`` (the group total).
        """
        keys = [_RANGE_ID, *self._groups]
        partition_clause = (
            f"PARTITION BY {', '.join(self._groups)}" if self._groups else ""
        )
        offsets, sums = {}, {}
        for name in exprs:
            offsets[f"_{name}_before"] = (
                f"sum(sum({name})) OVER ({partition_clause} ORDER BY {_RANGE_ID}) - sum({name})"
            )
            offsets[f"{name}_total"] = f"sum(sum({name})) OVER ({partition_clause})"
            local_sum = f"sum({name}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {_POSITION} ROWS UNBOUNDED PRECEDING)"
            sums[name] = F.expr(f"_{name}_before + {local_sum}")
        values_df = self._ranged.select("*", *alias_exprs(**exprs))
        with_offsets_df = values_df.join(
            values_df.groupBy(*keys).agg(*alias_exprs(**offsets)), keys
        )
        return with_offsets_df.withColumns(sums).drop(
            _RANGE_ID, _POSITION, *(f"_{name}_before" for name in exprs)
        )

    @cached_property
    def _ranges(self) -> list[tuple[int, int]]:
        """The row count and first position of each range partition, including empty ones."""
        stats_rows = (
            self._ranged.groupBy(_RANGE_ID)
            .agg(F.count("*"), F.min(_POSITION))
            .collect()
        )
        stats_by_range = {
            range_id: (size, min_position)
            for range_id, size, min_position in stats_rows
        }
        return [
            stats_by_range.get(range_id, (0, 0))
            for range_id in range(max(stats_by_range, default=0) + 1)
        ]


def quantile_groups(
    df: DataFrame,
    measures: Sequence[str],
    key_col: str,
    get_group_ends: Callable[[int], Sequence[int]],
) -> list[str]:
    """Return one SQL expression per measure that computes a row's exact, one-based quantile group.

    Rows are ordered by the measure, a non-null integer or decimal, and then by the unique integer
    ``key_col``. ``get_group_ends`` takes the row count and returns the last position of every group
    except the final one. Only these boundary rows are collected to the driver. All other rows are
    bucketed by comparison with them, which avoids joining ranks back.
    """
    values_df = df.selectExpr(
        f"posexplode(array({', '.join(measures)})) AS (_measure, _value)", key_col
    )
    sorted_rows = SortedRows(values_df, ["_measure", "_value", key_col])
    row_count = sorted_rows.count // len(measures)
    group_ends = get_group_ends(row_count)
    boundaries = [
        index * row_count + end
        for index in range(len(measures))
        for end in group_ends
        if 0 < end <= row_count
    ]
    first_group = 1 + sum(end <= 0 for end in group_ends)
    terms = [[str(first_group)] for _ in measures]
    for position, index, value, boundary_key in (
        sorted_rows.numbered("_at").filter(F.col("_at").isin(boundaries)).collect()
    ):
        measure = measures[index]
        exceeds_boundary = f"{measure} > {value} OR ({measure} = {value} AND {key_col} > {boundary_key})"
        terms[index].append(f"IF({exceeds_boundary}, {boundaries.count(position)}, 0)")
    return [f"({' + '.join(measure_terms)})" for measure_terms in terms]


def top_ranked(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows with a one-based rank in ``rank_col``. Each task keeps only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )
