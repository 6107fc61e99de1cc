"""Helpers to create, union, count and replicate rows."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import alias_exprs
from tillstar.operators.lookup import within_broadcast_threshold
from tillstar.schemas import Schema, schema_to_ddl
from tillstar.session import get_shuffle_partitions

COPIES_PER_CHUNK = 10_000
ROWS_PER_TASK = 1_250_000

# Up to this many shuffle partitions, Spark writes rows directly to disk. Above it, each task buffers them.
_UNBUFFERED_TASKS = 200
# Target partition size as a fraction of ROWS_PER_TASK, while the partition count is within the limit above.
_TYPICAL_SHARE = 1 / 3
# A key is hot if its row count exceeds this fraction of ROWS_PER_TASK.
_HOT_KEY_SHARE = 0.1
_SAMPLED_PER_TASK = 1000


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from a plan literal. Unlike ``createDataFrame``, this starts no Python workers."""
    payload = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(payload), f"array<struct<{schema_to_ddl(schema)}>>"))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames with at most one row each into one row, using a single query."""
    union_df = union_by_name(summary_dfs)
    return union_df.agg(
        *alias_exprs(**{name: f"max(`{name}`)" for name in union_df.columns})
    )


def row_counts(dfs: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per DataFrame with its name and ``row_count``, computed in a single query."""
    return union_by_name(
        df.agg(*alias_exprs(**{name_col: f"'{name}'", "row_count": "count(*)"}))
        for name, df in dfs.items()
    )


def with_copies(df: DataFrame, partition_col: str) -> DataFrame:
    """Deduplicate rows and count occurrences in ``copies``, with at most about ``ROWS_PER_TASK`` distinct rows per task.

    When most rows are distinct, map-side aggregation saves little and holds an entire input split in memory. A large
    DataFrame is therefore repartitioned first, with a partition count based on its size. ``partition_col`` should have
    high cardinality. Rows with the same value are co-located, unless it is a hot key that must be spread across
    partitions. Only heavily duplicated rows are aggregated before the shuffle.

    Row counts are estimated eagerly from a sample, which affects only the partitioning and never the result.
    """
    key = F.xxhash64(partition_col)
    if df.isStreaming or within_broadcast_threshold(df):
        return _count_by_row(_to_keyed_structs(df, key))
    row_count, hot_keys = _estimate_row_counts(df, key)
    if row_count <= ROWS_PER_TASK:
        return _count_by_row(_to_keyed_structs(df, key))
    row_hash = F.xxhash64(*df.columns)
    rows = _to_keyed_structs(
        df,
        F.when(key.isin(list(hot_keys)), row_hash).otherwise(key) if hot_keys else key,
    )
    preferred_tasks = min(
        ceil(row_count / (_TYPICAL_SHARE * ROWS_PER_TASK)), _UNBUFFERED_TASKS
    )
    num_tasks = max(
        preferred_tasks,
        ceil(row_count / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    oversized_keys = [
        key_hash for key_hash, count in hot_keys.items() if count > ROWS_PER_TASK
    ]
    _, hot_rows = (
        _estimate_row_counts(df.filter(key.isin(oversized_keys)), row_hash)
        if oversized_keys
        else (0, {})
    )
    if not hot_rows:
        return _count_by_row(rows.repartition(num_tasks, "_key"))
    is_hot = F.col("_key").isin(list(hot_rows))
    return union_by_name(
        [
            _count_by_row(rows.filter(~is_hot).repartition(num_tasks, "_key")),
            _count_by_row(rows.filter(is_hot)),
        ]
    )


def target_partition_count(spark: SparkSession, size: int) -> int | None:
    """Return a partition count that uses all cores with at most ``ROWS_PER_TASK`` rows each, or None if one suffices."""
    if size <= ROWS_PER_TASK:
        return None
    return max(ceil(size / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def repeated(df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Replicate each row ``count_col`` times and drop that column.

    Large counts are split into chunks and repartitioned before being exploded, to avoid skew.
    """
    chunks_df = df.filter(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence({count_col}, 1, -{chunk})) AS _left"
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    replicated_df = repartitioned_df.selectExpr(
        "*", f"explode(sequence(1, least(_left, {chunk}))) AS _copy"
    )
    return replicated_df.drop(count_col, "_left", "_copy")


def _to_keyed_structs(df: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a keyed struct. Grouping by the struct is about 25% faster than by individual columns."""
    return df.select(key.alias("_key"), F.struct(*df.columns).alias("_row"))


def _count_by_row(rows: DataFrame) -> DataFrame:
    """Count occurrences of each row. Grouping by the key first keeps the sort fast if a task spills."""
    return (
        rows.groupBy("_key", "_row")
        .agg(*alias_exprs(copies="count(*)"))
        .select("_row.*", "copies")
    )


def _estimate_row_counts(df: DataFrame, key: Column) -> tuple[float, dict[int, float]]:
    """Estimate the total and per-hot-key row counts from a sample. There are at most ten hot keys per task."""
    fraction = min(1.0, _SAMPLED_PER_TASK / ROWS_PER_TASK)
    key_counts_df = (
        df.sample(fraction, seed=0)
        .groupBy(key.alias("key"))
        .agg((F.count("*") / fraction).alias("size"))
    )
    hot_key_expr = F.when(
        F.col("size") > _HOT_KEY_SHARE * ROWS_PER_TASK, F.struct("key", "size")
    )
    row_count, hot_keys = key_counts_df.agg(
        F.sum("size"), F.collect_list(hot_key_expr)
    ).first()
    return row_count or 0, dict(sorted(hot_keys))
