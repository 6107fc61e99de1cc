"""Skew-aware joins between a large DataFrame and lookup tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import get_shuffle_partitions

ROWS_PER_SALT_BUCKET = 10_000
MAX_SALTED_KEYS = 10_000
_MAX_SALT_BUCKETS_PER_TASK = 4

_SALT_COUNT = "_ways"
_SALT = "_salt"
_KEY_HASH = "_key_hash"


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    piece: int = ROWS_PER_SALT_BUCKET,
    salt_by: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` with a skew-aware inner, left, semi or anti join.

    Spark broadcasts a lookup table within ``spark.sql.autoBroadcastJoinThreshold``, so ``df`` is not
    shuffled. A larger table uses a shuffle join in which keys with more than ``piece`` rows, including
    null, are salted across tasks. Detecting these hot keys takes an extra pass over the key columns,
    and computing the salt reads every column, so ``df`` should be cheap to rescan and contain only
    the required columns. If ``salt_by`` names a high-cardinality column, the salt reads only that
    column and the join keys.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    join_keys = [on] if isinstance(on, str) else list(on)
    return _skew_join(
        df,
        lookup_df,
        join_keys,
        how,
        df.select(*join_keys, salt_by) if salt_by else df,
        piece,
    )


def lookup_all(
    df: DataFrame,
    lookup_dfs: Mapping[str, DataFrame],
    piece: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Apply a left ``lookup`` for each entry of ``lookup_dfs``, which maps join keys to lookup tables.

    Hot keys are detected on the original input, so no join is computed twice.
    """
    joined_df = df
    for join_key, lookup_df in lookup_dfs.items():
        joined_df = _skew_join(joined_df, lookup_df, [join_key], "left", df, piece)
    return joined_df


def within_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    base_df: DataFrame,
    piece: int,
) -> DataFrame:
    if within_broadcast_threshold(lookup_df):
        return df.join(lookup_df, join_keys, how)
    hot_keys_df = F.broadcast(_hot_keys(base_df, join_keys, piece))

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        tagged_df = input_df.withColumn(_KEY_HASH, F.xxhash64(*join_keys)).join(
            hot_keys_df, _KEY_HASH, "left"
        )
        return tagged_df.fillna({_SALT_COUNT: 1}).drop(_KEY_HASH)

    # Unlike a random salt, a hash is stable across task retries. The partition ID spreads out duplicate rows.
    salted_df = with_salt_count(df).withColumn(
        _SALT, F.pmod(F.xxhash64(F.spark_partition_id(), *base_df.columns), _SALT_COUNT)
    )
    replicated_df = with_salt_count(lookup_df).selectExpr(
        "*", f"explode(sequence(0, {_SALT_COUNT} - 1)) AS {_SALT}"
    )
    return (
        salted_df.drop(_SALT_COUNT)
        .join(replicated_df.drop(_SALT_COUNT), [*join_keys, _SALT], how)
        .drop(_SALT)
    )


def _hot_keys(df: DataFrame, join_keys: list[str], piece: int) -> DataFrame:
    """Return the salt bucket count for each hot key, as at most ``MAX_SALTED_KEYS`` rows of 12 bytes.

    Any key beyond that limit accounts for less than 0.01% of the rows and is joined without salting.
    """
    key_counts_df = (
        df.groupBy(F.xxhash64(*join_keys).alias(_KEY_HASH))
        .count()
        .filter(f"count > {piece}")
    )
    top_keys_df = key_counts_df.orderBy(F.desc("count"), _KEY_HASH).limit(
        MAX_SALTED_KEYS
    )
    max_buckets = _MAX_SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    return top_keys_df.selectExpr(
        _KEY_HASH,
        f"CAST(least(ceil(count / {piece}), {max_buckets}) AS INT) AS {_SALT_COUNT}",
    )
