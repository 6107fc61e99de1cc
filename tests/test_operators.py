"""Tests comparing distributed operators with built-in equivalents on skewed data (a third of rows share one key)."""

import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, settings, values
from tillstar.operators.lookup import lookup, lookup_all, within_broadcast_threshold
from tillstar.operators.ordering import SortedRows, quantile_groups
from tillstar.operators.reshape import literal_rows, repeated, combine_summaries

ROWS = 3000


@pytest.fixture
def skewed(spark):
    with settings(spark, LARGE_DATA_CONF):
        key_expr = (
            "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 1 THEN id % 101 END AS key"
        )
        yield spark.range(ROWS, numPartitions=24).selectExpr(
            "id", key_expr, "IF(id % 7 = 0, 'small', 'large') AS kind"
        )


def max_partition_rows(df):
    return max(values(df.groupBy(F.spark_partition_id()).count(), "count"))


def test_row_numbering_matches_global_window(skewed):
    numbered_df = SortedRows(skewed, [F.desc("key"), "id"]).numbered("n", start=10)
    assert values(numbered_df) == values(
        skewed.selectExpr("9 + row_number() OVER (ORDER BY key DESC, id) AS n", "*")
    )
    assert max_partition_rows(numbered_df) < ROWS / 5


@pytest.mark.parametrize("groups", [[], ["kind"]])
def test_running_sums_match_window_sums(skewed, groups):
    actual_df = SortedRows(skewed, ["key", "id"], groups).running_sums(
        so_far="id * 0.01"
    )
    partition = f"PARTITION BY {groups[0]}" if groups else ""
    expected_df = skewed.selectExpr(
        "id",
        f"sum(id * 0.01) OVER ({partition} ORDER BY key, id) AS a",
        f"sum(id * 0.01) OVER ({partition}) AS b",
    )
    assert values(actual_df, "id", "so_far", "so_far_total") == values(expected_df)


def test_row_numbering_handles_empty_input(skewed):
    empty_rows = SortedRows(skewed.filter("id < 0"), ["id"])
    assert (empty_rows.count, empty_rows.numbered("n").collect()) == (0, [])


def test_quantile_groups_break_ties_by_key(skewed):
    df = skewed.selectExpr("id", "coalesce(key, -3) AS a", "id % 5 * 0.25 AS b")
    quantile_exprs = quantile_groups(
        df, ["a", "b"], "id", lambda size: [size // 4, size // 2, 3 * size // 4]
    )
    expected_df = df.selectExpr(
        "id", *(f"ntile(4) OVER (ORDER BY {name}, id) AS {name}" for name in "ab")
    )
    assert values(df.selectExpr("id", *quantile_exprs).toDF(*df.columns)) == values(
        expected_df
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    names_df = spark.range(60).selectExpr("id AS key", "concat('name ', id) AS name")
    assert values(lookup(skewed, names_df, "key", how, piece=50)) == values(
        skewed.join(names_df, "key", how)
    )


def test_lookup_distributes_hot_key_and_nulls_across_partitions(spark, skewed):
    lookup_df = spark.range(101).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = lookup(skewed, lookup_df, "key", piece=50).withColumn(
        "task", F.spark_partition_id()
    )
    assert max(values(joined_df.groupBy("task", "twice").count(), "count")) < ROWS / 9


def test_lookup_all_matches_chained_left_joins(spark, skewed):
    names_df = spark.range(60).selectExpr("id AS key", "concat('name ', id) AS name")
    sizes_df = literal_rows(spark, [("large", 6)], {"kind": "string", "size": "int"})
    expected_df = skewed.join(names_df, "key", "left").join(sizes_df, "kind", "left")
    assert values(
        lookup_all(skewed, {"key": names_df, "kind": sizes_df}, piece=50)
    ) == values(expected_df)


def test_only_small_tables_are_within_broadcast_threshold(spark):
    assert within_broadcast_threshold(spark.range(1000))
    assert not within_broadcast_threshold(spark.range(10**10))


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(spark.range(1), spark.range(1), "id", "full")


def test_repeated_distributes_large_counts_across_partitions(spark):
    counts = [("none", 0), ("one", 1), ("even", 20), ("many", 2003)]
    repeated_df = repeated(
        literal_rows(spark, counts, {"name": "string", "n": "bigint"}), "n", chunk=10
    )
    assert values(repeated_df.groupBy("name").count()) == [
        ("even", 20),
        ("many", 2003),
        ("one", 1),
    ]
    assert max_partition_rows(repeated_df) < 500


def test_combine_summaries_returns_nulls_for_empty_summary(spark):
    assert values(
        combine_summaries(
            spark.sql("SELECT 1 AS a"), spark.sql("SELECT 2 AS b WHERE false")
        )
    ) == [(1, None)]
