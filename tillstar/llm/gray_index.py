"""Link 64-bit fingerprints within a small Hamming distance, using a hierarchical index in Gray code order.

Neighbours in Gray order share most of their leading bits. Each index node stores the bits common to all fingerprints
in its subtree as two masks, ``ones`` and ``zeros``. The conflicting bits of two nodes give a lower bound on the
distance of every pair below them, so the node pair is pruned once that bound exceeds the limit. The upper levels are
DataFrames, and the leaves are size-bounded pages within which a task continues the same traversal.

For a distance of ``k``, the bits are split into ``k + 1`` blocks and indexed once per rotation of the blocks. By the
cycle lemma, every close pair has a rotation whose first ``j`` blocks differ in fewer than ``j`` bits, for every ``j``.
Pruning on these prefix limits keeps the search near the diagonal of the sort order without missing any pair.
"""

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.components import local_star_edges
from tillstar.operators.ordering import SortedRows
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import materialize_to_parquet

PAGE_SIZE = 1024
FAN_OUT = 64


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    page_size: int = PAGE_SIZE,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return edges (``high``, ``low``) with the same connected components as all pairs within ``max_distance`` bits.

    The ``fingerprint`` column must contain distinct, non-null longs. Each page pair emits a spanning forest of its
    edges, which avoids emitting every pair in a dense cluster.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("The distance must be from 0 to 31 bits.")
    block_starts = [
        64 * block // (max_distance + 1) for block in range(max_distance + 1)
    ]
    prefix_lengths = [*block_starts[1:], 64]
    pages, n_pages = _build_pages(fingerprints, block_starts, page_size)

    def alias_pages(side: str) -> DataFrame:
        return pages.select(
            "rotation",
            F.col("node").alias(side),
            F.col("values").alias(f"{side}_values"),
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, same_page, left, right in zip(*batch.columns):
                values = (
                    page.values.to_numpy().view(np.uint64) for page in (left, right)
                )
                close_pairs, shift = (
                    _find_close_pairs(*values, same_page.as_py(), prefix_lengths),
                    rotation.as_py(),
                )
                unrotated = [
                    (endpoints >> shift | endpoints << -shift % 64).view(np.int64)
                    for endpoints in close_pairs
                ]
                yield pa.record_batch(
                    list(local_star_edges(*unrotated)), ["high", "low"]
                )

    pairs = _candidate_page_pairs(pages, n_pages, prefix_lengths, fan_out)
    joined = pairs.join(alias_pages("left"), ["rotation", "left"]).join(
        alias_pages("right"), ["rotation", "right"]
    )
    repartitioned = joined.repartition(
        get_shuffle_partitions(pages.sparkSession), "rotation", "left", "right"
    )
    page_pairs = repartitioned.select(
        "rotation", F.expr("left = right").alias("same"), "left_values", "right_values"
    )
    return page_pairs.mapInArrow(find_edges, "high long, low long")


def _build_pages(
    fingerprints: DataFrame, rotations: list[int], page_size: int
) -> tuple[DataFrame, int]:
    """Return pages of rotated fingerprints in Gray order, and the number of pages per rotation."""
    rotated = fingerprints.select(
        "fingerprint", F.explode(F.lit(rotations)).alias("rotation")
    ).selectExpr(
        "rotation",
        "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation) AS value",
    )
    ranked = rotated.withColumn("gray_rank", F.col("value"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank", F.expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
        )
    # The Gray code is cyclic, so sorting ranks as signed integers only changes the starting point.
    sorted_rows = SortedRows(ranked, ["rotation", "gray_rank"])
    rows_per_rotation = max(1, sorted_rows.count // len(rotations))
    paged = sorted_rows.numbered("place", start=0).withColumn(
        "node", F.expr(f"place % {rows_per_rotation} DIV {page_size}")
    )
    pages = paged.groupBy("rotation", "node").agg(
        F.bit_and("value").alias("ones"),
        F.bit_and(F.bitwise_not("value")).alias("zeros"),
        F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias(
            "values"
        ),
    )
    return materialize_to_parquet(pages), -(-rows_per_rotation // page_size)


def _candidate_page_pairs(
    nodes: DataFrame, n_nodes: int, prefix_lengths: list[int], fan_out: int
) -> DataFrame:
    """Return a level's candidate pairs (``left <= right``) by expanding parent pairs and pruning on prefix limits."""
    if n_nodes <= 1:
        return nodes.select(
            "rotation", F.col("node").alias("left"), F.col("node").alias("right")
        )
    parents = materialize_to_parquet(
        nodes.groupBy("rotation", F.expr(f"node DIV {fan_out}").alias("parent"))
        .agg(
            F.bit_and("ones").alias("ones"),
            F.bit_and("zeros").alias("zeros"),
            F.collect_list(F.struct("node", "ones", "zeros")).alias("children"),
        )
        .withColumnRenamed("parent", "node")
    )
    pairs = _candidate_page_pairs(
        parents, -(-n_nodes // fan_out), prefix_lengths, fan_out
    )
    for side in ("left", "right"):
        children = parents.select(
            "rotation",
            F.col("node").alias(side),
            F.col("children").alias(f"{side}_children"),
        )
        pairs = pairs.join(children, ["rotation", side])
    child_pairs = pairs.withColumn("a", F.explode("left_children")).withColumn(
        "b", F.explode("right_children")
    )
    candidates = child_pairs.filter(
        F.expr("a.node <= b.node")
        & _within_prefix_limits(
            F.expr("(a.ones & b.zeros) | (a.zeros & b.ones)"), prefix_lengths
        )
    )
    return candidates.select(
        "rotation", F.col("a.node").alias("left"), F.col("b.node").alias("right")
    )


def _within_prefix_limits(diff_bits: Column, prefix_lengths: list[int]) -> Column:
    counts = (
        F.bit_count(F.shiftrightunsigned(diff_bits, 64 - length))
        for length in prefix_lengths
    )
    return reduce(and_, (count <= limit for limit, count in enumerate(counts)))


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, same_page: bool, prefix_lengths: list[int]
) -> tuple[np.ndarray, ...]:
    """Traverse the binary trees of two pages in lockstep and return the value pairs within the prefix limits."""
    depth = max(len(left) - 1, len(right) - 1, 1).bit_length()
    a = b = np.zeros(1, np.int32)
    for (a_ones, a_zeros), (b_ones, b_zeros) in zip(
        _build_tree_levels(left, depth), _build_tree_levels(right, depth)
    ):
        a = (2 * a[:, None] + np.int32([0, 0, 1, 1])).ravel()
        b = (2 * b[:, None] + np.int32([0, 1, 0, 1])).ravel()
        diff_bits = (a_ones[a] & b_zeros[b]) | (a_zeros[a] & b_ones[b])
        is_candidate = a <= b if same_page else np.ones(len(a), bool)
        for limit, length in enumerate(prefix_lengths):
            is_candidate &= np.bitwise_count(diff_bits >> 64 - length) <= limit
        a, b = a[is_candidate], b[is_candidate]
    return left[a], right[b]


def _build_tree_levels(values: np.ndarray, depth: int) -> list[np.ndarray]:
    """Build the ones and zeros masks for each level below the root. Padding leaves set both, so they never match."""
    level = np.full((2, 2**depth), np.iinfo(np.uint64).max)
    level[:, : len(values)] = values, ~values
    levels = []
    for _ in range(depth):
        levels.append(level)
        level = level[:, ::2] & level[:, 1::2]
    return levels[::-1]
