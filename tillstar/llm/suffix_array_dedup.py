"""Byte-level substring deduplication against earlier documents, using blockwise suffix arrays.

Spark shuffles all occurrences of a substring into one size-bounded shard. Each shard sorts its suffixes one bucket at
a time so that equal substrings are adjacent, then finds the earliest document for each run of equal substrings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import sizes_to_offsets, run_start_mask, expand_ranges
from tillstar.llm.difference_cover import BUCKET_SUFFIXES, SuffixSorter
from tillstar.llm.frames import evaluate_once
from tillstar.llm.passages import (
    BLOCK_BYTES,
    WindowConfig,
    distinct_passages,
    with_repeated_spans,
)
from tillstar.llm.texts import Bytes, Texts

SHARD_BYTES = 2**20


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller ``doc_id``.

    Matches never cross document boundaries and are found in the original input, before any removal. Adds or replaces
    ``removed_spans`` (maximal, in byte offsets, end exclusive) and ``kept_bytes``, which is binary because a span can
    end inside a multi-byte character.

    A null text is treated as empty. Duplicates within a document, or between rows with the same id, are kept. Rows
    with a null id never match other rows. Empty input returns no rows.
    """

    def find_spans(texts: pa.Array, doc_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        return _find_repeated_spans(texts, doc_ids, min_bytes, bucket_suffixes)

    window_config = WindowConfig(
        lambda texts: Bytes(texts.data, texts.bounds),
        min_bytes,
        max(1, min_bytes // 2),
        shard_bytes,
    )
    docs_with_spans = with_repeated_spans(
        docs,
        window_config,
        lambda passages: passages.repeated_spans(find_spans),
        block_bytes,
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return docs_with_spans.withColumn(
        "kept_bytes",
        evaluate_once(
            text_bytes, lambda value: _remove_spans(value, F.col("removed_spans"))
        ),
    )


def _find_repeated_spans(
    texts: pa.Array, doc_ids: np.ndarray, min_bytes: int, bucket_suffixes: int
) -> tuple[np.ndarray, ...]:
    """Return the passage index, start and end of each run of substrings that first occur in an earlier document."""
    distinct_texts, first_doc_ids, inverse_indices = distinct_passages(texts, doc_ids)
    shard = Texts.of(distinct_texts)
    n_substrings = np.diff(shard.bounds) - min_bytes + 1
    text_indices, positions = expand_ranges(shard.bounds[:-1], n_substrings)
    ranks = np.zeros(len(shard.data), np.int32)
    for bucket, bucket_ranks in _rank_prefixes(
        SuffixSorter(shard.data), positions, min_bytes, bucket_suffixes
    ):
        ranks[bucket] = bucket_ranks
    ranks = ranks[positions]
    min_doc_id_by_rank = np.full(len(positions), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id_by_rank, ranks, first_doc_ids[text_indices])

    substring_offsets = sizes_to_offsets(n_substrings)[inverse_indices]
    passage_indices, substring_indices = expand_ranges(
        substring_offsets, n_substrings[inverse_indices]
    )
    is_repeated = (
        min_doc_id_by_rank[ranks][substring_indices] < doc_ids[passage_indices]
    )
    boundaries = np.flatnonzero(
        run_start_mask(is_repeated) | run_start_mask(passage_indices)
    )
    run_starts = boundaries[is_repeated[boundaries]]
    run_lengths = np.diff(boundaries, append=len(is_repeated))[is_repeated[boundaries]]
    span_starts = (
        substring_indices[run_starts] - substring_offsets[passage_indices[run_starts]]
    )
    return (
        passage_indices[run_starts],
        span_starts,
        span_starts + run_lengths + min_bytes - 1,
    )


def _rank_prefixes(
    sorter: SuffixSorter,
    positions: np.ndarray,
    prefix_length: int,
    bucket_suffixes: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each sorted bucket with the dense rank of each suffix by its first ``prefix_length`` bytes."""
    last_suffix, last_rank = None, 0
    for bucket in sorter.buckets(positions, bucket_suffixes):
        predecessors = np.append(
            bucket[0] if last_suffix is None else last_suffix, bucket[:-1]
        )
        ranks = last_rank + np.cumsum(
            ~sorter.agree(predecessors, bucket, prefix_length)
        )
        yield bucket, ranks
        last_suffix, last_rank = bucket[-1], ranks[-1]


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove the byte ranges in ``spans`` from ``data``.

    The remaining segments are cast to strings because only strings can be concatenated in one step. Casts between
    binary and string are lossless.
    """
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    kept_segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.concat_ws("", kept_segments).cast("binary")
