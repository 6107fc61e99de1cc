"""Partition the search for repeated windows in a corpus into shards that can be processed independently.

A window's anchor is its minimizer, the minimum hash of its n-grams, so equal windows have equal anchors. A passage is
a span of text whose windows share an anchor. The steps are:

1. Hash-partition the documents into blocks of bounded size, and count the anchors in each block.
2. Drop passages whose anchor occurs only once in the corpus, since they cannot repeat. Deduplicate the rest within
   each block and route them to shards by anchor. Windows of a hot anchor are routed individually by their own hash.
3. The caller finds the repeats in each shard, which contains every occurrence of each of its windows.
4. Shuffle the matches back to their blocks and convert them to document spans.

Hashes are only used for partitioning. Repeats are detected by comparing the text itself.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.arrays import (
    sizes_to_offsets,
    collect_lists_by_key,
    run_start_mask,
    flatten_list_columns,
    ngram_hashes,
    find_matching_indices,
    merge_spans,
    expand_ranges,
    mix64,
    sliding_minimum,
)
from tillstar.llm.frames import left_join_column, row_key
from tillstar.llm.texts import Bytes, Texts, Words, iter_byte_ranges
from tillstar.session import get_shuffle_partitions
from tillstar.sources.files import Files, join
from tillstar.sources.scratch import new_run_dir, materialize_to_parquet

BLOCK_BYTES = 4 * 2**20
SPANS_SCHEMA = "doc_id long, text_hash long, starts array<int>, ends array<int>"

# Shards are groups of cells, so the shard count can be chosen after the total passage size is known.
_CELLS_PER_FULL_BLOCK = 8
_MAX_PASSAGE_WINDOWS = 120
# Sentinel id for a passage that also occurs in an earlier document of the same block, and so is not sent to a shard.
_RESOLVED = -1
# Sentinel anchor, and placeholder cell, for a window that is routed by its own hash.
_HOT = -1
# Short passages from across a block compress poorly with the shuffle's LZ4. Entropy coding saves more.
_CODEC = "zstd"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Each row holds either a block's passages for one cell, or the locations of one document's passages.
_PASSAGE_SCHEMA = (
    "cell long, n_units long, first_docs array<long>, sizes array<int>, packed binary"
)
_ROUTED_SCHEMA = f"block long, numbers array<int>, {_PASSAGE_SCHEMA}, {SPANS_SCHEMA}"

# Takes a shard's passages and their document ids. Returns the passage index, start and end of each repeated span.
SpanFinder = Callable[[pa.Array, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class WindowConfig:
    """Window size (``length``), anchor n-gram size (``gram``) and shard size (``shard_units``), in words or bytes."""

    units_of: Callable[[Texts], Words | Bytes]
    length: int
    gram: int
    shard_units: int

    def __post_init__(self):
        if not 0 < self.gram <= self.length:
            raise ValueError("A repeat must be at least one unit long.")

    @property
    def hot_count(self) -> int:
        """Skew threshold: an anchor with more passages than this could fill half a shard."""
        return max(1, self.shard_units // (4 * self.length))


@dataclass(frozen=True)
class Passages:
    """Materialized candidate passages and their source locations."""

    routed: DataFrame
    n_shards: int

    def by_shard(self, n_shards: int) -> GroupedData:
        """Group the packed passages by shard. Decode each group with ``unpack_passages``."""
        packed_df = self.routed.filter("cell IS NOT NULL")
        shard = F.pmod("cell", n_shards).alias("shard")
        return packed_df.select(
            shard, "block", "numbers", "first_docs", "sizes", "packed"
        ).groupBy("shard")

    def repeated_spans(self, find_spans: SpanFinder) -> DataFrame:
        """Run ``find_spans`` on each shard and return the matches as document spans in ``SPANS_SCHEMA``."""
        n_shards = max(self.n_shards, get_shuffle_partitions(self.routed.sparkSession))
        findings = self.by_shard(n_shards).applyInArrow(
            lambda shard: _search_shard(shard, find_spans),
            "block long, numbers array<int>, starts array<int>, ends array<int>",
        )
        places = self.routed.filter("cell IS NULL").select(
            "block", "doc_id", "text_hash", "numbers", "starts", "ends"
        )
        return (
            places.groupBy("block")
            .cogroup(findings.groupBy("block"))
            .applyInArrow(_to_document_spans, SPANS_SCHEMA)
        )


def with_repeated_spans(
    docs: DataFrame,
    config: WindowConfig,
    search: Callable[[Passages], DataFrame],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``removed_spans``: the ``start`` and ``end`` of each span that ``search`` returns in ``SPANS_SCHEMA``."""
    spark = docs.sparkSession
    run_dir = new_run_dir(spark)
    with _shuffle_cleanup(spark), Files(spark, run_dir).temporary_folder(
        run_dir
    ) as temp_dir:
        path = join(temp_dir, "passages")
        _route_passages(keyed_texts(docs), config, block_bytes).write.parquet(
            path, compression="zstd"
        )
        routed_df = spark.read.schema(_ROUTED_SCHEMA).parquet(path)
        n_shards = ceil(
            (routed_df.agg(F.sum("n_units")).first()[0] or 1) / config.shard_units
        )
        spans_df = materialize_to_parquet(search(Passages(routed_df, n_shards)))
    spans = F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"))
    keyed_df = spans_df.select(
        F.struct("doc_id", "text_hash").alias("key"), spans.alias("removed_spans")
    )
    # Never broadcast the spans: they grow with the corpus and decompress to many times their stored size. A shuffle
    # hash join avoids sorting the texts.
    joined_df = left_join_column(
        docs, row_key(), keyed_df.hint("shuffle_hash"), "removed_spans"
    )
    return joined_df.withColumn("removed_spans", F.coalesce("removed_spans", F.array()))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and binary ``text`` for rows with a non-null id and text."""
    valid_df = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    return valid_df.select(row_key().alias("key"), F.col("text").cast("binary")).select(
        "key.*", "text"
    )


def span_rows(
    docs: pa.Table, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Merge overlapping spans for the given rows of ``docs`` and return them in ``SPANS_SCHEMA``."""
    rows, starts, ends = merge_spans(rows, starts, ends)
    return _group_by_document(docs, rows, starts=starts, ends=ends)


def unpack_passages(shard: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return a shard's decompressed passages and, for each, the minimum id of its documents in the source block."""
    sizes, first_docs = flatten_list_columns(shard, "sizes", "first_docs")
    offsets = sizes_to_offsets(sizes)
    raw_sizes = np.diff(
        offsets[
            sizes_to_offsets(shard["sizes"].combine_chunks().value_lengths().to_numpy())
        ]
    )
    data = b"".join(
        map(
            pa.Codec(_CODEC).decompress, shard["packed"].to_pylist(), raw_sizes.tolist()
        )
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers), first_docs


def distinct_passages(
    texts: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, the minimum document id of each, and each input's index into the distinct texts."""
    encoded = texts.dictionary_encode()
    inverse = encoded.indices.to_numpy()
    first_docs = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(first_docs, inverse, doc_ids)
    return encoded.dictionary, first_docs, inverse


def _route_passages(
    texts: DataFrame, config: WindowConfig, block_bytes: int
) -> DataFrame:
    """Count anchors and assign candidate passages to cells (steps 1 and 2). Both reuse one shuffle of the texts."""
    total_bytes = texts.agg(F.sum(F.length("text") + 16)).first()[0] or 0
    n_blocks = max(
        ceil(total_bytes / block_bytes), get_shuffle_partitions(texts.sparkSession)
    )
    n_cells = max(ceil(_CELLS_PER_FULL_BLOCK * total_bytes / block_bytes), 1)
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text_hash"), n_blocks)
    ).groupBy("block")
    counts_df = blocks.applyInArrow(
        lambda block: _anchor_counts(block, config, n_blocks),
        "bucket long, block long, tags array<int>, counts array<int>",
    )
    shared_anchors_df = counts_df.groupBy("bucket").applyInArrow(
        lambda bucket: _shared_anchors(bucket, config.hot_count),
        "block long, anchors array<long>, hot array<boolean>",
    )
    return blocks.cogroup(shared_anchors_df.groupBy("block")).applyInArrow(
        lambda block, anchors: _block_passages(
            block, anchors, config, n_blocks, n_cells
        ),
        _ROUTED_SCHEMA,
    )


def _anchor_passages(
    units: Words | Bytes, config: WindowConfig, n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return each passage's start, window count and anchor. An anchor is a bucket id followed by a 32-bit tag."""
    minimizers = sliding_minimum(
        ngram_hashes(units.symbols(), config.gram), config.length - config.gram + 1
    )
    has_window = np.diff(units.bounds) >= config.length
    window_bounds = np.column_stack(
        [units.bounds[:-1], units.bounds[1:] - config.length + 1]
    )[has_window]
    is_boundary = np.append(run_start_mask(minimizers), True)
    is_boundary[window_bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    start_idx, end_idx = np.searchsorted(boundaries, window_bounds).T
    _, indices = expand_ranges(start_idx, end_idx - start_idx)
    starts = boundaries[indices]
    return (
        starts,
        boundaries[indices + 1] - starts,
        (mix64(minimizers[starts]) % (n_buckets << 32)).astype(np.int64),
    )


def _anchor_counts(block: pa.Table, config: WindowConfig, n_buckets: int) -> pa.Table:
    chunks = Texts.of(block["text"]).slices()
    all_anchors = np.concatenate(
        [
            _anchor_passages(config.units_of(chunk), config, n_buckets)[2]
            for _, chunk in chunks
        ]
    )
    anchors, counts = np.unique(all_anchors, return_counts=True)
    by_bucket = collect_lists_by_key(
        "bucket",
        anchors >> 32,
        tags=anchors.astype(np.int32),
        counts=counts.astype(np.int32),
    )
    return _with_block_id(block, pa.table(by_bucket))


def _shared_anchors(bucket: pa.Table, hot_count: int) -> pa.Table:
    tags, counts, blocks = flatten_list_columns(bucket, "tags", "counts", "block")
    _, inverse = np.unique(tags, return_inverse=True)
    totals = np.bincount(inverse, counts)[inverse]
    shared_idx = np.flatnonzero(totals > 1)
    anchors = tags[shared_idx].view(np.uint32).astype(np.int64) + (
        bucket["bucket"][0].as_py() << 32
    )
    return pa.table(
        collect_lists_by_key(
            "block",
            blocks[shared_idx],
            anchors=anchors,
            hot=totals[shared_idx] > hot_count,
        )
    )


def _block_passages(
    block: pa.Table,
    anchor_table: pa.Table,
    config: WindowConfig,
    n_buckets: int,
    n_cells: int,
) -> pa.Table:
    """Build a block's ``_ROUTED_SCHEMA`` rows. Distinct passages get ids in order of their first document."""
    docs = block.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    docs = docs.filter(
        run_start_mask(docs["doc_id"].to_numpy())
        | run_start_mask(docs["text_hash"].to_numpy())
    )
    anchors, is_hot = flatten_list_columns(anchor_table, "anchors", "hot")
    shared_anchors = np.sort(anchors)
    hot_anchors = np.sort(anchors[is_hot])
    id_by_text: dict[bytes, int] = {}
    locations = []
    for first_row, chunk in Texts.of(docs["text"]).slices():
        units = config.units_of(chunk)
        starts, ends, anchors = _candidates(
            units, config, n_buckets, shared_anchors, hot_anchors
        )
        texts = iter_byte_ranges(units.data, *units.byte_spans(starts, ends))
        passage_ids = np.fromiter(
            (id_by_text.setdefault(text, len(id_by_text)) for text in texts),
            np.int32,
            len(starts),
        )
        rows = np.searchsorted(units.bounds, starts, "right") - 1
        cells, offsets = (
            np.where(anchors == _HOT, _HOT, anchors % n_cells),
            units.bounds[rows],
        )
        locations.append(
            np.array(
                [
                    rows + first_row,
                    starts - offsets,
                    ends - offsets,
                    passage_ids,
                    cells,
                ],
                np.int32,
            )
        )
    rows, starts, ends, passage_ids, cells = np.concatenate(locations, axis=1)

    doc_ids = docs["doc_id"].to_numpy()[rows]
    _, first_idx = np.unique(passage_ids, return_index=True)
    texts, sizes = list(id_by_text), np.fromiter(
        map(len, id_by_text), np.int32, len(id_by_text)
    )
    cells = cells[first_idx]
    cells[cells == _HOT] = [
        crc32(texts[passage_id]) % n_cells
        for passage_id in np.flatnonzero(cells == _HOT)
    ]
    by_cell = collect_lists_by_key(
        "cell",
        cells,
        numbers=passage_ids[first_idx],
        first_docs=doc_ids[first_idx],
        sizes=sizes,
    )
    payloads = (
        b"".join(map(texts.__getitem__, ids.values.to_numpy().tolist()))
        for ids in by_cell["numbers"]
    )
    by_cell["packed"] = pa.array(
        [pa.compress(data, _CODEC, asbytes=True) for data in payloads], pa.binary()
    )
    _, cell_idx = np.unique(cells, return_inverse=True)
    by_cell["n_units"] = np.bincount(cell_idx, (ends - starts)[first_idx]).astype(
        np.int64
    )
    passage_ids = np.where(
        doc_ids > doc_ids[first_idx][passage_ids], _RESOLVED, passage_ids
    )
    by_document = _group_by_document(
        docs, rows, numbers=passage_ids, starts=starts, ends=ends
    )
    return _with_block_id(
        block,
        pa.concat_tables([pa.table(by_cell), by_document], promote_options="default"),
    )


def _candidates(
    units: Words | Bytes,
    config: WindowConfig,
    n_buckets: int,
    shared_anchors: np.ndarray,
    hot_anchors: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the start, end and anchor of each passage with a shared anchor, in order.

    Passages with a hot anchor are split into single windows. Other long passages, such as a run of one character, are
    split into equal chunks, which then count as duplicates of each other.
    """
    starts, sizes, anchors = _anchor_passages(units, config, n_buckets)
    shared_idx = np.flatnonzero(_isin_sorted(anchors, shared_anchors))
    starts = starts[shared_idx]
    sizes = sizes[shared_idx]
    anchors = anchors[shared_idx]
    is_hot = _isin_sorted(anchors, hot_anchors)
    strides = np.where(is_hot, 1, _MAX_PASSAGE_WINDOWS)
    passage_idx, chunk_idx = expand_ranges(np.zeros_like(starts), -(-sizes // strides))
    chunk_starts = starts[passage_idx] + chunk_idx * strides[passage_idx]
    chunk_ends = (
        np.minimum(chunk_starts + strides[passage_idx], (starts + sizes)[passage_idx])
        + config.length
        - 1
    )
    return chunk_starts, chunk_ends, np.where(is_hot, _HOT, anchors)[passage_idx]


def _search_shard(shard: pa.Table, find_spans: SpanFinder) -> pa.Table:
    passage_ids, blocks = flatten_list_columns(shard, "numbers", "block")
    indices, starts, ends = merge_spans(*find_spans(*unpack_passages(shard)))
    return pa.table(
        collect_lists_by_key(
            "block",
            blocks[indices],
            numbers=passage_ids[indices],
            starts=starts,
            ends=ends,
        )
    )


def _to_document_spans(places: pa.Table, findings: pa.Table) -> pa.Table:
    indexed = places.append_column("row", pa.array(np.arange(len(places))))
    passage_ids, starts, ends, rows = flatten_list_columns(
        indexed, "numbers", "starts", "ends", "row"
    )
    matches = np.array(flatten_list_columns(findings, "numbers", "starts", "ends"))
    matched_ids, match_starts, match_ends = matches[:, np.argsort(matches[0])]
    loc_idx, match_idx = find_matching_indices(passage_ids, matched_ids)
    matched_spans = [
        rows[loc_idx],
        starts[loc_idx] + match_starts[match_idx],
        starts[loc_idx] + match_ends[match_idx],
    ]
    resolved_spans = np.array([rows, starts, ends])[:, passage_ids == _RESOLVED]
    return span_rows(places, *np.concatenate([matched_spans, resolved_spans], axis=1))


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _group_by_document(
    docs: pa.Table, rows: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    by_row = collect_lists_by_key("row", rows, **columns)
    keys = docs.select(["doc_id", "text_hash"]).take(by_row.pop("row"))
    return pa.table(
        {"doc_id": keys["doc_id"], "text_hash": keys["text_hash"], **by_row}
    )


def _with_block_id(block: pa.Table, table: pa.Table) -> pa.Table:
    return table.append_column("block", pa.repeat(block["block"][0], len(table)))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action, so disk usage does not accumulate across steps."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
