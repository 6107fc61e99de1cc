"""Detect benchmark contamination in documents, allowing for word substitutions, insertions and deletions.

The benchmark is indexed in size-bounded shards. Each shard is broadcast for one scan of the documents, which are never
shuffled. The ``cgk`` hash selects item-sized windows as candidates, which are then verified by exact edit distance.

That hash loses alignment on clustered edits, so short n-grams of each item (anchors) also generate candidates. Anchors
don't overlap and outnumber the allowed edits, so every match contains one intact and there are no false negatives.
"""

import pickle
import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import (
    ngram_hashes,
    find_matching_indices,
    merge_spans,
    expand_ranges,
)
from tillstar.llm.cgk import SLACK, Walks, calibrate_walks
from tillstar.llm.frames import (
    left_join_column,
    row_key,
    unique_column_name,
    sanitized_text,
)
from tillstar.llm.texts import CharacterClassifier, Texts, Words
from tillstar.sources.scratch import materialize_to_parquet

SHARD_BYTES = 8 * 2**20

# Longer items are hashed in equal segments. At least one segment of a match has no more than its share of the edits.
_SEGMENT_WORDS = 64
# Each segment uses the largest of these window lengths that fits in it.
_WINDOW_LENGTHS = (1, 2, 3, 4, 5, 7, 10, 14, 19, 25, 32, 40, 50)
_BIGRAM_BITS = 22
_SLICE_BYTES = 2**21
_WINDOW_BATCH_SIZE = 2**13
_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("row", "item_id", "item_words", "edit_distance")]
)

# The average word length of a common phrase is below this many characters.
_LONG_WORD = 8
_GAP, _SPACED, _UNSPACED, _UNSPACED_MARK = range(4)
# Unicode character name prefixes for scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"(HALFWIDTH |COMBINING )?(CJK|IDEOGRAPHIC|HIRAGANA|KATAKANA|BOPOMOFO|YI|THAI|LAO|KHMER|MYANMAR|TAI|NEW TAI"
    r"|BALINESE|BUGINESE|JAVANESE)\b"
)


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy matching settings. A passage matches an ``n``-word item if it is within ``max_edit_rate * n`` word edits.

    Every such passage is found, regardless of edit positions. ``recall`` is the fraction of matches with scattered
    edits that the hash finds without anchors. Items shorter than ``min_item_words`` are ignored as common phrases,
    unless they have at least ``8 * min_item_words`` letters and digits.
    """

    max_edit_rate: float = 0.2
    recall: float = 0.99
    min_item_words: int = 5
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.max_edit_rate < 0.5
            and 0 < self.recall < 1
            and self.min_item_words > 0
        ):
            raise ValueError(
                "Give an edit rate from 0 to under 0.5, a recall between 0 and 1, and at least one word."
            )

    def edits(self, n_words: np.ndarray) -> np.ndarray:
        return (n_words * self.max_edit_rate + 1e-9).astype(np.int64)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per matching document and benchmark item.

    The output columns are ``key`` (id and text hash), ``item_id``, ``item_words`` and ``edit_distance``.

    ``benchmark`` has ``item_id`` and ``text``. Words are lowercased runs of letters and digits, so punctuation and
    whitespace are ignored. In scripts without spaces, such as Chinese, Japanese and Thai, each character with its
    combining marks is a word. The distance is the minimum over all passages of the document. Null and empty texts
    never match, null ids are preserved, and duplicate rows in either table count once.
    """
    return _find_matches(docs, _shard_benchmark(benchmark, shard_bytes), tolerance)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop rows matched by ``find_benchmark_matches``. Null texts, empty texts and clean duplicates are kept.

    The last benchmark shard is applied as a map-side filter, so with a single shard nothing is materialized or
    shuffled, however many documents are contaminated. An empty benchmark drops nothing.
    """
    *earlier_shards, last_shard = _shard_benchmark(benchmark, shard_bytes)
    if earlier_shards:
        docs = drop_contaminated(docs, _find_matches(docs, earlier_shards, tolerance))
    broadcast_index = _broadcast_index(last_shard, tolerance)

    @F.arrow_udf("boolean")
    def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = pickle.loads(broadcast_index.value)
        classifier = CharacterClassifier(_kind_of)
        for texts in batches:
            clean_mask = np.ones(len(texts), bool)
            clean_mask[
                _find_batch_matches(texts, index, classifier)["row"].to_numpy()
            ] = False
            yield pa.array(clean_mask)

    return docs.filter(is_clean(sanitized_text()))


def with_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Add or replace the ``contaminated``, ``n_items``, ``closest_item`` and ``edit_distance`` columns.

    The last two are null for clean rows. Ties for the closest item are broken by the smallest item id.
    """
    summary_name = unique_column_name(docs, "found")
    summary = F.struct(
        F.count("*").alias("n_items"),
        F.min(F.struct("edit_distance", "item_id")).alias("closest"),
    )
    summary_col = F.col(summary_name)
    columns = {
        "contaminated": summary_col.isNotNull(),
        "n_items": F.coalesce(summary_col["n_items"], F.lit(0)),
        "closest_item": summary_col["closest"]["item_id"],
        "edit_distance": summary_col["closest"]["edit_distance"],
    }
    joined = left_join_column(
        docs,
        row_key(),
        matches.groupBy("key").agg(summary.alias(summary_name)),
        summary_name,
    )
    return joined.withColumns(columns).drop(summary_name)


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows that appear in ``matches`` using an anti join."""
    key_name = unique_column_name(docs, "key")
    return (
        docs.withColumn(key_name, row_key())
        .join(matches.select(F.col("key").alias(key_name)), key_name, "anti")
        .drop(key_name)
    )


def substring_distance(item: Sequence[bytes], text: Sequence[bytes]) -> int:
    """Return the minimum edit distance from a non-empty item to any substring of the text.

    Uses Myers' bit-parallel algorithm.
    """
    word_masks: dict[bytes, int] = {}
    for position, word in enumerate(item):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    vp = full_mask
    vn = 0
    distance = len(item)
    min_distance = len(item)
    for word in text:
        eq = word_masks.get(word, 0)
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return min_distance


@dataclass(frozen=True)
class _Keys:
    """Sorted hash ``keys``, each with its item index and word offset within that item."""

    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, items: np.ndarray, offsets: np.ndarray) -> "_Keys":
        """Build from one or more rows of keys, with one column per (item, offset) pair."""
        order = np.argsort(keys.ravel())
        return cls(
            keys.ravel()[order],
            *(
                values[order % len(items)].astype(np.int32)
                for values in (items, offsets)
            )
        )


@dataclass(frozen=True)
class _SegmentTable:
    """Lookup table for the segments of one window length, keyed by the hashes of their ``windows`` and ``anchors``.

    A passage matching one of these segments contains at least ``min_bigrams`` of their bigrams within ``reach`` words.
    """

    walks: Walks
    windows: _Keys
    anchor_words: int
    anchors: _Keys
    min_bigrams: int
    reach: int


class _BenchmarkIndex:
    """Search index over one benchmark shard."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        self._ids = items["item_id"].to_pylist()
        self._words = words = _words(
            Texts.of(pc.utf8_lower(items["text"])), CharacterClassifier(_kind_of)
        )
        self._sizes = np.diff(words.bounds)
        self._edits = tolerance.edits(self._sizes)
        self._bigrams = np.zeros(2**_BIGRAM_BITS, np.uint16)
        self._tables: list[_SegmentTable] = []

        segments = [
            (item_idx, start, end - start)
            for item_idx, size in enumerate(self._sizes)
            if size >= tolerance.min_item_words
            or self._characters(item_idx) >= _LONG_WORD * tolerance.min_item_words
            for start, end in pairwise(
                np.linspace(0, size, ceil(size / _SEGMENT_WORDS) + 1).astype(int)
            )
        ]
        symbols = words.symbols()
        slots = _bigram_slots(symbols)
        for length, group in groupby(
            sorted(segments, key=_window_length), key=_window_length
        ):
            item_indices, offsets, sizes = np.array(list(group)).T
            starts = words.bounds[item_indices] + offsets
            max_edits = tolerance.edits(sizes)
            self._bigrams[slots[expand_ranges(starts, sizes - 1)[1]]] |= 1 << len(
                self._tables
            )
            max_size = min(
                (other - 1 for other in _WINDOW_LENGTHS if other > length),
                default=_SEGMENT_WORDS,
            )
            walks = calibrate_walks(
                length,
                tolerance.edits(np.int64(max_size)),
                tolerance.recall,
                tolerance.seed,
            )
            windows = _Keys.of(
                walks.keys(symbols, starts, starts + sizes), item_indices, offsets
            )
            anchor_words, segment_indices, anchor_offsets = _select_anchors(
                sizes, max_edits
            )
            hashes = ngram_hashes(symbols, anchor_words)[
                starts[segment_indices] + anchor_offsets
            ]
            anchors = _Keys.of(
                hashes,
                item_indices[segment_indices],
                offsets[segment_indices] + anchor_offsets,
            )
            min_bigrams = min(sizes - 1 - 2 * max_edits)
            max_span = max(sizes + max_edits)
            self._tables.append(
                _SegmentTable(
                    walks, windows, anchor_words, anchors, min_bigrams, max_span
                )
            )

    def matches(self, words: Words) -> Iterator[tuple[int, int | None, int, int]]:
        """Return (text index, item id, item word count, edit distance) for each matching text and item."""
        min_distances: dict[tuple[int, int], int] = {}
        for text_idx, item_idx, start, end in self._candidates(words):
            item_words = self._words.spelled(
                *self._words.bounds[item_idx : item_idx + 2]
            )
            distance = substring_distance(item_words, words.spelled(start, end))
            if distance <= min_distances.get(
                (text_idx, item_idx), self._edits[item_idx]
            ):
                min_distances[text_idx, item_idx] = distance
        return (
            (text_idx, self._ids[item_idx], self._sizes[item_idx], distance)
            for (text_idx, item_idx), distance in min_distances.items()
        )

    def _characters(self, item_idx: int) -> int:
        return sum(
            len(word.decode())
            for word in self._words.spelled(
                *self._words.bounds[item_idx : item_idx + 2]
            )
        )

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, start, end) for the word span around each run of window or anchor hits."""
        symbols = words.symbols()
        table_masks = self._bigrams[_bigram_slots(symbols)]
        hits = np.flatnonzero(table_masks)
        for table_idx, table in enumerate(self._tables):
            span_starts, span_ends = _candidate_start_spans(
                hits[table_masks[hits] & 1 << table_idx > 0], table, len(symbols)
            )
            for starts in _iter_position_batches(
                span_starts - SLACK, span_ends + SLACK, len(symbols)
            ):
                keys = table.walks.keys(
                    symbols,
                    starts,
                    words.bounds[np.searchsorted(words.bounds, starts, "right")],
                )
                yield from self._collisions(table.windows, keys, words.bounds, starts)
            for positions in _iter_position_batches(
                span_starts,
                span_ends + table.reach,
                len(symbols),
                overlap=table.anchor_words - 1,
            ):
                keys = ngram_hashes(symbols[positions], table.anchor_words)
                yield from self._collisions(
                    table.anchors, keys, words.bounds, positions[: len(keys)]
                )

    def _collisions(
        self, key_index: _Keys, keys: np.ndarray, bounds: np.ndarray, starts: np.ndarray
    ) -> Iterator:
        probes, entries = find_matching_indices(keys.ravel(), key_index.keys)
        starts = starts[probes % len(starts)]
        item_indices = key_index.items[entries]
        text_indices = np.searchsorted(bounds, starts, "right") - 1
        item_starts = starts - key_index.offsets[entries]
        margins = 2 * self._edits[item_indices] + SLACK
        pairs, pair_indices = np.unique(
            text_indices * len(self._ids) + item_indices, return_inverse=True
        )
        span_starts = np.maximum(item_starts - margins, bounds[text_indices])
        span_ends = np.minimum(
            item_starts + self._sizes[item_indices] + margins, bounds[text_indices + 1]
        )
        pair_indices, span_starts, span_ends = merge_spans(
            pair_indices, span_starts, span_ends
        )
        return zip(
            *np.divmod(pairs[pair_indices], len(self._ids)), span_starts, span_ends
        )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into one or more shards of up to roughly ``shard_bytes``."""
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    n_shards = ceil(
        (benchmark.agg(F.sum(F.octet_length(sanitized_text()) + 8)).first()[0] or 1)
        / shard_bytes
    )
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard)
        for shard in range(n_shards)
    ]


def _broadcast_index(shard: DataFrame, tolerance: MatchTolerance) -> Broadcast:
    return shard.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(_BenchmarkIndex(shard.toArrow(), tolerance))
    )


def _find_batch_matches(
    texts: pa.Array, index: _BenchmarkIndex, classifier: CharacterClassifier
) -> pa.RecordBatch:
    """Return the matches in a batch of texts, where ``row`` is the text's index in the batch."""
    rows = [
        dict(zip(_MATCH_SCHEMA.names, (row_offset + text_idx, *match)))
        for row_offset, text_slice in Texts.of(pc.utf8_lower(texts)).slices(
            _SLICE_BYTES
        )
        for text_idx, *match in index.matches(_words(text_slice, classifier))
    ]
    return pa.RecordBatch.from_pylist(rows, _MATCH_SCHEMA)


def _find_matches(
    docs: DataFrame, shards: Sequence[DataFrame], tolerance: MatchTolerance
) -> DataFrame:
    texts = docs.select(row_key().alias("key"), sanitized_text().alias("text"))
    shard_matches = [
        _find_shard_matches(texts, _broadcast_index(shard, tolerance))
        for shard in shards
    ]
    return reduce(DataFrame.union, shard_matches).distinct()


def _find_shard_matches(texts: DataFrame, broadcast_index: Broadcast) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pickle.loads(broadcast_index.value)
        classifier = CharacterClassifier(_kind_of)
        for batch in batches:
            matches = _find_batch_matches(batch["text"], index, classifier)
            yield matches.set_column(0, "key", batch["key"].take(matches["row"]))

    schema = "key struct<doc_id: long, text_hash: long>, item_id long, item_words long, edit_distance long"
    try:
        return materialize_to_parquet(texts.mapInArrow(search_partition, schema))
    finally:
        broadcast_index.unpersist()


def _select_anchors(
    sizes: np.ndarray, max_edits: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Select ``max_edits + 1`` anchors per segment. Return their common length, segment indices and offsets."""
    segment_indices, anchor_indices = expand_ranges(np.zeros_like(sizes), max_edits + 1)
    return (
        int(min(sizes // (max_edits + 1))),
        segment_indices,
        anchor_indices * sizes[segment_indices] // (max_edits[segment_indices] + 1),
    )


def _candidate_start_spans(
    hits: np.ndarray, table: _SegmentTable, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans where a match can start, given bigram hit positions. An edit breaks at most two bigrams."""
    if table.min_bigrams <= 0:
        return np.array([0]), np.array([n_words])
    last_hits = hits[table.min_bigrams - 1 :]
    earliest = last_hits + 2 - table.reach
    latest = hits[: len(last_hits)]
    valid_indices = np.flatnonzero(earliest <= latest)
    return earliest[valid_indices], latest[valid_indices] + 1


def _iter_position_batches(
    starts: np.ndarray, ends: np.ndarray, n_words: int, overlap: int = 0
) -> Iterator[np.ndarray]:
    """Return the sorted word positions covered by the spans, in bounded batches overlapping by ``overlap`` words."""
    _, starts, ends = merge_spans(
        np.zeros(len(starts)), np.maximum(starts, 0), np.minimum(ends, n_words)
    )
    positions = expand_ranges(starts, ends - starts)[1]
    return (
        positions[i : i + _WINDOW_BATCH_SIZE + overlap]
        for i in range(0, len(positions), _WINDOW_BATCH_SIZE)
    )


def _window_length(piece: tuple[int, int, int]) -> int:
    return max(length for length in _WINDOW_LENGTHS if length <= piece[2])


def _bigram_slots(symbols: np.ndarray) -> np.ndarray:
    return (ngram_hashes(symbols, 2) >> 64 - _BIGRAM_BITS).view(np.int64)


def _words(texts: Texts, classifier: CharacterClassifier) -> Words:
    labels = classifier.of(texts.data)
    # Words split on label changes, so unspaced characters alternate labels. Combining marks inherit their base's label.
    unspaced = np.flatnonzero(labels >= _UNSPACED)
    is_word_start = (labels[unspaced] == _UNSPACED) & (texts.data[unspaced] >= 0xC0)
    labels[unspaced] = _UNSPACED + np.cumsum(is_word_start) % 2
    return texts.words(labels)


def _kind_of(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category not in "LMN":
        return _GAP
    if not _UNSPACED_SCRIPT_PATTERN.match(unicodedata.name(character, "")):
        return _SPACED
    return _UNSPACED_MARK if category == "M" else _UNSPACED
