"""Word-level substring deduplication against earlier documents, using matching statistics on suffix automata.

Every passage that may be repeated is assigned to a size-bounded reference shard, with one automaton per shard.
With few shards, the automata are broadcast and whole documents are streamed through them. With more, the broadcast
would grow linearly with the corpus and the work quadratically, so each passage is matched only against its own
shard's automaton. Both strategies give the same result.
"""

import pickle
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.frames import sanitized_text, expand_struct
from tillstar.llm.passages import (
    BLOCK_BYTES,
    SPANS_SCHEMA,
    Passages,
    WindowConfig,
    distinct_passages,
    keyed_texts,
    span_rows,
    unpack_passages,
    with_repeated_spans,
)
from tillstar.llm.suffix_automaton import SuffixAutomaton
from tillstar.llm.texts import Texts

SHARD_WORDS = 200_000
MAX_BROADCAST_SHARDS = 4

_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 50,
    shard_words: int = SHARD_WORDS,
    max_broadcast_shards: int = MAX_BROADCAST_SHARDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are compared exactly, ignoring whitespace. Matches are found in the original input, before any removal.
    Adds or replaces ``removed_spans`` (maximal, in word offsets, end exclusive), ``n_words``, ``n_removed`` and
    ``kept_text``, which is the text without the removed words and their trailing whitespace.

    A null text has no words and gets an empty ``kept_text``. Duplicates within a document, or between rows with the
    same id, are kept. Rows with a null id never match other rows. Empty input returns no rows.
    """

    def find_spans(passages: Passages) -> DataFrame:
        if passages.n_shards <= max_broadcast_shards:
            return _stream_documents(keyed_texts(docs), passages, min_words)
        return passages.repeated_spans(
            lambda texts, doc_ids: _find_matches(
                _build_automaton(texts, doc_ids), texts, doc_ids, min_words
            )
        )

    window_config = WindowConfig(
        lambda texts: texts.single_spaced().words(),
        min_words,
        max(1, min_words // 3),
        shard_words,
    )
    docs_with_spans = with_repeated_spans(docs, window_config, find_spans, block_bytes)
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "n_words long, n_removed long, kept_text string"
    )
    return expand_struct(
        docs_with_spans, remove_spans_udf(sanitized_text(), "removed_spans")
    )


def _stream_documents(
    texts: DataFrame, passages: Passages, min_words: int
) -> DataFrame:
    """Build the automata on executors, broadcast them, and deserialize one at a time to match documents map-side."""

    def build_shard_automaton(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "automaton": [
                    cloudpickle.dumps(_build_automaton(*unpack_passages(shard)))
                ]
            }
        )

    automaton_rows = (
        passages.by_shard(passages.n_shards)
        .applyInArrow(build_shard_automaton, "automaton binary")
        .collect()
    )
    broadcast_automata = texts.sparkSession.sparkContext.broadcast(
        [bytes(row.automaton) for row in automaton_rows]
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            if matches := [
                _find_matches(pickle.loads(pickled), batch["text"], doc_ids, min_words)
                for pickled in broadcast_automata.value
            ]:
                yield from span_rows(
                    pa.table(batch), *np.concatenate(matches, axis=1)
                ).to_batches()

    return texts.mapInArrow(match_batches, SPANS_SCHEMA).distinct()


def _build_automaton(texts: pa.Array, doc_ids: np.ndarray) -> SuffixAutomaton:
    distinct_texts, first_doc_ids, _ = distinct_passages(texts, doc_ids)
    order = np.argsort(first_doc_ids)
    return SuffixAutomaton(
        zip(first_doc_ids[order].tolist(), _word_lists(distinct_texts.take(order)))
    )


def _find_matches(
    automaton: SuffixAutomaton, texts: pa.Array, doc_ids: np.ndarray, min_words: int
) -> np.ndarray:
    """Find matches of at least ``min_words`` with earlier documents, as a (3, n) array of text index, start and end."""
    spans = [
        (text_index, start, end)
        for text_index, (doc_id, words) in enumerate(
            zip(doc_ids.tolist(), _word_lists(texts))
        )
        for start, end in automaton.maximal_spans(words, doc_id, min_words)
    ]
    return np.array(spans, np.int64).reshape(-1, 3).T


def _word_lists(texts: pa.Array) -> Iterable[list[bytes]]:
    return (text.as_py().split() for text in texts)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    n_words = np.concatenate(
        [np.diff(chunk.words().bounds) for _, chunk in Texts.of(texts).slices()]
    )
    n_removed = np.zeros(len(texts), np.int64)
    kept_texts = texts.cast(pa.binary()).to_pylist()
    for text_index in np.flatnonzero(spans.value_lengths().to_numpy()):
        words = _WORD_AND_SPACE.findall(kept_texts[text_index])
        for span in reversed(spans[text_index].as_py()):
            del words[span["start"] : span["end"]]
        n_removed[text_index] = n_words[text_index] - len(words)
        kept_texts[text_index] = kept_texts[text_index].removesuffix(
            kept_texts[text_index].lstrip()
        ) + b"".join(words)
    fields = [n_words, n_removed, pa.array(kept_texts, pa.string())]
    return pa.StructArray.from_arrays(fields, ["n_words", "n_removed", "kept_text"])
