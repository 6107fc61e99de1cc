"""Token counting without materializing token ids: each distinct pre-token in the corpus is tokenized once.

A document's count is the sum of frequency times piece count over its pre-tokens. The most frequent pre-tokens would
skew that join, so a size-bounded table of them is broadcast and joined map-side. Only rare pre-tokens are shuffled.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import sizes_to_offsets
from tillstar.llm.frames import sanitized_text
from tillstar.llm.pre_tokens import (
    PreTokenizer,
    JsonTokenizer,
    SentencePieceTokenizer,
    load_tokenizer,
)
from tillstar.llm.texts import Texts
from tillstar.sources.scratch import materialize_to_parquet

BROADCAST_BYTES = 8 * 2**20

_COMBINED_BYTES = 8 * 2**20
_ENTRY_OVERHEAD_BYTES = 8

Tokenizer = JsonTokenizer | SentencePieceTokenizer


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    The count matches what the tokenizer's own library returns for the whole text, without BOS/EOS tokens, truncation
    or padding. Null and empty texts have zero bytes and tokens. Rows with null or duplicate ids are counted
    separately, other columns are ignored, and empty input returns no rows.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    vocabulary = materialize_to_parquet(piece_counts(texts, tokenizer))
    is_common = F.col("occurrences") >= _broadcast_frequency_threshold(
        vocabulary, broadcast_bytes
    )
    common_vocabulary = (
        vocabulary.filter(is_common).select("pre_token", "n_pieces").toArrow()
    )
    partial_counts = materialize_to_parquet(
        _count_common_tokens(texts, tokenizer, common_vocabulary).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_counts = (
        partial_counts.select("row", F.inline("rare"))
        .join(vocabulary.filter(~is_common), "pre_token")
        .groupBy("row")
        .agg(F.sum(F.col("frequency").cast("long") * F.col("n_pieces")).alias("n_rare"))
    )
    n_tokens = F.col("n_common") + F.coalesce("n_rare", F.lit(0))
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def piece_counts(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus frequency (``occurrences``) and token count (``n_pieces``)."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = tokenizer.cutter()
        for batch in batches:
            counts = pc.value_counts(
                _pre_tokenize(Texts.of(batch["text"]), pre_tokenizer)[0]
            )
            yield pa.record_batch(counts.flatten(), ["pre_token", "occurrences"])

    @F.arrow_udf("int")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_counter = tokenizer.counter()
        for pre_tokens in batches:
            yield pa.array(piece_counter(pre_tokens.to_pylist()), pa.int32())

    batch_counts = texts.select("text").mapInArrow(
        count_occurrences, "pre_token string, occurrences long"
    )
    vocabulary = batch_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return vocabulary.withColumn("n_pieces", count_pieces("pre_token"))


def _broadcast_frequency_threshold(vocabulary: DataFrame, budget_bytes: int) -> int:
    """Return the smallest power of two such that pre-tokens occurring at least that often fit in ``budget_bytes``."""
    total_bytes = F.sum(F.octet_length("pre_token") + _ENTRY_OVERHEAD_BYTES)
    for bit_length, bucket_bytes in sorted(
        vocabulary.groupBy(F.length(F.bin("occurrences"))).agg(total_bytes).collect()
    )[::-1]:
        budget_bytes -= bucket_bytes
        if budget_bytes < 0:
            return 2**bit_length
    return 1


def _count_common_tokens(
    texts: DataFrame, tokenizer: Tokenizer, common_vocabulary: pa.Table
) -> DataFrame:
    """Count each document's tokens from common pre-tokens, and list its rare pre-tokens with their frequencies."""
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(
        common_vocabulary.combine_chunks()
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = tokenizer.cutter()
        vocabulary = broadcast_vocabulary.value
        for batch in batches:
            for start, chunk in Texts.of(batch["text"]).slices(_COMBINED_BYTES):
                pre_tokens, text_indices, pre_token_indices, frequencies = (
                    _pre_token_frequencies(chunk, pre_tokenizer)
                )
                matched_counts = vocabulary["n_pieces"].take(
                    pc.index_in(pre_tokens, vocabulary["pre_token"])
                )
                n_pieces = matched_counts.fill_null(-1).to_numpy()[pre_token_indices]
                rare_indices = np.flatnonzero(n_pieces < 0)
                n_common = np.bincount(
                    text_indices, np.maximum(n_pieces, 0) * frequencies, len(chunk)
                ).astype(np.int64)
                fields = [
                    pre_tokens.take(pre_token_indices[rare_indices]),
                    frequencies[rare_indices].astype(np.int32),
                ]
                rare_pre_tokens = pa.ListArray.from_arrays(
                    sizes_to_offsets(
                        np.bincount(text_indices[rare_indices], minlength=len(chunk))
                    ),
                    pa.StructArray.from_arrays(fields, ["pre_token", "frequency"]),
                )
                columns = [
                    batch["doc_id"].slice(start, len(chunk)),
                    np.diff(chunk.bounds),
                    n_common,
                    rare_pre_tokens,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "n_bytes", "n_common", "rare"]
                )

    schema = "doc_id long, n_bytes long, n_common long, rare array<struct<pre_token: string, frequency: int>>"
    return texts.mapInArrow(count_batch_tokens, schema)


def _pre_token_frequencies(
    texts: Texts, pre_tokenizer: PreTokenizer
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pre-tokens, then the text index, pre-token index and frequency of each observed pair."""
    pre_tokens, counts = _pre_tokenize(texts, pre_tokenizer)
    encoded = pre_tokens.combine_chunks().dictionary_encode()
    packed_pairs = (
        np.repeat(np.arange(len(texts)) << 32, counts) + encoded.indices.to_numpy()
    )
    packed_pairs, frequencies = np.unique(packed_pairs, return_counts=True)
    return (
        encoded.dictionary,
        packed_pairs >> 32,
        packed_pairs.astype(np.int32),
        frequencies,
    )


def _pre_tokenize(
    texts: Texts, pre_tokenizer: PreTokenizer
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return all pre-tokens in order, as zero-copy views of the text bytes, and the pre-token count of each text."""
    arrays, counts = [], []
    for _, chunk in texts.slices():
        chunk, boundaries = pre_tokenizer(chunk)
        offsets = pa.py_buffer(boundaries.astype(np.int32))
        arrays.append(
            pa.StringArray.from_buffers(
                len(boundaries) - 1, offsets, pa.py_buffer(chunk.data)
            )
        )
        counts.append(np.diff(np.searchsorted(boundaries, chunk.bounds)))
    return pa.chunked_array(arrays), np.concatenate(counts)
