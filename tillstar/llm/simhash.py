"""Near-duplicate detection: connected components of SimHash fingerprints within a small Hamming distance."""

from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillstar.llm.arrays import sizes_to_offsets, expand_ranges
from tillstar.llm.components import connected_components
from tillstar.llm.frames import row_key, unique_column_name
from tillstar.llm.gray_index import PAGE_SIZE, hamming_links
from tillstar.llm.texts import Texts, iter_byte_ranges
from tillstar.operators.lookup import lookup
from tillstar.sources.scratch import materialize_to_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_BYTE_LANES = 256 * np.arange(8, dtype=np.uint16)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long. A bit is set if over half of the word shingles' XXH64 hashes set it.

    ASCII letters are lowercased, a shingle's words are joined by one space, and repeated shingles count each time.
    A text with fewer than ``shingle_words`` words is a single shingle. Null texts and texts without words return zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    _compute_fingerprints(chunk, shingle_words)
                    for _, chunk in Texts.of(texts).slices()
                ]
            )
        )

    return simhash(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id``, ``group`` and ``key`` (id and text
    hash). ``component_id`` is the smallest id in the row's connected component, including its own, and is null only
    if all of those ids are null. ``group`` is the component's smallest fingerprint.

    Every pair of fingerprints within Hamming distance ``max_distance`` is linked, with no false negatives. Texts
    without words are linked like any others. Fingerprints are deduplicated before the search, other columns are
    ignored, and empty input returns no rows.
    """
    doc_fingerprints = materialize_to_parquet(
        docs.select(
            row_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize_to_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("key.doc_id").alias("first_id")
        )
    )
    roots = connected_components(
        hamming_links(distinct_fingerprints, max_distance, page_size)
    ).withColumnRenamed("node", "fingerprint")
    group = F.coalesce("root", "fingerprint").alias("group")
    fingerprint_groups = materialize_to_parquet(
        distinct_fingerprints.join(roots, "fingerprint", "left").select(
            "fingerprint", "first_id", group
        )
    )
    component_ids = fingerprint_groups.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_docs = lookup(
        doc_fingerprints,
        lookup(fingerprint_groups.drop("first_id"), component_ids, "group"),
        "fingerprint",
    )
    return labelled_docs.select(
        "key.doc_id", "fingerprint", "component_id", "group", "key"
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep exactly one unchanged row per group: the one with the smallest id, or one of them if several tie."""
    key_column = unique_column_name(docs, "key")
    representatives = (
        groups.filter("doc_id <=> component_id")
        .groupBy("group")
        .agg(F.min("key").alias(key_column))
    )
    # Cast to the stored key's exact type so that the join and the deduplication share one shuffle of the texts.
    join_key = row_key().cast(representatives.schema[key_column].dataType)
    return (
        docs.withColumn(key_column, join_key)
        .join(representatives, key_column, "semi")
        .dropDuplicates([key_column])
        .drop(key_column)
    )


def _compute_fingerprints(texts: Texts, shingle_words: int) -> np.ndarray:
    lowercased = Texts(
        np.frombuffer(texts.data.tobytes().lower(), np.uint8), texts.bounds
    )
    words = lowercased.single_spaced().words()
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices, shingle_starts = expand_ranges(words.bounds[:-1], n_shingles)
    shingles = iter_byte_ranges(
        words.data,
        *words.byte_spans(
            shingle_starts,
            shingle_starts + np.minimum(n_words, shingle_words)[text_indices],
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingle_starts)
    )

    # A histogram of each hash byte takes an eighth of the work of counting each bit.
    bin_indices = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_LANES
    bit_counts = [
        np.bincount(bin_indices[start:end].ravel(), minlength=8 * 256).reshape(8, 256)
        @ _BITS_OF_BYTE
        for start, end in pairwise(sizes_to_offsets(n_shingles))
    ]
    majority_bits = 2 * np.reshape(bit_counts, (-1, 64)) > n_shingles[:, None]
    return np.packbits(majority_bits, bitorder="little").view("<i8")
