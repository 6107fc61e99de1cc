"""Test word-level and byte-level substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    read_rows,
    run_reference_query,
)
from tests.support import assert_same_records, collect_records, values
from tillstar.llm import queries
from tillstar.llm.difference_cover import COVER, PERIOD, SuffixSorter
from tillstar.llm.passages import SPANS_SCHEMA, WindowConfig, with_repeated_spans
from tillstar.llm.substring_dedup import remove_repeated_words
from tillstar.llm.suffix_array_dedup import remove_repeated_bytes
from tillstar.llm.suffix_automaton import SuffixAutomaton
from tillstar.llm.texts import Texts


def reference_repeat_removal(sequences, window_size):
    """Yield the ID, maximal removed spans and retained units (words or bytes) for each ``(doc_id, sequence)`` pair."""
    first_doc_ids = {}
    for doc_id, units in sorted(row for row in sequences if row[0] is not None):
        for start in range(len(units) - window_size + 1):
            first_doc_ids.setdefault(units[start : start + window_size], doc_id)
    for doc_id, units in sequences:
        removal_mask = [False] * len(units)
        for start in range(len(units) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_ids[units[start : start + window_size]] < doc_id
            ):
                removal_mask[start : start + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(units)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = tuple(
            unit for unit, is_removed in zip(units, removal_mask) if not is_removed
        )
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), retained


def generate_edge_case_rows():
    rng = random.Random(3)
    passage = generate_text(0, 70)
    words = passage.split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[passage] * 12,
        *(
            f"{generate_text(seed, 9)} {passage}\n{generate_text(-seed - 100, 9)}"
            for seed in range(1, 12)
        ),
        *(" ".join(words[3 : 3 + size]) for size in (49, 50, 51)),
        "\t " + "\n\x0b".join(words) + " ",
        *(
            " ".join(rng.choices(["a", "é", "\x00"], k=rng.randrange(120)))
            for _ in range(25)
        ),
        *[
            "ab " * 400,
            "ab " * 900,
            "z" * 5000,
            "z" * 70,
            "é" * 40,
            "è" + "é" * 40 + "ê",
        ],
        f"{generate_text(77, 30_000)} {passage} {generate_text(78, 60)} {generate_text(78, 60)}",
    ]
    ids = rng.sample(range(-200, 200), len(texts))
    same_id_text = generate_text(79, 60)
    return [
        *zip(ids, texts),
        (None, passage),
        (2**62, passage),
        (2**62, passage),
        (300, same_id_text),
        (300, f"{same_id_text} more"),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"min_words": 50},
        {"min_words": 50, "max_broadcast_shards": 0, "shard_words": 2000},
        {"min_words": 7, "shard_words": 300, "block_bytes": 20_000},
        {"min_words": 7, "shard_words": 3000, "max_broadcast_shards": 1000},
    ],
)
def test_word_dedup_matches_brute_force_with_and_without_broadcast(spark, options):
    rows = generate_edge_case_rows()
    result = remove_repeated_words(
        documents(spark, rows).withColumn("n_words", F.lit("old")), **options
    ).collect()
    sequences = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    actual = [
        (row.doc_id, tuple(row.removed_spans), tuple(row.kept_text.encode().split()))
        for row in result
    ]
    assert Counter(actual) == Counter(
        reference_repeat_removal(sequences, options["min_words"])
    )
    assert all(
        row.n_words - row.n_removed == len(row.kept_text.encode().split())
        for row in result
    )
    assert all(row.kept_text == (row.text or "") for row in result if not row.n_removed)
    assert_input_columns_preserved(result)


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 50},
        {
            "min_bytes": 50,
            "shard_bytes": 2000,
            "bucket_suffixes": 40,
            "block_bytes": 20_000,
        },
        {"min_bytes": 5, "shard_bytes": 20_000},
    ],
)
def test_byte_dedup_matches_brute_force_regardless_of_partitioning(spark, options):
    rows = generate_edge_case_rows()
    result = remove_repeated_bytes(
        documents(spark, rows).withColumn("removed_spans", F.lit(1)), **options
    ).collect()
    sequences = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    actual = [
        (row.doc_id, tuple(row.removed_spans), tuple(row.kept_bytes)) for row in result
    ]
    assert Counter(actual) == Counter(
        reference_repeat_removal(sequences, options["min_bytes"])
    )
    assert_input_columns_preserved(result)


@pytest.mark.parametrize(
    "template",
    ["{0} {hot} {1}", "{hot} a b c https://example.com/{n:04}/index.html d e"],
)
def test_phrase_in_every_document_does_not_skew_shards(spark, template):
    rows = [
        (
            n,
            template.format(
                generate_text(n, 6),
                generate_text(n + 1000, 6),
                hot=generate_text("hot", 14),
                n=n,
            ),
        )
        for n in range(600)
    ]
    shard_sizes = []

    def record_shard_sizes(passages):
        shard_sizes.extend(
            row[1]
            for row in passages.by_shard(16).agg(F.sum(F.size("sizes"))).collect()
        )
        return spark.createDataFrame([], SPANS_SCHEMA)

    with_repeated_spans(
        documents(spark, rows),
        WindowConfig(Texts.words, 20, 4, shard_units=4000),
        record_shard_sizes,
        4000,
    )
    assert len(shard_sizes) == 16 and max(shard_sizes) < 2 * sum(shard_sizes) / 16


def test_sample_corpus_word_dedup_matches_reference_query(spark, medium_shop):
    expected = run_reference_query("substring_dedup", medium_shop)
    assert_same_records(
        collect_records(queries.substring_dedup(spark, medium_shop)), expected
    )


def test_sample_corpus_byte_dedup_matches_brute_force(spark, small_shop):
    texts = {
        doc_id: text.encode()
        for doc_id, text in sorted(read_rows(small_shop, "documents", "doc_id", "text"))
    }
    expected = [
        (
            doc_id,
            len(texts[doc_id]),
            len(texts[doc_id]) - len(retained),
            len(spans),
            sha256(bytes(retained)).hexdigest(),
        )
        for doc_id, spans, retained in reference_repeat_removal(texts.items(), 50)
    ]
    assert values(queries.suffix_array_dedup(spark, small_shop)) == expected


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"a", b"ab", b"\x00", b"\xff", b"abc"]), st.integers(0, 90)
        ),
        max_size=6,
    ),
    st.sampled_from([3, 50, 10_000]),
)
def test_concatenated_buckets_equal_suffix_array(runs, bucket_size):
    data = b"".join(pattern * count for pattern, count in runs)
    buckets = SuffixSorter(np.frombuffer(data, np.uint8)).buckets(
        np.arange(len(data)), bucket_size
    )
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_bucket_size_is_bounded_when_all_bytes_are_identical():
    buckets = SuffixSorter(np.full(20_000, ord("a"), np.uint8)).buckets(
        np.arange(20_000), 1000
    )
    assert max(map(len, buckets)) < 2000


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.text("abcd", max_size=20),
    st.integers(0, 5),
)
def test_matching_statistics_use_only_earlier_documents(passages, text, doc_id):
    def longest_match_length(end):
        return max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in p for p in ["", *passages[:doc_id]])
        )

    actual = SuffixAutomaton(enumerate(passages)).matching_statistics(text, doc_id)
    assert actual == [longest_match_length(end) for end in range(1, len(text) + 1)]
