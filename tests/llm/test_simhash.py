import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    read_rows,
)
from tests.support import LARGE_DATA_CONF, physical_plan, settings, values
from tillstar.llm import queries
from tillstar.llm.components import connected_components
from tillstar.llm.gray_index import hamming_links
from tillstar.llm.simhash import drop_near_duplicates, near_duplicate_groups


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Map each unsigned fingerprint to its connected component by comparing all pairs."""
    nodes = np.array(list(set(fingerprints)), np.uint64)
    components = {node: {node} for node in nodes.tolist()}
    for node in nodes:
        neighbors = nodes[np.bitwise_count(nodes ^ node) <= max_distance].tolist()
        if not components[int(node)].issuperset(neighbors):
            merged = set().union(*(components[neighbor] for neighbor in neighbors))
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_connected_components([value for _, value in fingerprints], 4)
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in rows_with_id
                    if other_value in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    ("max_distance", "page_size", "fan_out"),
    [(4, 1024, 64), (4, 7, 6), (1, 50, 64), (9, 100, 4)],
)
def test_hamming_index_components_match_brute_force(
    spark, max_distance, page_size, fan_out
):
    rng = random.Random(max_distance)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    seeds = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(400))]
    variants = [flip_bits(seed, max_distance + i % 2) for i, seed in enumerate(seeds)]
    fingerprints = {
        *seeds,
        *variants,
        *(flip_bits(seeds[5], rng.randrange(5)) for _ in range(400)),
    }
    df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    actual = values(
        connected_components(hamming_links(df, max_distance, page_size, fan_out))
    )
    roots = {
        signed(value): min(map(signed, component))
        for value, component in reference_connected_components(
            fingerprints, max_distance
        ).items()
    }
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_connected_components_maps_long_chains_to_smallest_node(spark):
    shuffled = random.Random(0).sample(range(100, 160), 60)
    edges = [
        (max(pair), min(pair))
        for chain in (range(-20, 20), shuffled)
        for pair in pairwise(chain)
    ]
    with settings(spark, LARGE_DATA_CONF):
        roots = values(
            connected_components(
                spark.createDataFrame(edges * 2, "high long, low long")
            )
        )
    assert roots == [(node, -20) for node in range(-19, 20)] + [
        (node, 100) for node in range(101, 160)
    ]


def test_edge_case_grouping_and_deduplication_match_brute_force(spark):
    base_text = generate_text(1, 400)
    long_text = generate_text(2, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\n\nB ",
        "É",
        "é",
        base_text,
        base_text,
        *(f"{base_text} {n}" for n in range(20)),
        long_text,
        f"x {long_text}",
    ]
    rows = [
        *enumerate(texts),
        (13, base_text),
        (13, "another text"),
        (None, base_text),
        (None, "no id"),
        (None, "NO id"),
    ]
    docs = documents(spark, rows)
    groups = near_duplicate_groups(docs)
    expected = reference_duplicate_groups(rows)
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups.collect()
    ]
    assert Counter(actual) == Counter(expected)
    with settings(spark, LARGE_DATA_CONF):
        deduplicated = drop_near_duplicates(docs, groups)
        assert "Exchange" not in physical_plan(deduplicated).partition("Join")[0]
        deduplicated_rows = deduplicated.collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [*{component_id for _, _, component_id in expected}, 13]
    )
    assert_input_columns_preserved(deduplicated_rows)


def test_sample_corpus_groups_match_brute_force(spark, medium_shop):
    expected = reference_duplicate_groups(
        sorted(read_rows(medium_shop, "documents", "doc_id", "text"))
    )
    actual = values(queries.simhash_groups(spark, medium_shop))
    assert actual == [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
