import random
import re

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
    table,
)
from tests.support import physical_plan, values
from tillstar.llm import queries
from tillstar.llm.decontamination import (
    MatchTolerance,
    find_benchmark_matches,
    decontaminate,
    drop_contaminated,
    substring_distance,
    with_contamination,
)


def reference_edit_distance(item, text):
    column = list(range(len(item) + 1))
    min_distance = column[-1]
    for word in text:
        previous, column = column, [0]
        for i, item_word in enumerate(item):
            column.append(
                min(
                    previous[i] + (item_word != word),
                    previous[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def apply_random_edits(words, n_edits, rng):
    """Apply random word insertions, substitutions and deletions and return the resulting text."""
    words = list(words)
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 1), (1, 0)]
        )
        words[pos : pos + n_removed] = [f"q{rng.randrange(1000)}"] * n_added
    return " ".join(words)


def generate_edge_case_edits(words, n_edits):
    """Yield variants of a passage with consecutive edits at the start, interior or end, or evenly spaced deletions."""
    filler = [f"q{n}" for n in range(n_edits)]
    for pos in (0, len(words) // 4, len(words) // 2, len(words) - n_edits):
        yield words[:pos] + words[pos + n_edits :]
        yield words[:pos] + filler + words[pos:]
        yield words[:pos] + filler + words[pos + n_edits :]
    deleted_positions = {n * len(words) // (n_edits + 1) for n in range(n_edits)}
    yield [word for pos, word in enumerate(words) if pos not in deleted_positions]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=90))
def test_bit_parallel_edit_distance_matches_reference(item, text):
    assert substring_distance(item, text) == reference_edit_distance(item, text)


@pytest.mark.parametrize("shard_bytes", [10**6, 15_000])
def test_meets_recall_target_at_edit_limit_and_rejects_matches_above_it(
    spark, shard_bytes
):
    rng = random.Random(5)
    items = [
        tokenize_words(generate_text(f"item {size}", size))
        for size in [*range(5, 70), 130, 300]
    ]
    rows, expected = [], set()
    for doc_id in range(8 * len(items)):
        item_id = doc_id % len(items)
        item = items[item_id]
        n_edits = len(item) // 5 if doc_id >= len(items) else len(item) // 2
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.randrange(20))} {apply_random_edits(item, n_edits, rng)} {generate_text(-doc_id, 5)}",
            )
        )
        if (
            distance := reference_edit_distance(item, tokenize_words(rows[-1][1]))
        ) <= len(item) // 5:
            expected.add((doc_id, item_id, distance))
    benchmark = table(
        spark,
        "benchmark",
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )
    matches = find_benchmark_matches(
        documents(spark, rows), benchmark, shard_bytes=shard_bytes
    )
    actual = set(values(matches, "key.doc_id", "item_id", "edit_distance"))
    assert actual <= expected and len(actual) >= 0.98 * len(expected)


@pytest.mark.parametrize("percent", [0, 20, 40])
def test_matches_passages_for_any_edit_position_including_at_text_boundaries(
    spark, percent
):
    items = {
        size: tokenize_words(generate_text(f"item {size}", size))
        for size in (5, 9, 15, 24, 40, 49, 59, 64, 130)
    }
    rows, expected = [], []
    for size, item in items.items():
        for variant in generate_edge_case_edits(item, size * percent // 100):
            for words in (variant, ["before"] * 30 + variant + ["after"] * 30):
                expected.append((len(rows), size, reference_edit_distance(item, words)))
                rows.append((len(rows), " ".join(words)))
    benchmark = table(
        spark, "benchmark", [(size, " ".join(item)) for size, item in items.items()]
    )
    docs = documents(spark, rows)
    tolerance = MatchTolerance(max_edit_rate=percent / 100)
    assert (
        values(
            find_benchmark_matches(docs, benchmark, tolerance),
            "key.doc_id",
            "item_id",
            "edit_distance",
        )
        == expected
    )
    assert values(decontaminate(docs, benchmark, tolerance)) == []


def test_items_in_scripts_without_spaces_are_compared_by_character(spark):
    # The questions, greetings and edits are synthetic test data.
    chinese = "一列火车每小时行驶八十公里，三小时后它离出发的车站有多远？"
    japanese = "りんごが12個あります。ミカンより何個おおいですか。"
    thai = "รถไฟวิ่งได้ไกลกี่กิโลเมตร"
    benchmark = table(
        spark, "benchmark", list(enumerate([chinese, japanese, thai, "你好", "สวัสดี"]))
    )
    contaminated = [
        f"请回答{chinese}谢谢",
        chinese.replace("八十", "九"),
        f"abc{japanese}",
        f"ถามว่า{thai}ครับ",
    ]
    clean = [(10, "你好，火车还没有出发。"), (11, "สวัสดี"), (12, chinese[:14])]
    docs = documents(spark, [*enumerate(contaminated), *clean])
    actual = values(
        find_benchmark_matches(docs, benchmark),
        "key.doc_id",
        "item_id",
        "item_words",
        "edit_distance",
    )
    assert actual == [(0, 0, 27, 0), (1, 0, 27, 2), (2, 1, 23, 0), (3, 2, 19, 0)]
    assert values(decontaminate(docs, benchmark)) == values(documents(spark, clean))


def test_matches_items_with_few_words_unless_below_min_character_length(spark):
    # The sequence and phrases are synthetic test data.
    items = [
        "GATTACA" * 8,
        "Kraftfahrzeughaftpflichtversicherung oder Teilkasko?",
        "здравствуйте дорогие друзья",
    ]
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 9)} {item} end")
            for doc_id, item in enumerate(items)
        ],
    )
    matches = find_benchmark_matches(
        docs, table(spark, "benchmark", list(enumerate(items)))
    )
    assert values(matches, "key.doc_id", "item_id", "item_words", "edit_distance") == [
        (0, 0, 1, 0),
        (1, 1, 3, 0),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text("item", 30)
    other_item = generate_text("other", 12)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, other_item),
        (3, None),
        (4, ""),
        (5, "one"),
        (6, "?!"),
    ]
    halves = " ".join(item.split()[:15]), " ".join(item.split()[15:])
    clean = [*enumerate([*EDGE_CASE_TEXTS, *halves]), (None, "no id"), (50, "same id")]
    contaminated = [
        (50, item),
        (50, item),
        (None, other_item),
        (51, item.upper().replace(" ", " -\n")),
    ]
    contaminated += [(52, f"{generate_text(1, 10**5)} {item}"), (53, f"{item} " * 700)]
    docs = (
        documents(spark, clean + contaminated)
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    matches = find_benchmark_matches(docs, table(spark, "benchmark", items))
    flagged = with_contamination(docs.withColumn("n_items", F.lit("old")), matches)
    assert values(
        flagged.filter("contaminated"),
        "doc_id",
        "n_items",
        "closest_item",
        "edit_distance",
    ) == [
        (None, 1, None, 0),
        *[(doc_id, 2, 1, 0) for doc_id in (50, 50, 51, 52, 53)],
    ]
    assert values(drop_contaminated(docs, matches)) == values(documents(spark, clean))
    assert values(decontaminate(docs, table(spark, "benchmark", items))) == values(
        documents(spark, clean)
    )
    assert_input_columns_preserved(flagged.collect())


def test_sharding_preserves_results_and_single_shard_avoids_join(spark):
    items = [(item_id, generate_text(f"item {item_id}", 20)) for item_id in range(12)]
    clean = [
        (100, generate_text("clean", 40)),
        (100, generate_text("clean", 40)),
        (None, None),
    ]
    docs = documents(
        spark,
        clean
        + [(item_id, f"{generate_text(item_id, 9)} {text}") for item_id, text in items],
    )
    benchmark = table(spark, "benchmark", items)
    unsharded = decontaminate(docs, benchmark)
    sharded = decontaminate(
        docs, benchmark, shard_bytes=sum(len(text) for _, text in items) // 2
    )
    assert values(unsharded) == values(sharded) == values(documents(spark, clean))
    assert "Join" not in physical_plan(unsharded) and "Join" in physical_plan(sharded)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    docs = documents(spark, [(1, generate_text(1, 20))])
    benchmark = table(spark, "benchmark", [(1, generate_text(1, 20))])
    assert values(decontaminate(docs, benchmark.limit(0))) == values(docs)
    assert values(decontaminate(docs.limit(0), benchmark)) == []


def test_flags_only_sample_documents_containing_benchmark_items(spark, medium_shop):
    items = [text for (text,) in read_rows(medium_shop, "benchmark", "text")]
    rows = sorted(read_rows(medium_shop, "documents", "doc_id", "text"))
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in rows]
    assert (
        values(
            queries.benchmark_contamination(spark, medium_shop),
            "doc_id",
            "contaminated",
        )
        == expected
    )


def test_rejects_invalid_tolerance():
    with pytest.raises(ValueError):
        MatchTolerance(recall=1)
