import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    read_rows,
    run_reference_query,
    table,
)
from tests.support import assert_same_records, physical_plan, collect_records
from tillstar.llm import queries
from tillstar.llm.decision_list import Condition, DecisionList, learn_decision_list
from tillstar.llm.frames import WORD_PATTERN
from tillstar.llm.quality_rules import learn_rules, with_statistics, with_rule_results
from tillstar.llm.tables import held_out

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_counts_match_reference_and_base_rules_apply_without_labels(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "x\n\nx\n \n \nx\r\nx",
        "<a>#*$%&|",
        generate_text(1, 9),
        generate_text(1, 10),
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(40)))
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(2, 5)} {generate_text(3, size)} {generate_text(2, 5)}"
        for size in (39, 40, 60_000)
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "one")]
    statistics = with_statistics(
        documents(spark, rows).withColumns(
            {"n_words": F.lit("old"), "kept": F.lit("old")}
        )
    )
    rules = learn_rules(statistics, table(spark, "labels", [(None, 0), (14, None)]))
    result = with_rule_results(statistics, rules).collect()
    expected = Counter((doc_id, *reference_counts(text or "")) for doc_id, text in rows)
    assert (
        Counter((row.doc_id, *(row[name] for name in COUNTS)) for row in result)
        == expected
    )
    assert rules == DecisionList() and all(
        row.kept != row.base_failed for row in result
    )
    assert_input_columns_preserved(result)
    assert not re.search("Python|Pandas|Arrow", physical_plan(statistics))


def test_learns_conjunctions_from_noisy_labels(spark):
    df = spark.range(4000).selectExpr(
        "id", *(f"pmod(xxhash64(id, '{name}'), 100) AS {name}" for name in "abc")
    )
    ground_truth = F.expr("(a > 15 AND b <= 15) OR c <= 7")
    model = learn_decision_list(
        df.where("id < 3000"), "abc", ground_truth != F.expr("id % 50 = 0")
    )
    assert (
        df.where("id >= 3000")
        .where(model.rejecting_rule().isNotNull() != ground_truth)
        .count()
        <= 20
    )
    assert len(model.rules) <= 5


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("id", True, 1.5), Condition("id", False, 2.0)),
            (Condition("id", True, 0.0),),
        )
    )
    assert (
        rules.sql()
        == "CASE WHEN `id` > 1.5D AND `id` <= 2.0D THEN 1 WHEN `id` > 0.0D THEN 2 END"
    )
    assert [
        row[0] for row in spark.range(4).select(rules.rejecting_rule()).collect()
    ] == [None, 2, 1, 2]


def test_sample_corpus_counts_match_reference_and_rules_predict_held_out_labels(
    spark, medium_shop
):
    result = queries.quality_rule_verdicts(spark, medium_shop)
    assert_same_records(
        collect_records(result.select("doc_id", *COUNTS)),
        run_reference_query("base_quality_counts", medium_shop),
    )
    labels = dict(read_rows(medium_shop, "labels", "doc_id", "quality"))
    held_out_rows = [
        row
        for row in result.where(held_out() & ~F.col("base_failed")).collect()
        if row.doc_id in labels
    ]
    assert sum(row.kept == labels[row.doc_id] for row in held_out_rows) >= 0.97 * len(
        held_out_rows
    )
    assert (
        any(not row.kept for row in held_out_rows)
        and not result.where("base_failed AND kept").count()
    )
