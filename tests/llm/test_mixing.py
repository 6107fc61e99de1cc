import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    run_reference_query,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_records,
    physical_plan,
    collect_records,
    settings,
    values,
)
from tillstar.llm import mixing, queries
from tillstar.llm.tables import standard_mix_plan


def test_assigns_round_robin_weights_in_code_point_order_with_nulls_last(spark):
    sources = spark.createDataFrame(
        [(name,) for name in ("b", None, "😀", "B", "￮", "")], "source string"
    )
    weights = dict(values(mixing.with_round_robin_weights(sources, (3, 1, 2))))
    assert weights == {"": 3, "B": 1, "b": 2, "￮": 3, "😀": 1, None: 2}


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    rows = [
        ("a", 10, 3.0),
        ("b", 250, 2.0),
        ("c", 740, 1.0),
        ("d", 0, 5.0),
        ("e", 0, None),
    ]
    sources = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    targets = mixing.source_targets(sources, [0.03, 1.5, 9], max_passes=2)
    expected = [15, 10, 5, 0, 0] + [20, 500, 980, 0, 0] + [20, 500, 1480, 0, 0]
    assert [
        row[2] for row in values(targets, "budget", "source", "target")
    ] == pytest.approx(expected)


def test_mixes_are_nested_and_within_half_a_document_of_each_target(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "string(id) AS text",
        "IF(id % 3 = 0, NULL, string(id % 7)) AS source",
    )
    with settings(spark, LARGE_DATA_CONF):
        doc_sizes = mixing.compute_document_sizes(docs, size=F.col("doc_id") % 21)
        sources = mixing.with_round_robin_weights(
            mixing.source_sizes(doc_sizes), (3, 1, 2)
        )
        plan = mixing.build_mix_plan(
            doc_sizes, mixing.source_targets(sources, [0.2, 0.21, 1.5], 2)
        )
        rows = mixing.with_copies(doc_sizes, plan, F.col("draw")).collect()
    totals, copies = Counter(), {}
    for row in sorted(rows, key=lambda row: row.budget):
        totals[row.source, row.budget, row.target] += row["size"] * row.copies
        copies.setdefault(row.doc_id, []).append(row.copies)
    assert len(totals) == 24 and all(
        abs(total - target) <= 10 for (_, _, target), total in totals.items()
    )
    assert len(copies) == 30_000 and all(
        counts == sorted(counts) and counts[-1] <= 2 for counts in copies.values()
    )


def test_resamples_edge_case_rows_according_to_plan(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 50_000),
                *(generate_text(n, 20) for n in range(40)),
            ]
        ),
        (None, "x"),
        (4, "one"),
    ]
    source = F.when(F.col("doc_id") < 4, "empty").when(F.col("doc_id") % 2 == 0, "even")
    docs = documents(spark, rows).withColumns(
        {"source": source, "copy": F.lit("old"), "target": F.lit("old")}
    )
    plan = standard_mix_plan(mixing.compute_document_sizes(docs))
    planned = mixing.with_copies(docs, plan, mixing.sampling_hash()).collect()
    with settings(spark, LARGE_DATA_CONF):
        mixed = mixing.apply_mix_plan(
            docs.withColumn("meta.data", F.expr("map(1, 2)")), plan
        ).collect()
    assert len(planned) == len(rows) and {
        row.target for row in planned if row.source == "empty"
    } == {0}
    expected = [
        (row.doc_id, row.text, copy + 1)
        for row in planned
        for copy in range(row.copies)
    ]
    assert Counter((row.doc_id, row.text, row["copy"]) for row in mixed) == Counter(
        expected
    )
    assert_input_columns_preserved(planned + mixed)


def test_sample_corpus_mix_matches_reference_targets_and_is_deterministic(
    spark, medium_shop
):
    result = queries.source_mix(spark, medium_shop)
    expected = run_reference_query("source_mix_targets", medium_shop)
    assert_same_records(collect_records(result.select(*expected[0])), expected)
    deviations = result.groupBy("source").agg(
        F.expr("abs(sum(taken) - max(target)) / max(size) AS miss")
    )
    assert max(values(deviations, "miss")) <= 0.5
    assert values(result) == values(queries.source_mix(spark, medium_shop))
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))
