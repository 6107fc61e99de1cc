from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    read_rows,
    table,
    write_corpus,
)
from tests.support import values
from tillstar.llm import queries
from tillstar.llm.boosting import BoostingParams, fit_forest
from tillstar.llm.quality_classifier import (
    drop_low_quality,
    train_classifier,
    with_score,
)


def test_forest_learns_feature_interaction_and_vectorized_scores_match_tree_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (rows[:, 0] * rows[:, 1] > 0).astype(float)
    forest = fit_forest(rows[:2000], labels[:2000], BoostingParams(feature_share=1))
    assert np.mean((forest.probabilities(rows[2000:]) > 0.5) == labels[2000:]) > 0.97

    def predict_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves))
    margins = np.array(
        [
            forest.bias + sum(predict_tree(row, *tree) for tree in trees)
            for row in rows[:50]
        ]
    )
    assert forest.probabilities(rows[:50]) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_predicts_held_out_labels_without_leakage(spark, medium_shop, tmp_path):
    labels = dict(read_rows(medium_shop, "labels", "doc_id", "quality"))
    scored = values(queries.quality_scores(spark, medium_shop))
    held_out_ids = {doc_id for doc_id, held_out, _, _ in scored if held_out}
    assert held_out_ids == {
        row[0] for row in scored if crc32(str(row[0]).encode()) % 5 == 0
    }
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scored
    )
    assert (
        np.mean(
            [
                row[3] == labels[row[0]]
                for row in scored
                if row[0] in held_out_ids & set(labels)
            ]
        )
        >= 0.97
    )

    flipped_labels = [
        (doc_id, 1 - quality if doc_id in held_out_ids else quality)
        for doc_id, quality in labels.items()
    ]
    text_only_rows = read_rows(medium_shop, "documents", "doc_id", "text")[::-1]
    assert (
        values(
            queries.quality_scores(
                spark,
                write_corpus(tmp_path, documents=text_only_rows, labels=flipped_labels),
            )
        )
        == scored
    )


def test_handles_edge_case_rows_and_labels_with_capped_training_sample(spark):
    # The odd-numbered texts are deliberately corrupted for the test.
    examples = [
        (100 + n, generate_text(n, 20 + n).replace(" ", "### " if n % 2 else " "))
        for n in range(120)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in examples]
    labels += [*labels[:5], (None, 1), (1, None), (999, 0), (100, 0)]
    rows = [
        *examples,
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 50)),
        (50, generate_text(2, 60_000)),
        examples[1],
        examples[2],
    ]
    docs = documents(spark, rows).withColumn("score", F.lit("old"))
    forest = train_classifier(docs, table(spark, "labels", labels), max_examples=50)
    scored = with_score(docs, forest).collect()
    scores = {row.text: row.score for row in scored}
    assert (
        len(scored) == len(rows)
        and scores[None] == scores[""]
        and all(0 <= score <= 1 for score in scores.values())
    )
    filtered = drop_low_quality(docs, forest).collect()
    assert [row.doc_id for row in filtered].count(102) == 2 and {
        row.score for row in filtered
    } == {"old"}
    assert {row.doc_id for row in filtered} - set(range(20)) == {
        None,
        50,
        *range(100, 220, 2),
    }
    assert_input_columns_preserved(scored + filtered)


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.8, 1)]
)
def test_scores_are_constant_with_empty_or_single_class_labels(
    spark, labels, low, high
):
    docs = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    (score,) = set(
        values(
            with_score(docs, train_classifier(docs, table(spark, "labels", labels))),
            "score",
        )
    )
    assert low <= score <= high
