import inspect

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_corpus
from tests.support import values
from tillstar.llm import queries
from tillstar.llm.tables import read_corpus_table
from tillstar.sources.scratch import materialize_to_parquet

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    item = generate_text("item", 25)
    clean = {doc_id: generate_text(doc_id, 30 + 7 * doc_id) for doc_id in range(60)}
    # The low-quality text and the password are synthetic test data.
    low_quality = {
        100 + n: generate_text(100 + n, 30 + 14 * n).upper().replace(" ", "!! ")
        for n in range(30)
    }
    duplicates = {200: clean[3], 201: clean[59].replace("\n", " ")}
    contaminated = {300: f"{generate_text(300, 80)} {item}"}
    with_secret = {400: f"{generate_text(400, 200)} password=made-up"}
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, 500))
    texts = clean | low_quality | duplicates | contaminated | with_secret | edge_cases
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (n, text, None, [None, "a", "b"][n % 3], text and len(text) or None)
            for n, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality],
        benchmark=[(1, item)],
    )
    docs = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "*", "1 AS score", "2 AS key", "3 AS length"
    )
    expected_ids = set(texts) - set(edge_cases)
    expected_dtypes = docs.dtypes
    for (_, stage), dropped in zip(
        corpus_pipeline.STAGES, (low_quality, duplicates, contaminated, {})
    ):
        docs, expected_ids = materialize_to_parquet(
            stage(spark, docs, data_dir)
        ), expected_ids - set(dropped)
        rows_by_id = {
            row.doc_id: row for row in docs.collect() if row.doc_id not in edge_cases
        }
        assert set(rows_by_id) == expected_ids and docs.dtypes == expected_dtypes
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == clean | {
        400: with_secret[400][:-7] + "[REDACTED]"
    }
    assert all(row[4:] == (len(row.text), 1, 2, 3) for row in rows_by_id.values())

    mixed = corpus_pipeline.run(spark, data_dir).collect()
    n_output_words, n_input_words = (
        sum(len((row.text or "").split()) for row in rows)
        for rows in (mixed, rows_by_id.values())
    )
    assert {row.doc_id for row in mixed} <= expected_ids | set(
        edge_cases
    ) and n_output_words == pytest.approx(1.5 * n_input_words, rel=0.04)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_single_all_null_row_returns_one_row(spark, tmp_path, query):
    data_dir = write_corpus(
        tmp_path, documents=[()], labels=[()], benchmark=[()], pages=[()]
    )
    assert len(query(spark, data_dir).collect()) == 1
