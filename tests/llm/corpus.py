"""Helpers for building small test corpora. All text in this module is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillstar.specs import spec_sql

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "a b c\x85d\x1ce",
    "😀 𝒳 日本語 Éé İ ſ",
    " a  b\n",
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "key",
    "_key",
    "fields",
    "block",
    "text_hash",
    "row",
    "group",
    "draw",
    "found",
    "suspected",
    "_salt",
)


def generate_text(seed, n_words):
    """Generate sentences of synthetic words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "né",
        "su",
        "tra",
        "ve",
        "zu",
        "ön",
        "pi",
        "dre",
        "wa",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def documents(spark, rows):
    """Build a multi-partition ``(doc_id, text)`` DataFrame with extra columns to test for internal name collisions."""
    df = spark.createDataFrame(
        _to_arrow_table("documents", rows).select(["doc_id", "text"])
    ).repartition(3)
    return df.withColumns({name: F.lit(name) for name in INTERNAL_COLUMN_NAMES})


def table(spark, name, rows):
    return spark.createDataFrame(_to_arrow_table(name, rows))


def assert_input_columns_preserved(rows):
    assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)


def write_corpus(data_dir, **tables):
    """Write the corpus tables as Parquet and return the directory path.

    Rows are tuples of the leading columns. Omitted tables are written empty.
    """
    Path(data_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def run_reference_query(name, data_dir):
    """Run the named reference query in DuckDB and return its rows as dicts."""
    with duckdb.connect() as connection:
        for corpus_table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {corpus_table} AS FROM '{data_dir}/{corpus_table}.parquet'"
            )
        cursor = connection.execute(spec_sql(name))
        return [
            dict(zip((column[0] for column in cursor.description), row))
            for row in cursor.fetchall()
        ]


def _to_arrow_table(name, rows):
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )
