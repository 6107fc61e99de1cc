"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory containing ``labels`` and
``benchmark``. All stages except the last preserve the input columns. Null text is treated as empty, rows with null or
duplicate IDs are evaluated on their own text, and every stage supports empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import (
    decontamination,
    mixing,
    quality_classifier,
    secret_scan,
    simhash,
)
from tillstar.llm.frames import unique_column_name
from tillstar.llm.tables import read_corpus_table, standard_mix_plan, training_labels
from tillstar.sources.scratch import materialize_to_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and filter out low-quality documents."""
    forest = quality_classifier.train_classifier(docs, training_labels(spark, sf_dir))
    return quality_classifier.drop_low_quality(docs, forest)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest ID in each group."""
    return simhash.drop_near_duplicates(docs, simhash.near_duplicate_groups(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars``, if present, by the change in text length."""
    if "n_chars" not in docs.columns:
        return secret_scan.redact_secrets(docs)
    length_col = unique_column_name(docs, "length")
    redacted = secret_scan.redact_secrets(docs.withColumn(length_col, F.length("text")))
    length_delta = F.coalesce(F.length("text") - F.col(length_col), F.lit(0))
    return redacted.withColumn("n_chars", F.col("n_chars") + length_delta).drop(
        length_col
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the standard mix plan, numbering each document's copies in ``copy``."""
    return mixing.apply_mix_plan(
        docs, standard_mix_plan(mixing.compute_document_sizes(docs))
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
