"""Corpus table readers and the settings shared by the built-in queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import mixing
from tillstar.sources.files import join

FOLDS = 5

# Data mix: sources are weighted 3, 1, 2 round-robin and share a budget of 1.5x the corpus, at most two passes each.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_PASSES = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def held_out() -> Column:
    """Return whether a document is in the held-out test fold (one of five). False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())


def standard_mix_plan(sized_docs: DataFrame) -> DataFrame:
    sources = mixing.with_round_robin_weights(
        mixing.source_sizes(sized_docs), MIX_WEIGHTS
    )
    return mixing.build_mix_plan(
        sized_docs, mixing.source_targets(sources, [MIX_BUDGET], MIX_MAX_PASSES)
    )
