"""Queries that run each operator on a full table in a data directory and return one summary row per document or page."""

import os
from dataclasses import replace
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import (
    decontamination,
    mixing,
    quality_classifier,
    quality_rules,
    secret_scan,
)
from tillstar.llm.simhash import near_duplicate_groups
from tillstar.llm.substring_dedup import remove_repeated_words
from tillstar.llm.suffix_array_dedup import remove_repeated_bytes
from tillstar.llm.tables import (
    held_out,
    read_corpus_table,
    standard_mix_plan,
    training_labels,
)
from tillstar.llm.token_counts import count_tokens
from tillstar.llm.warc_reader import read_archives
from tillstar.llm.warc_writer import parse_page_id, write_archives
from tillstar.sources.scratch import new_run_dir, materialize_to_parquet

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the context length.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts_df = count_tokens(_read_documents(spark, data_dir), tokenizer_file)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word sequences seen in earlier documents. Return the removed word count and a digest of the rest."""
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x09-\x0D]\s*|\x20\s+", " ")
    )
    return remove_repeated_words(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents. Return the removed byte count and a digest of the rest."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with up to 20% of its words edited, and report the closest match."""
    docs = _read_documents(spark, data_dir)
    matches = decontamination.find_benchmark_matches(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.with_contamination(docs, matches).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, including repeats, and its source's target."""
    sizes_df = mixing.compute_document_sizes(
        read_corpus_table(spark, data_dir, "documents")
    )
    return mixing.with_copies(
        sizes_df, standard_mix_plan(sizes_df), F.col("draw")
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in a new directory, read them back and summarize each page's record."""
    archive_dir = output_dir or new_run_dir(spark)
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    is_response = headers["warc-type"] == "response"
    size = F.when(is_response, F.length("payload")).otherwise(
        F.col("http_headers")["content-length"].cast("long")
    )
    header_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    digest = F.when(is_response, F.sha2("payload", 256)).otherwise(header_digest)
    return read_archives(spark, archive_dir).select(
        parse_page_id(headers["warc-record-id"]).alias("page_id"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, from a classifier trained without held-out labels."""
    docs = _read_documents(spark, data_dir)
    forest = quality_classifier.train_classifier(docs, training_labels(spark, data_dir))
    predicted = (F.col("score") >= quality_classifier.THRESHOLD).cast("int")
    scored_df = quality_classifier.with_score(docs, forest)
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the fixed and learned quality rules."""
    stats_df = materialize_to_parquet(
        quality_rules.with_statistics(_read_documents(spark, data_dir)).drop("text")
    )
    rules = quality_rules.learn_rules(stats_df, training_labels(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results_df = quality_rules.with_rule_results(stats_df, rules)
    return results_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejecting_rule"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches.

    Base rule spans cover the whole match, so an assignment's span runs from the name to the end of the value.
    """
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rules = [
        replace(rule, whole_match=rule.kind in base_kinds)
        for rule in secret_scan.DEFAULT_RULES
    ]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.with_secrets(_read_documents(spark, data_dir), rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
