"""Interpretable quality filters: two fixed rules and a learned decision list, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.decision_list import DecisionList, learn_decision_list
from tillstar.llm.frames import (
    WORD_PATTERN,
    evaluate_once,
    sanitized_text,
    expand_struct,
    split_words,
)
from tillstar.sources.scratch import staged

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Regex character class for each count column.
_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_exclamations": "!?",
    "n_stops": ".,;:",
}
# Ratio features available to the rules, as (numerator, denominator).
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}
FEATURES = ("n_words", *_RATIOS)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add counts over each full text and the ``FEATURES`` derived from them, replacing columns with the same names.

    ``word_chars`` counts code points in words, ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts
    those that duplicate an earlier line. ``n_repeat_words`` counts words in five-word windows that repeat within the
    text, including the first occurrence. All are 0 for null or empty text. Each row is computed independently.
    """
    counts_df = expand_struct(docs, evaluate_once(sanitized_text(), _text_counts))
    return counts_df.withColumns(
        {
            name: F.col(num) / F.greatest(den, F.lit(1))
            for name, (num, den) in _RATIOS.items()
        }
    )


def learn_rules(stats_df: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn rules from ``labels`` (``doc_id``, ``quality`` 0 or 1) to reject bad documents that pass the fixed rules.

    All labels are used except null, conflicting and unmatched ones. If there are no low-quality examples, the decision
    list is empty and rejects nothing.
    """
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
    )
    with staged(
        stats_df.filter(~_fails_fixed_rules())
        .select("doc_id", *FEATURES)
        .join(valid_labels, "doc_id")
    ) as examples:
        return learn_decision_list(examples, FEATURES, F.col("quality") == 0)


def with_rule_results(stats_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive), the first learned ``rejecting_rule``, and ``kept``."""
    failed = _fails_fixed_rules()
    rule = rules.rejecting_rule()
    return stats_df.withColumns(
        {"base_failed": failed, "rejecting_rule": rule, "kept": ~failed & rule.isNull()}
    )


def _fails_fixed_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def _text_counts(text: Column) -> Column:
    def compute_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        other_chars = parts["marks"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_doubled_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_repeat_words": evaluate_once(words, _count_repeated_words),
            **{
                name: F.length(F.regexp_replace(other_chars, f"[^{chars}]+", ""))
                for name, chars in _CHARACTERS.items()
            },
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    parts = F.struct(
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Strip the most common characters first, so each character count scans much less text.
        F.regexp_replace(text, "[a-z ]+", "").alias("marks"),
    )
    return evaluate_once(parts, compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. A fast hash check rules out most texts; the rest are compared exactly."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = F.transform(
            dup_starts,
            lambda start, i: F.least(
                start - F.get(dup_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_window(start)))
    windows = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_window(start)).alias("window"), start.alias("start")
        ),
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) > F.size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            evaluate_once(
                evaluate_once(F.sort_array(windows), find_repeated_starts),
                count_covered_words,
            )
        )
    )
