"""Document quality classifier: boosted trees trained only on text statistics."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import run_start_mask, ngram_hashes
from tillstar.llm.boosting import BoostingParams, Forest, fit_forest
from tillstar.llm.frames import unique_column_name, sanitized_text
from tillstar.llm.texts import CharacterClassifier, Texts

MAX_EXAMPLES = 50_000
THRESHOLD = 0.3

_CHAR_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "line_break",
    "punctuation",
    "exclamation",
    "symbol",
)
_GRAM_LENGTHS = (1, 2, 5)
_PUNCTUATION = ".,;:'\"()-«»‘’“”–—…、。，"
_SHORT_WORD, _LONG_WORD = 3, 20

STATISTICS = (
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "letter_ending_share",
    "doubled_word_share",
    *(f"repeated_{length}_gram_share" for length in _GRAM_LENGTHS),
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a forest on ``labels`` (``doc_id``, ``quality`` 0 or 1), hash-sampled to at most ``max_examples`` rows.

    Only the sample's features are collected to the driver. Null, conflicting and unmatched labels are ignored, and
    duplicates count once. If there are no usable labels, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
    )
    id_hash = F.xxhash64("doc_id")
    downsampled_df = valid_labels.filter(
        F.pmod(id_hash, max(1, valid_labels.count() // max_examples)) == 0
    )
    sample_df = F.broadcast(downsampled_df.orderBy(id_hash).limit(max_examples))

    @F.arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in _statistics_by_batch(batches):
            yield pa.ListArray.from_arrays(
                np.arange(len(features) + 1) * len(STATISTICS), features.ravel()
            )

    labelled_df = docs.select("doc_id", "text").join(sample_df, "doc_id")
    features_df = labelled_df.select(
        "doc_id", "quality", extract_features(sanitized_text()).alias("statistics")
    ).distinct()
    examples = features_df.orderBy(id_hash, "statistics").limit(max_examples).toArrow()
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_forest(features, examples["quality"].to_numpy(), params)


def with_score(docs: DataFrame, forest: Forest, name: str = "score") -> DataFrame:
    """Add the predicted probability that each full text is good quality, without a shuffle.

    Null text is scored as empty text, whose features are all zero. The score depends only on the text, so identical
    texts get the same score regardless of id. An existing column called ``name`` is replaced.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in _statistics_by_batch(batches):
            yield pa.array(forest.probabilities(features))

    return docs.withColumn(name, score(sanitized_text()))


def drop_low_quality(
    docs: DataFrame, forest: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving the input schema."""
    score_col = unique_column_name(docs, "score")
    return (
        with_score(docs, forest, score_col)
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )


def _statistics_by_batch(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    classifier = CharacterClassifier(_kind_of)
    for batch in batches:
        yield np.concatenate(
            [
                _compute_statistics(chunk, classifier.of(chunk.data))
                for _, chunk in Texts.of(batch).slices()
            ]
        )


def _compute_statistics(texts: Texts, char_classes: np.ndarray) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text: word count, per-word averages, then byte shares by character class."""
    words = texts.words()
    n_words = np.diff(words.bounds)
    sizes = words.ends - words.starts
    symbols = words.symbols()
    text_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    word_masks = [
        sizes <= _SHORT_WORD,
        sizes >= _LONG_WORD,
        char_classes[words.ends - 1] <= _CHAR_CLASSES.index("upper"),
        ~(run_start_mask(symbols) | run_start_mask(text_ids)),
    ]
    word_totals = [
        np.diff(np.append(0, np.cumsum(sizes))[words.bounds]),
        *(
            np.diff(np.searchsorted(np.flatnonzero(mask), words.bounds))
            for mask in word_masks
        ),
        *(
            _count_repeated_ngrams(symbols, text_ids, length, len(texts))
            for length in _GRAM_LENGTHS
        ),
    ]
    byte_counts = [
        np.bincount(char_classes[start:end], minlength=len(_CHAR_CLASSES))
        for start, end in pairwise(texts.bounds)
    ]
    byte_shares = (
        np.reshape(byte_counts, (-1, len(_CHAR_CLASSES)))
        / np.maximum(np.diff(texts.bounds), 1)[:, None]
    )
    return np.column_stack(
        [
            n_words,
            *(total / np.maximum(n_words, 1) for total in word_totals),
            byte_shares,
        ]
    )


def _count_repeated_ngrams(
    symbols: np.ndarray, text_ids: np.ndarray, length: int, n_texts: int
) -> np.ndarray:
    """Count the ``length``-word n-grams that duplicate an earlier one in the same text, comparing 40-bit hashes."""
    hashes = ngram_hashes(symbols, length)
    start_text_ids = text_ids[: len(hashes)]
    keys = np.sort(
        (start_text_ids << 40 | hashes >> 24)[start_text_ids == text_ids[length - 1 :]]
    )
    return np.bincount(
        (keys[~run_start_mask(keys)] >> 40).astype(np.int64), minlength=n_texts
    )


def _kind_of(character: str) -> int:
    checks = {
        "upper": character.isupper(),
        "lower": character.isalpha(),
        "digit": character.isdigit(),
        "line_break": character == "\n",
        "space": character.isspace(),
        "punctuation": character in _PUNCTUATION,
        "exclamation": character in "!?",
    }
    return _CHAR_CLASSES.index(
        next(
            (char_class for char_class, matched in checks.items() if matched), "symbol"
        )
    )
