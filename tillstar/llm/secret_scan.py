"""Detect and redact credentials using only DataFrame operations.

A trigram index selects the candidate documents for each rule, and the rule's regex runs only on those. A rule with
no required trigrams, such as the one for long hexadecimal strings, runs on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import alias_exprs
from tillstar.llm.frames import (
    left_join_column,
    evaluate_once,
    unique_column_name,
    sanitized_text,
    expand_struct,
)
from tillstar.llm.trigrams import MATCH_ALL, build_index, search, trigram_query
from tillstar.sources.scratch import materialize_to_parquet

_PREFIX_SUM_BLOCK_SIZE = 128


@dataclass(frozen=True)
class SecretRule:
    """A detection rule using leftmost, non-overlapping matches of a Java regex, which must not match the empty string.

    Capture group ``group`` holds the secret and must end where the match ends. Secrets shorter than ``min_length``
    characters are dropped. The reported span covers the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules, followed by the publicly documented formats of widely used credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{1,32}-----",
    ),
    SecretRule(
        "url_password", r"://[^\s/:@]++:([^\s/@\[]++)(?=@)", group=1, min_length=3
    ),
)


def index_documents(docs: DataFrame, trigrams: set[str] | None = None) -> DataFrame:
    """Build the documents' trigram index. Persist an index of all trigrams to try new rules without rebuilding it."""
    return build_index(
        docs.select(_index_key().alias("key"), sanitized_text().alias("text")), trigrams
    )


def with_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    name: str = "secrets",
) -> DataFrame:
    """Add an array of the secrets in each full text: ``kind``, ``start`` and ``end`` (code points, end exclusive).

    Secrets are sorted by start, then by rule, and spans from different rules may overlap. Null or empty text has none.
    Each row is verified against its own text, so null and duplicate ids are safe. An existing column called ``name``
    is replaced. If ``index`` is omitted, one is built from only the trigrams that the rules require.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError(
            "A scan needs at least one rule, and a kind of its own for each."
        )
    queries = {
        rule.kind: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != MATCH_ALL
    }
    candidate_col = unique_column_name(docs, "suspected")
    if queries:
        if index is None:
            index = index_documents(
                docs, set().union(*(query.trigrams() for query in queries.values()))
            )
        candidates = materialize_to_parquet(search(index, queries)).withColumnRenamed(
            "names", candidate_col
        )
        docs = left_join_column(docs, _index_key(), candidates, candidate_col)

    def find_secrets(text: Column) -> Column:
        scans = []
        for rule in rules:
            may_match = (
                F.array_contains(candidate_col, rule.kind)
                if rule.kind in queries
                else text.rlike(rule.pattern)
            )
            scans.append(F.when(may_match, _scan(text, rule)))
        sorted_spans = F.sort_array(
            F.flatten(F.transform(F.array_compact(F.array(*scans)), _spans))
        )
        return F.transform(sorted_spans, lambda span: span["secret"])

    return expand_struct(
        docs, F.struct(evaluate_once(sanitized_text(), find_secrets).alias(name))
    ).drop(candidate_col)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each contiguous span of secrets in ``text`` with ``mask``. Null or secret-free texts are unchanged."""
    secrets_col = unique_column_name(docs, "secrets")
    secrets = F.col(secrets_col)
    parts = F.struct(
        F.split(sanitized_text(), "").alias("characters"),
        F.array_prepend(F.sort_array(secrets["end"]), 0).alias("resumes"),
        F.array_append(secrets["start"], F.length(sanitized_text())).alias("stops"),
    )

    def apply_mask(parts: Column) -> Column:
        # With starts and ends sorted independently, text is unredacted wherever an end precedes the next start.
        def extract_gap(gap_start: Column, i: Column) -> Column:
            length = parts["stops"][i] - gap_start
            gap = F.array_join(F.slice(parts["characters"], gap_start + 1, length), "")
            return F.when((length > 0) | (i == 0) | (i == F.size(secrets)), gap)

        return F.array_join(F.transform(parts["resumes"], extract_gap), mask)

    redacted_text = F.when(
        F.size(secrets) > 0, evaluate_once(parts, apply_mask)
    ).otherwise(F.col("text"))
    return (
        with_secrets(docs, rules, name=secrets_col)
        .withColumn("text", redacted_text)
        .drop(secrets_col)
    )


def _scan(text: Column, rule: SecretRule) -> Column:
    """Return a rule's matches, the text covered by each span (null if dropped), and the gaps around the matches."""

    def get_span_text(match: Column, secret: Column) -> Column:
        return F.when(
            F.length(secret) >= rule.min_length, match if rule.whole_match else secret
        )

    matches, secrets = (
        F.regexp_extract_all(text, F.lit(rule.pattern), group)
        for group in (0, rule.group)
    )
    fields = alias_exprs(
        matches=matches,
        covered=F.zip_with(matches, secrets, get_span_text),
        gaps=F.split(text, rule.pattern),
    )
    return F.struct(*alias_exprs(kind=F.lit(rule.kind)), *fields)


def _spans(scan: Column, rank: Column) -> Column:
    """Compute spans from the cumulative lengths of matches and gaps, since Spark does not expose match offsets."""
    steps = F.zip_with(
        scan["gaps"],
        scan["matches"],
        lambda gap, match: F.length(gap) + F.length(match),
    )

    def build_span(end: Column, span_text: Column) -> Column:
        start = end - F.length(span_text)
        secret = F.struct(*alias_exprs(kind=scan["kind"], start=start, end=end))
        return F.when(
            span_text.isNotNull(),
            F.struct(*alias_exprs(start=start, rank=rank, secret=secret)),
        )

    return F.array_compact(
        F.zip_with(evaluate_once(steps, _prefix_sums), scan["covered"], build_span)
    )


def _prefix_sums(steps: Column) -> Column:
    """Compute prefix sums of a non-empty array. Appending copies the array, so long arrays are summed in blocks."""

    def running_totals(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda sums, value: F.array_append(sums, _last(sums) + value),
        )

    def merge_blocks(blocks: Column) -> Column:
        offsets = running_totals(F.transform(blocks, _last), F.lit(0))
        shifted = F.zip_with(
            blocks,
            offsets,
            lambda block, offset: F.transform(block, lambda total: total + offset),
        )
        return F.flatten(F.array_compact(shifted))

    def accumulate_block(start: Column) -> Column:
        return F.slice(
            running_totals(F.slice(steps, start, _PREFIX_SUM_BLOCK_SIZE), F.lit(0)),
            2,
            _PREFIX_SUM_BLOCK_SIZE,
        )

    return evaluate_once(
        F.transform(
            F.sequence(F.lit(1), F.size(steps), F.lit(_PREFIX_SUM_BLOCK_SIZE)),
            accumulate_block,
        ),
        merge_blocks,
    )


def _last(values: Column) -> Column:
    return F.element_at(values, -1)


def _index_key() -> Column:
    """Return the non-null join key for the index. Key collisions only produce extra candidates."""
    return F.xxhash64("doc_id")
