"""All credentials in this file are fake test data."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import physical_plan, values
from tillstar.llm import queries
from tillstar.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    index_documents,
    redact_secrets,
    with_secrets,
)
from tillstar.llm.trigrams import MATCH_ALL, build_index, search, trigram_query

REFERENCE_BASE_RULES = [
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *" \n:='\"😀é",
    "PassWord",
    "token",
    "api_key",
    "APIKEY",
    "ſecret",
    "AKIA",
    "ZZZZ0000",
    "abc012" * 2,
    "xy",
]
OTHER_FORMATS = [
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 12,
    "sk_live_" + "x" * 20,
    "AIza" + "x" * 35,
    "eyJxxxxxxxxxx.eyJxxxxxxxxxx.xxxxxxxxxx",
    "-----BEGIN TEST PRIVATE KEY-----\nxxxx\n-----END TEST PRIVATE KEY-----",
    "postgres://user:made-up@example.com",
]


def reference_scan(text, rules, whole_kinds=()):
    spans = [
        (
            match.start(0 if rule.kind in whole_kinds else rule.group),
            rule_index,
            match.end(),
            rule.kind,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return tuple((kind, start, end) for start, _, end, kind in sorted(spans))


def matches_query(query, text):
    if isinstance(query, str):
        return query.encode() in text.encode().lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def generate_edge_case_texts():
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefg",
        "token=abcde",
        'token = "' + "a1" * 20 + '"',
        "AKIA" + "Z" * 15,
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(300)]
    return [
        *texts,
        f"{generate_text(1, 50_000)} secret=made-up",
        "passwd=made-up é " * 3000,
    ]


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]+", "'aki' AND 'kia'"),
        ("(abc|abcd)x?", "'abc'"),
        ("a[bc]d.*(xyz)+", "'xyz' AND (('abd') OR ('acd'))"),
        *(
            (pattern, "")
            for pattern in (
                "[0-9a-f]{24,}",
                "abc|x",
                "(abc)*",
                "[^a]bc",
                r"\p{L}abc",
                "[a[b]]cde",
            )
        ),
    ],
)
def test_simple_regexes_compile_to_expected_trigram_queries(pattern, query):
    assert str(trigram_query(pattern)) == query and (
        trigram_query(pattern) == MATCH_ALL
    ) == (not query)


REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "bc", "abc", "Cab", "[ab]", "[^a]", "[a-c]", "."]),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "{}{}a", "({}|{})", "({})?{}", "({})+{}", "({}){{2,3}}{}"]
        ),
        inner,
        inner,
    ),
    max_leaves=6,
)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(REGEX_STRATEGY, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcC")),
    )


def test_index_search_returns_exactly_the_matching_texts(spark):
    texts = dict(enumerate(text or "" for text in generate_edge_case_texts()[:80]))
    trigram_queries = {
        pattern: trigram_query(pattern)
        for pattern in ("tokenAKIA", "(xy|Word):", "unseen")
    }
    index = build_index(
        spark.createDataFrame(list(texts.items()), "key long, text string"),
        segment_docs=16,
    )
    actual = {
        (row.key, name)
        for row in search(index, trigram_queries).collect()
        for name in row.names
    }
    assert actual == {
        (key, name)
        for key, text in texts.items()
        for name, query in trigram_queries.items()
        if matches_query(query, text)
    }


@pytest.mark.parametrize("full_index", [False, True])
def test_edge_case_spans_match_reference_scan(spark, full_index):
    rows = [
        *enumerate(generate_edge_case_texts() + OTHER_FORMATS),
        (None, "secret=made-up"),
        (4, "secret=made-up"),
        (4, "one"),
    ]
    docs = documents(spark, rows).withColumn("secrets", F.lit("old"))
    scanned = with_secrets(docs, index=index_documents(docs) if full_index else None)
    result = scanned.collect()
    expected = Counter(
        (doc_id, reference_scan(text, DEFAULT_RULES)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, tuple(row.secrets)) for row in result) == expected
    assert {secret.kind for row in result for secret in row.secrets} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert_input_columns_preserved(result)
    assert not re.search("Python|Pandas|Arrow", physical_plan(scanned))


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        None: None,
        "": "",
        "a token of 😀": "a token of 😀",
        f"😀 token = '{'a1' * 20}' é": "😀 token = '#' é",
        f"{'f' * 24}AKIA{'Z' * 16} {'0' * 30}": "# #",
        f"secret=x{'0' * 24}x{'0' * 24}x!": "secret=#!",
        "passwd=made-up é " * 3000: "passwd=# é " * 3000,
    }
    redacted = redact_secrets(documents(spark, list(enumerate(cases))), mask="#")
    assert values(redacted, "doc_id", "text") == list(enumerate(cases.values()))


def test_report_counts_and_hashes_base_rule_spans(spark, medium_shop, tmp_path):
    rows = list(
        enumerate(
            [
                *(text for (text,) in read_rows(medium_shop, "documents", "text")),
                *generate_edge_case_texts(),
            ]
        )
    )
    rows.append((-1, f"{OTHER_FORMATS[0]} token=made-up"))

    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    def build_expected_row(doc_id, text):
        base_spans, all_spans = (
            reference_scan(text, rules, whole_kinds=["assign"])
            for rules in (REFERENCE_BASE_RULES, DEFAULT_RULES)
        )
        counts = [
            sum(span[0] == rule.kind for span in base_spans)
            for rule in REFERENCE_BASE_RULES
        ]
        return (
            doc_id,
            *counts,
            sha256(format_spans(base_spans).encode()).hexdigest(),
            format_spans(all_spans),
        )

    actual = values(queries.secret_spans(spark, write_corpus(tmp_path, documents=rows)))
    assert actual == sorted(build_expected_row(*row) for row in rows)


def test_reported_assignment_starts_at_key_and_min_length_applies_to_value(
    spark, tmp_path
):
    cases = {
        "😀 token=made-up": "assign:2:15",
        "password = short": "",
        f"Secret: '{'a1' * 12}'": "assign:0:33,hex:9:33",
    }
    report = queries.secret_spans(
        spark, write_corpus(tmp_path, documents=list(enumerate(cases)))
    )
    expected = [
        (doc_id, spans, sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(cases.values())
    ]
    assert values(report, "doc_id", "spans", "base_sha256") == expected
