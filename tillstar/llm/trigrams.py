"""A trigram inverted index, with Boolean trigram queries that prefilter texts for regex matching.

Based on Russ Cox, "Regular Expression Matching with a Trigram Index" (2012). Only ASCII trigrams are indexed, and
they are lowercased, so one index serves both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from math import ceil
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENT_DOCS = 2048

_MAX_EXPANSIONS = 32
_MAX_CLASS_SIZE = 8
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)

# Syntax that Python's parser accepts but Java, which executes the patterns, interprets differently.
_INCOMPATIBLE_SYNTAX = re.compile(r"&&|\\[v0]|\[(?:\\.|[^\]\\])*\[|\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class Query:
    """An AND of ``terms`` if ``needs_all``, otherwise an OR. A string term matches texts containing that trigram."""

    needs_all: bool
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def __str__(self) -> str:
        terms = sorted(
            repr(term) if isinstance(term, str) else f"({term})" for term in self.terms
        )
        return (" AND " if self.needs_all else " OR ").join(terms)


MATCH_ALL = Query(True, frozenset())


def trigram_query(pattern: str) -> Query:
    """Return a query that every text matching ``pattern`` satisfies.

    Falls back to ``MATCH_ALL`` if no required trigram can be derived.
    """
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _required_trigrams(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def build_index(
    texts: DataFrame,
    trigrams: Iterable[str] | None = None,
    segment_docs: int = SEGMENT_DOCS,
) -> DataFrame:
    """Build the ``postings`` list of each ``trigram``: the ``key`` of every ``text`` containing it.

    If ``trigrams`` is given, only those are indexed. Texts are hash-partitioned into segments of about
    ``segment_docs``, each with its own posting lists, so a trigram found in every text does not become a hot key.
    """
    trigram_pattern = (
        r"\p{ASCII}{3}" if trigrams is None else _trigram_regex(sorted(trigrams))
    )
    text_trigrams = F.array_distinct(
        F.regexp_extract_all("text", F.lit(f"(?i)(?=({trigram_pattern}))"), 1)
    )
    segment = F.pmod(
        F.xxhash64("key"), max(1, ceil(texts.count() / segment_docs))
    ).alias("segment")
    # Unlike explode, explode_outer gets no inferred filter, which would scan each text a second time.
    entries = texts.select(
        segment, "key", F.explode_outer(text_trigrams).alias("found")
    ).filter("found IS NOT NULL")
    return entries.groupBy("segment", F.lower("found").alias("trigram")).agg(
        F.collect_set("key").alias("postings")
    )


def search(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each matching ``key`` with the ``names`` of the queries it satisfies. No query may be ``MATCH_ALL``."""

    def evaluate(query: Query | str) -> Column:
        if isinstance(query, str):
            return F.coalesce(F.col("lists")[query], F.array())
        terms = map(evaluate, sorted(query.terms, key=str))
        return reduce(F.array_intersect if query.needs_all else F.array_union, terms)

    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    posting_lists = F.map_from_entries(
        F.collect_list(F.struct("trigram", "postings"))
    ).alias("lists")
    segments = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("segment")
        .agg(posting_lists)
    )
    query_results = [
        F.struct(F.lit(name).alias("name"), evaluate(query).alias("keys"))
        for name, query in queries.items()
    ]
    hits = segments.select(F.inline(F.array(*query_results))).select(
        "name", F.explode("keys").alias("key")
    )
    return hits.groupBy("key").agg(F.collect_set("name").alias("names"))


def _required_trigrams(sequence: Iterable[tuple]) -> Query:
    """Derive the trigram query for a parsed regex.

    Each run of elements that expands to a small set of literals requires all trigrams of at least one of them.
    """
    literal_sets, subqueries = [{""}], []
    for opcode, argument in sequence:
        expansions = _expand_element(opcode, argument)
        if extended := _concat_expansions(literal_sets[-1], expansions):
            literal_sets[-1] = extended
            continue
        literal_sets.append(expansions or {""})
        if opcode is syntax.SUBPATTERN or (opcode in _REPEATS and argument[0] > 0):
            subqueries.append(_required_trigrams(argument[-1]))
        elif opcode is syntax.BRANCH:
            subqueries.append(_any_of(map(_required_trigrams, argument[1])))
    return _all_of(
        [
            *subqueries,
            *(_any_of(map(_literal_query, literals)) for literals in literal_sets),
        ]
    )


def _expand_element(opcode: object, argument: object) -> set[str] | None:
    """Return all strings a parsed element matches, lowercased, or None unless they form a small ASCII-only set."""
    if opcode is syntax.LITERAL:
        return {chr(argument).lower()} if argument < 128 else None
    if opcode is syntax.RANGE:
        low, high = argument
        return (
            {chr(code_point).lower() for code_point in range(low, high + 1)}
            if high < 128
            else None
        )
    if opcode is syntax.IN:
        return _union_expansions(
            [_expand_element(*member) for member in argument], _MAX_CLASS_SIZE
        )
    if opcode is syntax.BRANCH:
        return _union_expansions(
            [_expand_sequence(branch) for branch in argument[1]], _MAX_EXPANSIONS
        )
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(argument[-1])
    if opcode in _REPEATS and argument[1] <= _MAX_EXPANSIONS:
        min_repeats, max_repeats, body = argument
        body_expansions = _expand_sequence(body)
        return _union_expansions(
            [
                reduce(_concat_expansions, [body_expansions] * n, {""})
                for n in range(min_repeats, max_repeats + 1)
            ],
            _MAX_EXPANSIONS,
        )
    return {""} if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT) else None


def _expand_sequence(sequence: Iterable[tuple]) -> set[str] | None:
    return reduce(
        _concat_expansions, (_expand_element(*element) for element in sequence), {""}
    )


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if not heads or not tails or len(heads) * len(tails) > _MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_expansions(expansions: list[set[str] | None], limit: int) -> set[str] | None:
    return (
        None
        if None in expansions or len(merged := set().union(*expansions)) > limit
        else merged
    )


def _literal_query(spelling: str) -> Query:
    return Query(
        True,
        frozenset(spelling[start : start + 3] for start in range(len(spelling) - 2)),
    )


def _all_of(queries: Iterable[Query]) -> Query:
    conjuncts = set(queries) - {MATCH_ALL}
    if len(conjuncts) == 1:
        return conjuncts.pop()
    return Query(
        True,
        frozenset().union(
            *(query.terms if query.needs_all else {query} for query in conjuncts)
        ),
    )


def _any_of(queries: Iterable[Query]) -> Query:
    """Combine queries with OR, dropping redundant ones whose required terms are a strict superset of another's."""
    required_terms = {
        query: query.terms if query.needs_all else {query} for query in queries
    }
    disjuncts = [
        query
        for query in required_terms
        if not any(other < required_terms[query] for other in required_terms.values())
    ]
    return disjuncts[0] if len(disjuncts) == 1 else Query(False, frozenset(disjuncts))


def _trigram_regex(trigrams: list[str]) -> str:
    """Build a regex for the sorted trigrams: a fast character-class lookahead, then one branch per shared prefix."""

    def escape(character: str) -> str:
        return character if character.isalnum() else f"\\x{ord(character):02x}"

    def build_trie_pattern(strings: list[str]) -> str:
        if len(strings) == 1:
            return "".join(map(escape, strings[0]))
        grouped = groupby(strings, key=lambda string: string[0])
        return f"(?:{'|'.join(escape(prefix) + build_trie_pattern([member[1:] for member in group]) for prefix, group in grouped)})"

    char_classes = "".join(
        f"[{''.join(map(escape, sorted(set(position_chars))))}]"
        for position_chars in zip(*trigrams)
    )
    return f"(?={char_classes}){build_trie_pattern(trigrams)}" if trigrams else "(?!)"
