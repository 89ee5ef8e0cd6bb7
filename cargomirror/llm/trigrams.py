"""A trigram inverted index, and the Boolean trigram query that every match of a regex satisfies.

This follows Cox, "Regular Expression Matching with a Trigram Index". Both the index and the queries
lowercase A-Z, so one index serves case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargomirror.llm.corpus import document_key, text_or_empty
from cargomirror.llm.expressions import lower_ascii, regex_matches

# Subpatterns with more literal expansions than this are not expanded. The query is less selective but misses no matches.
_MAX_EXPANSIONS = 8


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of ``terms`` if ``needs_all`` is true, otherwise an OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[str]:
        """Return every trigram referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Return a Boolean column that is true where the trigram array satisfies the query."""
        conditions = [
            (
                F.array_contains(doc_trigrams, t)
                if isinstance(t, str)
                else t.holds(doc_trigrams)
            )
            for t in self.terms
        ]
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions,
            F.lit(self.needs_all),
        )


ANY_TEXT = TrigramQuery(True, frozenset())


def trigram_query(pattern: str) -> TrigramQuery:
    """Return the query a text must satisfy to match ``pattern``, or ``ANY_TEXT`` if no trigram is required."""
    return _required_trigrams(regex_syntax.parse(pattern))


def min_match_length(pattern: str) -> int:
    """Return the minimum number of characters that ``pattern`` can match."""
    return regex_syntax.parse(pattern).getwidth()[0]


def trigram_postings(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build the inverted index, with one ``(trigram, key)`` row per distinct trigram in each document.

    Store it sorted by trigram to serve later scans. For a one-off scan, pass ``trigrams`` to index only those needed.
    """
    trigram_regex = "..." if trigrams is None else _build_trie_regex(trigrams)
    doc_trigrams = F.array_distinct(
        regex_matches(lower_ascii(text_or_empty()), f"(?s)(?=({trigram_regex})).", 1)
    )
    return docs.select(document_key().alias("key"), "text").select(
        F.explode(doc_trigrams).alias("trigram"), "key"
    )


def candidate_documents(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return ``(key, candidate_for)`` for documents that satisfy any query, listing the names of those queries.

    Posting lists are intersected by grouping on the document key, so frequent trigrams do not cause skew.
    """
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    doc_trigrams_df = (
        postings.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("key")
        .agg(F.collect_set("trigram").alias("has"))
    )
    matched_names = [
        F.when(query.holds(F.col("has")), F.lit(name))
        for name, query in queries.items()
    ]
    return doc_trigrams_df.select(
        "key", F.array_compact(F.array(*matched_names)).alias("candidate_for")
    ).filter(F.size("candidate_for") > 0)


def _build_trie_regex(strings: Collection[str]) -> str:
    """Build a regex for equal-length strings, nested by prefix so most positions fail on the first character."""
    if not any(strings):
        return "" if strings else "(?!)"
    branches = [
        rf"\x{{{ord(first_char):x}}}"
        + _build_trie_regex(
            {string[1:] for string in strings if string[0] == first_char}
        )
        for first_char in sorted({string[0] for string in strings})
    ]
    return f"(?:{'|'.join(branches)})"


def _combine_queries(needs_all: bool, terms: Iterable[TrigramQuery]) -> TrigramQuery:
    distinct_terms = set(terms)
    if ANY_TEXT in distinct_terms and not needs_all:
        return ANY_TEXT
    distinct_terms.discard(ANY_TEXT)
    return (
        distinct_terms.pop()
        if len(distinct_terms) == 1
        else TrigramQuery(needs_all, frozenset(distinct_terms))
    )


def _any_literal_query(literals: set[str]) -> TrigramQuery:
    return _combine_queries(
        False,
        (
            TrigramQuery(True, frozenset(s[i : i + 3] for i in range(len(s) - 2)))
            for s in literals
        ),
    )


def _required_trigrams(nodes) -> TrigramQuery:
    """Build the query for a concatenation by ANDing the queries for its literal runs and its remaining nodes."""
    terms, run_literals = [], {""}
    for opcode, value in nodes:
        node_literals = _expand_literals([(opcode, value)])
        if node_literals and len(node_literals) * len(run_literals) <= _MAX_EXPANSIONS:
            run_literals = {
                prefix + suffix for prefix in run_literals for suffix in node_literals
            }
            continue
        terms.append(_any_literal_query(run_literals))
        run_literals = node_literals or {""}
        if opcode.name == "SUBPATTERN":
            terms.append(_required_trigrams(value[-1]))
        elif opcode.name == "BRANCH":
            terms.append(_combine_queries(False, map(_required_trigrams, value[-1])))
        elif opcode.name.endswith("_REPEAT") and value[0] > 0:
            terms.append(_required_trigrams(value[-1]))
    return _combine_queries(True, [*terms, _any_literal_query(run_literals)])


def _expand_literals(nodes) -> set[str] | None:
    """Return all case-folded ASCII strings a concatenation matches, or None if they are too many or unknown."""
    literals = {""}
    for opcode, value in nodes:
        if opcode.name == "LITERAL" and value < 128:
            alternatives = [{chr(value).lower()}]
        elif opcode.name == "IN":
            alternatives = [_expand_literals([member]) for member in value]
        elif opcode.name == "SUBPATTERN":
            alternatives = [_expand_literals(value[-1])]
        elif opcode.name == "BRANCH":
            alternatives = [_expand_literals(branch) for branch in value[-1]]
        elif opcode.name.endswith("_REPEAT") and value[1] <= _MAX_EXPANSIONS:
            alternatives = [
                _expand_literals(list(value[-1]) * count)
                for count in range(value[0], value[1] + 1)
            ]
        else:
            return None
        if None in alternatives:
            return None
        literals = {
            prefix + suffix
            for prefix in literals
            for alternative in alternatives
            for suffix in alternative
        }
        if len(literals) > _MAX_EXPANSIONS:
            return None
    return literals
