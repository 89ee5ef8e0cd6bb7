"""All credentials in this module are synthetic test data."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cargomirror.llm import queries
from cargomirror.llm.secret_scan import (
    DEFAULT_RULES,
    GENERIC_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from cargomirror.llm.trigrams import (
    ANY_TEXT,
    candidate_documents,
    trigram_postings,
    trigram_query,
)
from tests.helpers import to_multiset, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
)

FRAGMENTS = [
    *" =:\"'\n😀é",
    *"ToKeN secret API_key apikey passwd ſecret AKIA akia ABCDEFG2 0a1b2c3d = :".split(),
]
PATTERNS = [
    *(rule.pattern for rule in DEFAULT_RULES),
    *"ab(cd|ef)+gh (abc)?xyz abc|x a[bB]c{2,3}d (?:key|tok)s*_id abc[^d]efg (ab){0,2}cde éabc (?!abc)xyz".split(),
]


def matches_query(text: str, query) -> bool:
    if isinstance(query, str):
        return query in brute_force.lower_ascii(text)
    return (all if query.needs_all else any)(
        matches_query(text, term) for term in query.terms
    )


def spans(df) -> Counter:
    return Counter((row.doc_id, tuple(map(tuple, row.secrets))) for row in df.collect())


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(deadline=None, max_examples=25)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert matches_query(
        data.draw(st.from_regex(re.compile(pattern, re.ASCII))), trigram_query(pattern)
    )


def test_queries_contain_required_trigrams():
    assert trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assert (
        trigram_query("[0-9a-f]{16,}")
        == trigram_query("abc|x")
        == trigram_query("(abc)*")
        == ANY_TEXT
    )
    or_query = trigram_query("(token|secret).*=")
    assert matches_query("a TOKEN", or_query) and not matches_query(
        "toke secre", or_query
    )


def test_prebuilt_index_prunes_documents_without_changing_spans(spark):
    docs = make_documents(
        spark,
        [(1, "Token=abcdefghijklm"), (2, "a token gesture"), (3, "toke "), (4, "ab")],
    )
    postings = trigram_postings(docs)
    assert postings.filter("key.rank = 3").count() == 3
    candidates = candidate_documents(postings, {"assign": trigram_query("token")})
    assert {row.key.rank for row in candidates.collect()} == {1, 2}
    assert spans(find_secrets(docs, postings=postings)) == spans(find_secrets(docs))
    assert (
        not find_secrets(docs, postings=postings.filter("false"))
        .filter("size(secrets) > 0")
        .count()
    )


def test_handles_edge_case_rows_and_overlapping_secrets(spark, odd_docs):
    rng = Random(0)
    rows = [
        (n % 350 or None, "".join(rng.choices(FRAGMENTS, k=40))) for n in range(400)
    ]
    rows += [(1, "token=secret: abcdefghijklm"), (2, "😀 0123456789abcdef" * 3_000)]
    findings = find_secrets(
        odd_docs.unionByName(make_documents(spark, rows), allowMissingColumns=True),
        GENERIC_RULES,
    )
    expected = Counter(
        (doc_id, tuple(brute_force.secrets(text)))
        for doc_id, text in make_edge_case_rows() + rows
    )
    assert {span[0] for _, doc_spans in expected for span in doc_spans} == {
        "assign",
        "access",
        "hex",
    }
    assert spans(findings) == expected
    assert_extra_columns_preserved(find_secrets(odd_docs), "secrets")


def test_detects_known_secret_formats(spark):
    samples = {
        "private_key": "-----BEGIN MADE UP PRIVATE KEY-----",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 12,
        "web_token": ".".join(["eyJ" + "X" * 10] * 3),
    }
    findings = find_secrets(
        make_documents(
            spark, [(n, f"see {text} here") for n, text in enumerate(samples.values())]
        )
    )
    assert spans(findings) == Counter(
        (n, ((kind, 4, 4 + len(text)),))
        for n, (kind, text) in enumerate(samples.items())
    )


def test_redaction_merges_overlaps_and_covers_entire_private_keys(spark):
    begin, end = (
        f"-----{marker} MADE UP PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    cases = {
        f"😀 token=Z{'a' * 16}Z{'b' * 16}Z, AKIA{'X' * 16}{'f' * 16}é": "😀 [ASSIGN], [ACCESS][HEX]é",
        f"{begin}\nTWFk\nZQ==\n{end} and {begin}\\nTWFk\\n{end}.": "[PRIVATE_KEY] and [PRIVATE_KEY].",
        f"key:\n  {begin}\n  Proc-Type: 4,ENCRYPTED\n\n  TWFk\n  {end}\n": "key:\n  [PRIVATE_KEY]\n",
        f"{begin}\nTWFk\nTWFk (cut off)": "[PRIVATE_KEY] (cut off)",
        "token=short": "token=short",
    }
    redacted = redact_secrets(make_documents(spark, list(enumerate(cases))))
    assert dict(redacted.select("text", "redacted_text").collect()) == cases


def test_redaction_preserves_edge_case_rows_without_secrets(odd_docs, no_docs):
    redacted = redact_secrets(odd_docs)
    assert to_multiset(redacted.select("doc_id", "redacted_text")) == to_multiset(
        make_edge_case_rows()
    )
    assert_extra_columns_preserved(redacted)
    assert redact_secrets(no_docs).count() == 0


def test_handles_empty_input_and_rejects_invalid_rules(no_docs):
    assert (
        find_secrets(no_docs).count()
        == find_secrets(no_docs, GENERIC_RULES[2:]).count()
        == 0
    )
    with pytest.raises(ValueError):
        SecretRule("anything", "a*")
    with pytest.raises(ValueError):
        find_secrets(no_docs, GENERIC_RULES * 2)


def test_report_matches_brute_force_and_uses_no_python_udfs(spark, corpus_dir, corpus):
    expected = []
    for doc_id, text in corpus:
        secret_spans = brute_force.secrets(text)
        counts = Counter(span[0] for span in secret_spans)
        formatted = brute_force.format_spans(secret_spans)
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                brute_force.sha256(formatted),
                formatted,
            )
        )
    report = queries.secret_findings(spark, str(corpus_dir))
    assert to_multiset(report) == to_multiset(expected)
    assert "Python" not in get_physical_plan(report)
