"""Detect credentials in text with a trigram index, using only built-in Spark functions.

A rule's regex runs only on the documents whose postings satisfy its trigram query. A rule without
required trigrams, such as one matching a run of hex digits, runs on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargomirror.llm.corpus import (
    document_key,
    isolate_columns,
    restore_columns,
    text_or_empty,
)
from cargomirror.llm.expressions import (
    with_non_inlined_columns,
    regex_matches,
    prefix_sums,
)
from cargomirror.llm.trigrams import (
    ANY_TEXT,
    candidate_documents,
    min_match_length,
    trigram_postings,
    trigram_query,
)


@dataclass(frozen=True)
class SecretRule:
    """Flags the leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.

    The pattern must use only regex syntax supported by both Java and Python.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self):
        if not min_match_length(self.pattern):
            raise ValueError(f"the pattern of {self.kind} matches the empty text")


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Matches a PEM block through its END line, allowing indentation and escaped line breaks. If the END line is missing,
# the match covers the Base64 lines directly after the header.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:[A-Za-z0-9+/=:,\\\s-]{0,16000}?-----END [A-Z ]{0,20}PRIVATE KEY-----|[A-Za-z0-9+/=\\\r\n]*)"
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", _PRIVATE_KEY),
    SecretRule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``: ``(kind, start, end)`` spans in code points, end exclusive, sorted by start and then by rule.

    ``postings`` is a precomputed ``trigram_postings(docs)``; if omitted, the required postings are built on the fly.
    Spans from different rules may overlap. Each row is scanned using its own full text, even if its id is null
    or duplicated. A null or empty text has no secrets, and empty input produces empty output.
    """
    return restore_columns(_with_secrets(docs, rules, postings), docs, "secrets")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add ``redacted_text``, replacing each ``find_secrets`` span with a placeholder for its kind, e.g. ``[ACCESS]``.

    Overlapping spans are merged and use the first span's placeholder. A null text stays null, and no rows are dropped.
    """
    df = with_non_inlined_columns(
        _with_secrets(docs, rules, postings),
        reach=F.array_prepend(F.sort_array("secrets.end"), 0),
    )

    def redact_span(span: Column, i: Column) -> Column:
        # A span overlaps no earlier span if and only if all i earlier spans end at or before its start.
        prev_end = F.col("reach")[i]
        placeholder = F.format_string("[%s]", F.upper(span["kind"]))
        return F.when(
            span["start"] >= prev_end,
            F.concat(
                F.substr("text", prev_end + 1, span["start"] - prev_end), placeholder
            ),
        )

    redacted_prefix = F.array_join(F.transform("secrets", redact_span), "")
    redacted = F.when(
        F.col("has_text"),
        F.concat(redacted_prefix, F.substr("text", F.array_max("reach") + 1)),
    )
    return restore_columns(
        df.withColumn("redacted_text", redacted), docs, "redacted_text"
    )


def _with_secrets(
    docs: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None
) -> DataFrame:
    """Isolate the input columns of ``docs`` and add ``text``, ``has_text`` and ``secrets``."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("give at least one rule, and each its own kind")
    index_queries = {
        kind: query for kind, query in queries.items() if query != ANY_TEXT
    }

    df = isolate_columns(
        docs,
        key=document_key(),
        text=text_or_empty(),
        has_text=F.col("text").isNotNull(),
    )
    if index_queries:
        if postings is None:
            postings = trigram_postings(
                docs,
                set().union(*(query.trigrams() for query in index_queries.values())),
            )
        df = df.join(candidate_documents(postings, index_queries), "key", "left")

    scans = [
        F.when(
            (
                F.array_contains("candidate_for", rule.kind)
                if rule.kind in index_queries
                else F.lit(True)
            ),
            _scan(rule),
        )
        for rule in rules
    ]
    df = with_non_inlined_columns(df, scans=F.array_compact(F.array(*scans)))
    df = with_non_inlined_columns(df, ends=F.transform("scans", _match_ends))
    sorted_spans = F.sort_array(F.flatten(F.transform("scans", _spans)))
    secrets = F.transform(
        sorted_spans,
        lambda span: F.struct(*[span[n].alias(n) for n in ("kind", "start", "end")]),
    )
    return df.withColumn("secrets", secrets)


def _scan(rule: SecretRule) -> Column:
    """Return a struct of a rule's match lengths, gap lengths and ``min_length`` checks, or null if nothing matches."""
    scan = F.struct(
        F.lit(rule.kind).alias("kind"),
        F.transform(regex_matches("text", rule.pattern), F.length).alias("lengths"),
        F.transform(F.split("text", rule.pattern), F.length).alias("gaps"),
        F.transform(
            regex_matches("text", rule.pattern, rule.group),
            lambda group: F.length(group) >= rule.min_length,
        ).alias("passed"),
    )
    return F.when(F.col("text").rlike(rule.pattern), scan)


def _match_ends(scan: Column) -> Column:
    """Return 0 followed by each match's end offset. Uses prefix sums because Spark does not report match positions."""
    return prefix_sums(
        F.transform(scan["lengths"], lambda length, i: scan["gaps"][i] + length)
    )


def _spans(scan: Column, rule: Column) -> Column:
    def build_span(length: Column, i: Column) -> Column:
        end = F.col("ends")[rule][i + 1]
        fields = (
            (end - length).alias("start"),
            rule.alias("rule"),
            end.alias("end"),
            scan["kind"].alias("kind"),
        )
        return F.when(scan["passed"][i], F.struct(*fields))

    return F.array_compact(F.transform(scan["lengths"], build_span))
