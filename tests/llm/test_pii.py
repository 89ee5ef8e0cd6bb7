"""All names, addresses and numbers in this module are synthetic test data."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cargomirror.llm import queries
from cargomirror.llm.pii import (
    find_personal_data,
    find_spans,
    fit_pii_model,
    redact_personal_data,
)
from cargomirror.llm.pii_examples import EXAMPLE_COLUMNS, generate_examples
from cargomirror.llm.pii_features import (
    FEATURE_BITS,
    TokenRuns,
    find_candidate_regions,
    token_bounds,
)
from cargomirror.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from cargomirror.llm.semi_crf import PLAIN, Segments, decode_entities, loss_gradient
from tests.helpers import to_multiset
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    prose,
)

FRAGMENTS = [
    *"..@@ -+(é1",
    "ab",
    "x.y",
    "255",
    "256",
    "007",
    "4111 1111",
    "1111 1111",
    "555-0100",
    ".1.2",
]
NUM_LABELS = 3


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_examples(spark))


def make_token_runs(*texts: str) -> TokenRuns:
    return TokenRuns([(text, token_bounds(text)) for text in texts])


def enumerate_segmentations(runs: TokenRuns, start: int, end: int):
    if start == end:
        yield []
    for stop in range(start + 1, end + 1):
        for label in range(NUM_LABELS):
            if stop == start + 1 if label == PLAIN else runs.may_be_entity(start, stop):
                yield from (
                    [(start, stop, label), *rest]
                    for rest in enumerate_segmentations(runs, stop, end)
                )


def score(runs: TokenRuns, segments: list[tuple], weights: np.ndarray) -> float:
    start, end, label = np.array(segments).T
    transitions = weights[-NUM_LABELS:][[PLAIN, *label], [*label, PLAIN]]
    return weights[runs.features(start, end), label[:, None]].sum() + transitions.sum()


def random_weights(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(
        0, 0.3, ((1 << FEATURE_BITS) + NUM_LABELS, NUM_LABELS)
    )


@settings(deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert sorted(find_pattern_spans(text)) == sorted(
        brute_force.find_structured_pii(text)
    )


def test_pattern_matching_takes_linear_time_on_long_inputs():
    assert (
        find_pattern_spans(f"{'a' * 10**6} @ {'1' * 10**6} {'0' * 10**4}1.2.3.4")[0][0]
        == "ip"
    )


@pytest.mark.parametrize("seed", range(4))
def test_decoding_finds_highest_scoring_segmentation(seed):
    runs = make_token_runs("a 12-b c", "7", "x y@z")
    weights = random_weights(seed)
    expected = []
    for start, size in zip(runs.starts, runs.sizes):
        best = max(
            enumerate_segmentations(runs, start, start + size),
            key=lambda segments: score(runs, segments, weights),
        )
        expected += [segment for segment in best if segment[2] != PLAIN]
    assert sorted(zip(*decode_entities(runs, weights))) == expected


def test_gradient_matches_finite_difference():
    runs = make_token_runs("a 12-b", "7 c")
    weights = random_weights(0)
    direction = random_weights(1)
    paths_by_run = [
        list(enumerate_segmentations(runs, start, start + size))
        for start, size in zip(runs.starts, runs.sizes)
    ]

    def loss(w: np.ndarray) -> float:
        return sum(
            np.logaddexp.reduce([score(runs, s, w) for s in paths])
            - score(runs, paths[2], w)
            for paths in paths_by_run
        )

    rows, gradients = loss_gradient(
        runs, Segments(*np.array(paths_by_run[0][2] + paths_by_run[1][2]).T), weights
    )
    slope = (loss(weights + 1e-5 * direction) - loss(weights - 1e-5 * direction)) / 2e-5
    assert (gradients * direction[rows]).sum() == pytest.approx(slope, abs=1e-3)


def test_decoding_candidate_regions_matches_decoding_full_text():
    text = f"{prose(1, 80)} 12 {prose(2, 25)} a@b {prose(3, 90)} Dr. Ruto"
    weights = random_weights(0)

    def decode_spans(runs: TokenRuns) -> set:
        return {
            (runs.bounds[a, 0], runs.bounds[b - 1, 1], label)
            for a, b, label in zip(*decode_entities(runs, weights))
        }

    regions = TokenRuns([(text, bounds) for bounds in find_candidate_regions(text)])
    assert regions.sizes.sum() < len(token_bounds(text)) / 2
    assert decode_spans(regions) == decode_spans(make_token_runs(text)) != set()


def test_held_out_accuracy(spark, model):
    examples = generate_examples(spark, 1_500, seed=1).collect()
    spans_by_row = find_spans(pa.array([example.text for example in examples]), model)
    predicted = {
        (row, *span[:3]) for row, spans in enumerate(spans_by_row) for span in spans
    }
    expected = {
        (row, *span) for row, example in enumerate(examples) for span in example.spans
    }
    assert len(predicted & expected) >= 0.95 * max(len(expected), len(predicted))


def test_redacts_pattern_and_model_spans_and_preserves_other_text(spark, model):
    cases = {
        "Write to ana.7@mail.example.org, or 😀 +1 (202) 555-0147.": "Write to [EMAIL], or 😀 [PHONE].",
        "Ask Dr. Lena Kovac on (202) 555-0199 today": "Ask [NAME] on [PHONE] today",
        "mail bob [at] example [dot] com from 192.0.2.44\n": "mail [EMAIL] from [IP]\n",
        "paid 4111 1111 1111 1111 at 12 Maple Street with 000-12-3456": "paid [CARD] at [ADDRESS] with [SSN]",
    }
    non_pii_texts = [
        "Version 2.0. of 2021-03-04 cost $1,200.50 at 10:30, order 4111111111111112",
        "",
        None,
    ]
    redacted = redact_personal_data(
        make_documents(spark, list(enumerate([*cases, *non_pii_texts]))), model
    )
    assert [row.text for row in redacted.sort("doc_id").collect()] == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_redacts_all_pattern_matches_when_model_finds_nothing(spark, model):
    no_entity_model = np.zeros_like(model)
    no_entity_model[:, PLAIN] = 1
    docs = make_documents(spark, [(1, "4111111111111111 192.0.2.44")])
    assert redact_personal_data(docs, no_entity_model).first().text == "[CARD] [IP]"


def test_handles_edge_case_rows(spark, odd_docs, no_docs, model):
    findings = find_personal_data(odd_docs, model)
    assert to_multiset(
        findings.filter("size(personal_data) = 0").select("doc_id", "text")
    ) == to_multiset(make_edge_case_rows())
    assert_extra_columns_preserved(findings, "personal_data")
    assert to_multiset(redact_personal_data(odd_docs, model)) == to_multiset(odd_docs)
    assert find_personal_data(no_docs, model).count() == 0
    dense_pii_docs = make_documents(spark, [(None, "a@example.org, " * 3_000)] * 2)
    assert [
        row.text for row in redact_personal_data(dense_pii_docs, model).collect()
    ] == ["[EMAIL], " * 3_000] * 2


def test_training_tolerates_malformed_examples(spark):
    rows = [
        (None, None),
        ("", []),
        ("no trigger", [("name", 0, 10)]),
        ("a 12", [("other", 2, 4), ("ssn", 9, 20)]),
    ]
    assert np.isfinite(
        fit_pii_model(make_documents(spark, rows, EXAMPLE_COLUMNS))
    ).all()


def test_report_includes_all_pattern_spans_without_false_positives(
    spark, corpus_dir, corpus
):
    report = {
        row.doc_id: row
        for row in queries.personal_data_findings(spark, str(corpus_dir)).collect()
    }
    assert len(report) == len(corpus)
    for doc_id, text in corpus:
        pattern_spans = brute_force.find_structured_pii(text)
        counts, formatted = Counter(
            span[0] for span in pattern_spans
        ), brute_force.format_spans(pattern_spans)
        assert report[doc_id][1:6] == (
            *(counts[kind] for kind in PATTERN_KINDS),
            brute_force.sha256(formatted),
        )
        reported_spans = set(report[doc_id].spans.split(","))
        assert reported_spans >= set(formatted.split(",")) - {""}
        # The patterns miss two adjacent numbers but match each one in isolation.
        for kind, start, end in (
            span.split(":") for span in reported_spans - set(formatted.split(","))
        ):
            value = text[int(start) : int(end)]
            assert (kind, 0, len(value)) in brute_force.find_structured_pii(value)
