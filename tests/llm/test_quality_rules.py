from __future__ import annotations

import math
from random import Random

import pytest
from pyspark.sql import functions as F

from cargomirror.llm import queries
from cargomirror.llm.quality_rules import (
    MEASURES,
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.helpers import to_multiset, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    COMMON_WORDS,
    assert_extra_columns_preserved,
    make_documents,
    junk,
    make_edge_case_rows,
    prose,
    read_parquet_rows,
)

COLUMNS = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def training_docs(spark):
    rows = [
        (n, prose(n, 200, lang), lang)
        for lang, count in (("en", 40), ("de", 30))
        for n in range(count)
    ]
    return make_documents(
        spark,
        [*rows, *[(n, junk(n, 300), "en") for n in range(9)], (0, None, "fr")],
        COLUMNS,
    )


@pytest.fixture(scope="module")
def references(training_docs):
    return fit_references(training_docs, common_words=8)


def test_references_contain_common_words_per_language(references):
    assert {r.language: set(r.common_words) for r in references} == {
        k: set(v) for k, v in COMMON_WORDS.items()
    }
    assert all(
        sum(r.word_shares) == pytest.approx(1) == sum(r.class_shares)
        for r in references
    )


def test_rare_and_missing_languages_share_a_reference(spark, training_docs):
    docs = training_docs.union(make_documents(spark, [(1, "123 456", None)], COLUMNS))
    assert [r.language for r in fit_references(docs, own_references=1)] == ["en", "und"]


def test_jensen_shannon_distance_matches_known_values(spark):
    cases = [([2, 2], [0.5, 0.5]), ([4, 0], [0.0, 1.0]), ([4, 0], [0.5, 0.5])]
    distances = (
        spark.range(1)
        .select(
            *[jensen_shannon_distance(F.lit(c), F.lit(4), F.lit(s)) for c, s in cases]
        )
        .first()
    )
    assert list(distances) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_rejects_divergent_texts_unless_too_short_to_evaluate(spark, references):
    keywords = [word for word in prose(50, 300).split() if len(word) > 4]
    cases = {
        prose(51, 300): (True, "en"),
        prose(52, 300, "de"): (True, "de"),
        prose(53, 12): (True, None),
        " ".join(keywords[:20]): (True, None),
        " ".join(keywords): (False, None),
        **{junk(n, 200): (False, None) for n in range(60, 63)},
    }
    for row in evaluate_quality(
        make_documents(spark, list(enumerate(cases))), references
    ).collect():
        should_keep, language = cases[row.text]
        assert (
            not row.base_failed
            and row.kept == should_keep
            and language in (None, row.nearest_language)
        )


def test_handles_edge_case_rows(odd_docs):
    fitted_references = fit_references(odd_docs.withColumn("lang", F.lit(None)))
    evaluated = evaluate_quality(odd_docs, fitted_references)
    expected = [
        (doc_id, *brute_force.quality_metrics(text))
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(
        evaluated.select("doc_id", *MEASURES, "base_failed")
    ) == to_multiset(expected)
    assert not evaluated.filter("kept IS NULL OR kept AND base_failed").count()
    assert_extra_columns_preserved(evaluated, "n_words", "kept")


def test_repetition_metrics_with_small_vocabulary(spark):
    """N-grams that differ by a single word, at any position, must not count as duplicates."""
    rng = Random(0)
    rows = [(n, " ".join(rng.choices("abc", k=n % 60))) for n in range(300)]
    rows.append((300, "so on and " * 30_000))
    evaluated = evaluate_quality(make_documents(spark, rows), []).select(
        "doc_id", *MEASURES, "base_failed"
    )
    assert to_multiset(evaluated) == to_multiset(
        (doc_id, *brute_force.quality_metrics(text)) for doc_id, text in rows
    )


def test_applies_only_base_rules_without_references(spark, no_docs):
    assert fit_references(no_docs) == [] and evaluate_quality(no_docs, []).count() == 0
    evaluated = evaluate_quality(
        make_documents(spark, [(1, junk(1, 100)), (2, "short")]), []
    )
    assert to_multiset(
        evaluated.select("doc_id", "kept", "class_distance")
    ) == to_multiset([(1, True, None), (2, False, None)])


def test_quality_verdicts_match_corpus_labels(spark, corpus_dir, corpus):
    report = queries.quality_verdicts(spark, str(corpus_dir))
    rows = {row.doc_id: row for row in report.collect()}
    assert to_multiset(row[:7] for row in rows.values()) == to_multiset(
        (doc_id, *brute_force.quality_metrics(text)) for doc_id, text in corpus
    )
    predictions_and_labels = [
        (rows[doc_id].kept, label)
        for doc_id, label in read_parquet_rows(
            corpus_dir, "labels", "doc_id", "quality"
        )
    ]
    passed_base = [
        not rows[doc_id].base_failed
        for (doc_id,) in read_parquet_rows(corpus_dir, "labels", "doc_id")
    ]
    is_correct = [
        predicted == bool(label)
        for (predicted, label), passed in zip(predictions_and_labels, passed_base)
        if passed
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert "Python" not in get_physical_plan(report)
