from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cargomirror.llm import queries
from cargomirror.llm.quality_classifier import (
    TrainingConfig,
    drop_low_quality,
    extract_features,
    fit_quality_model,
    compute_logits,
    score_quality,
)
from tests.helpers import to_multiset, values
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    junk,
    make_edge_case_rows,
    prose,
    read_parquet_rows,
)

LABEL_COLUMNS = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark, [(n, (prose if n % 2 else junk)(n, 30 + n)) for n in range(200)]
    )
    labels = make_documents(spark, [(n, n % 2) for n in range(200)], LABEL_COLUMNS)
    return fit_quality_model(
        docs, labels, training=TrainingConfig(max_examples=150, group_examples=50)
    )


def test_linear_time_logits_match_explicit_pairwise_sum(model):
    features = extract_features(
        pa.array([prose(1, 40), "", junk(2, 10)]), np.array([[1], [2], [3]])
    )
    weights = np.random.default_rng(0).normal(size=model.weights.shape)
    for start, end, logit in zip(
        features.offsets, features.offsets[1:], compute_logits(features, weights)[0]
    ):
        terms = [
            weights[i] * x
            for i, x in zip(features.index[start:end], features.value[start:end])
        ]
        pairwise_sum = sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        assert logit == pytest.approx(
            weights[-1, 0] + sum(term[0] for term in terms) + pairwise_sum
        )


def test_drops_unseen_low_quality_documents(spark, model):
    docs = make_documents(
        spark, [(n, (prose if n % 2 else junk)(n, 100)) for n in range(1_000, 1_060)]
    )
    assert values(drop_low_quality(docs, model), "doc_id") == list(
        range(1_001, 1_060, 2)
    )


def test_learns_interaction_between_words_and_metadata(spark):
    """The label is the XOR of word and site: neither is predictive alone, so a linear model cannot fit it."""
    rows = [(n, ["left", "rite"][n % 2], [None, "b"][n // 2 % 2]) for n in range(200)]
    docs = make_documents(spark, rows, "doc_id long, text string, site string")
    labels = make_documents(
        spark, [(n, n % 2 ^ n // 2 % 2) for n in range(160)], LABEL_COLUMNS
    )
    scored = score_quality(
        docs.filter("doc_id >= 160"), fit_quality_model(docs, labels, ["site"])
    )
    assert all(
        abs(row.score - (row.doc_id % 2 ^ row.doc_id // 2 % 2)) < 0.2
        for row in scored.collect()
    )


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = make_documents(
        spark,
        [(5, 1), (5, 0), (10, 0), (13, 1), (15, 1), (None, 1), (17, None), (99, 0)],
        LABEL_COLUMNS,
    )
    scored = score_quality(odd_docs, fit_quality_model(odd_docs, labels))
    rows = scored.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert_extra_columns_preserved(scored, "score")


def test_scores_default_to_one_half_without_training_examples(
    spark, odd_docs, no_docs, model
):
    untrained = fit_quality_model(
        no_docs, make_documents(spark, [(1, 1)], LABEL_COLUMNS)
    )
    assert set(values(score_quality(odd_docs, untrained), "score")) == {0.5}
    assert score_quality(no_docs, model).count() == 0


def test_held_out_accuracy_on_corpus(spark, corpus_dir, corpus):
    rows = {
        row.doc_id: row
        for row in queries.quality_scores(spark, str(corpus_dir)).collect()
    }
    assert rows.keys() == dict(corpus).keys()
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows.values())
    labels = read_parquet_rows(corpus_dir, "labels", "doc_id", "quality")
    is_correct = [
        rows[doc_id].predicted == label
        for doc_id, label in labels
        if rows[doc_id].held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_held_out_labels_do_not_affect_scores(spark, data_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(
        data_dir / "sf0.001" / "documents.parquet"
    )
    spark.read.parquet(str(data_dir / "sf0.001" / "labels.parquet")).selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    ).write.parquet(str(tmp_path / "labels.parquet"))
    original = queries.quality_scores(spark, str(data_dir / "sf0.001"))
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        original
    )
