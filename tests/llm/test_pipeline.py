from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from tests.helpers import values
from tests.llm.corpora import (
    make_documents,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_QUESTION = prose(-1, 30)
# The email address is synthetic.
PII_TEXT = f"{prose(-2, 80)} kim@example.org {prose(-3, 80)}"


def make_documents_with_metadata(spark, rows):
    return make_documents(
        spark,
        [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in rows
        ],
        COLUMNS,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a test corpus and return its directory.

    Documents 0 to 119 are labelled, with odd IDs marked as high quality. Documents 200 to 203 are
    an exact duplicate, a near duplicate, a benchmark-contaminated text and a text containing PII.
    """
    long_text = prose(-4, 3_000)
    rows = [(n, (prose if n % 2 else junk)(n, 60 + 20 * n)) for n in range(120)]
    rows += [
        (121, long_text),
        (200, long_text),
        (201, f"{long_text} more"),
        (202, f"{prose(-5, 90)} {BENCHMARK_QUESTION}"),
        (203, PII_TEXT),
    ]
    tables = {
        "documents": make_documents_with_metadata(spark, rows),
        "labels": make_documents(
            spark, [(n, n % 2) for n in range(120)], "doc_id long, quality int"
        ),
        "benchmark": make_documents(
            spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }
    corpus_path = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        table.write.parquet(str(corpus_path / f"{name}.parquet"))
    return str(corpus_path)


def test_pipeline_applies_every_stage(spark, folder, tmp_path, tokenizer):
    pieces = corpus_pipeline.run(spark, folder, str(tmp_path)).sort("piece").collect()
    clean_ids = list(range(1, 122, 2))
    stage_outputs = {
        name: spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES
    }
    assert values(stage_outputs["quality_classifier"], "doc_id") == [
        *clean_ids,
        200,
        201,
        202,
        203,
    ]
    assert values(stage_outputs["near_dedup"], "doc_id") == [*clean_ids, 202, 203]
    assert values(stage_outputs["decontamination"], "doc_id") == [*clean_ids, 203]

    redacted_by_id = {
        row.doc_id: row for row in stage_outputs["pii_redaction"].collect()
    }
    assert redacted_by_id[203].text == PII_TEXT.replace("kim@example.org", "[EMAIL]")
    assert (
        {piece.doc_id for piece in pieces} == redacted_by_id.keys() == {*clean_ids, 203}
    )
    for doc_id, row in redacted_by_id.items():
        token_ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        ).tolist()
        assert (tokenizer.decode(token_ids[:-1]), token_ids[-1], row.n_chars) == (
            row.text,
            0,
            len(row.text),
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, folder, name, stage
):
    docs = with_conflicting_columns(
        make_documents_with_metadata(spark, make_edge_case_rows())
    )
    result = stage(spark, docs, folder)
    assert name == "packing" or result.dtypes == docs.dtypes
    assert (
        set()
        < set(values(result, "doc_id"))
        <= {doc_id for doc_id, _ in make_edge_case_rows()}
    )
    assert stage(spark, make_documents_with_metadata(spark, []), folder).count() == 0
