from __future__ import annotations

from pathlib import Path

import pytest
from tokenizers import Tokenizer

from cargomirror.llm.tokenizing import default_tokenizer
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    read_parquet_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[tuple[int, str]]:
    return read_parquet_rows(corpus_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(make_documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [], "doc_id long, text string, lang string")


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())
