"""Small test corpora. All texts, names, numbers and credentials are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.frames import create_literal_df

COMMON_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und in den von zu das".split(),
}
SYLLABLES = "ka lo mi nu pe ra si to ve xu br st é ñ".split()

# Names that collide with the operators' output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = """
    key rank block row start end words word window width n_words shard slot score kept secrets scans fingerprint
    group number offset sequence_id personal_data carried_0 _row _slice _origin SCORE_ a.b classes excess input
""".split()


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Generate sentences that mix synthetic words with the stop words of ``lang``."""
    rng, sentences = Random(f"{lang}{seed}"), []
    while words:
        sentence_length = min(words, rng.randint(5, 14))
        sentence_words = [
            (
                rng.choice(COMMON_WORDS[lang])
                if rng.random() < 0.3
                else "".join(rng.choices(SYLLABLES, k=3))
            )
            for _ in range(sentence_length)
        ]
        sentences.append(
            " ".join(sentence_words).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        words -= sentence_length
    return "".join(sentences).strip()


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways, selected by ``seed``."""
    tokens = prose(seed, words).split()
    return [
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        " | ".join(w for w in tokens if len(w) > 4),
    ][seed % 3]


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build edge cases: duplicate texts, rows and ids, shared passages, nulls, blanks, and very long texts and words."""
    passage = prose(1, 60)
    original = prose(2, 200)
    long_text = prose(3, 30_000)
    return [
        (5, original),
        (5, original),
        (9, original),
        (-4, original.replace(" ", "\t ", 3) + " tail"),
        (None, original),
        (None, prose(4, 40)),
        (None, None),
        (10, None),
        (11, ""),
        (12, " \t\r\n\x0b\x0c"),
        (13, "One"),
        (13, f"{prose(5, 30)} {passage}"),
        (14, f"{passage} {prose(6, 30)} {passage}"),
        (15, long_text),
        (16, f"{long_text[5_000:90_000]} 😀 ÉCOLE x\x00y z"),
        (17, "again " * 300),
        (18, "again " * 40 + "\nline\nline\n \n \n"),
        (19, f"{'w' * 200_000} {passage}"),
        (20, f"{'w' * 200_000} {passage}"),
        (2**63 - 2, junk(1, 80)),
    ]


def make_documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_literal_df(spark, rows, schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def assert_extra_columns_preserved(
    result_df: DataFrame, *overwritten_columns: str
) -> None:
    """Assert that each extra column appears exactly once and only ``overwritten_columns`` have changed value."""
    first_row = result_df.first()
    assert all(result_df.columns.count(name) == 1 for name in CONFLICTING_COLUMNS)
    assert {name for name in CONFLICTING_COLUMNS if first_row[name] != "mine"} == set(
        overwritten_columns
    )


def read_parquet_rows(directory: Path, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(directory / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
