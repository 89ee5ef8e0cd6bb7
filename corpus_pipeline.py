"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
including extra ones. Null or duplicate ids, duplicate rows and null texts are handled as documented by each
operator. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus folder> <output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.llm.corpus import read_documents, read_table
from cargomirror.llm.decontamination import drop_contaminated
from cargomirror.llm.packing import pack_pieces
from cargomirror.llm.pii import fit_pii_model, redact_personal_data
from cargomirror.llm.pii_examples import generate_examples
from cargomirror.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    held_out,
)
from cargomirror.llm.simhash import drop_near_duplicates
from cargomirror.llm.tokenizing import tokenize_documents, default_tokenizer
from cargomirror.scratch import new_scratch_path, write_table
from cargomirror.session import build_session
from cargomirror.storage import Location


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier fitted to the corpus labels. Keep all rows if there are no labels."""
    train_labels_df = read_table(spark, sf_dir, "labels").filter(~held_out())
    return drop_low_quality(
        docs, fit_quality_model(read_documents(spark, sf_dir), train_labels_df)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near-duplicates. Null and empty texts form a single group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` (null for null text). No rows are dropped."""
    redacted_df = redact_personal_data(docs, fit_pii_model(generate_examples(spark)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ``ids``, checksum and sequence position. Null text is treated as empty."""
    pieces_df = tokenize_documents(docs, default_tokenizer()).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(pieces_df).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("pii_redaction", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each result is written to a new Parquet table at ``<output_dir>/<stage>`` and read back for the next stage.
    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_location = Location(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_location / name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus, arguments.output)
