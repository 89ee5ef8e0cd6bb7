"""Queries that run each operator on the full ``documents`` table of a corpus folder, with production settings.

Results have one row per document, or per piece, and contain digests in place of large outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.llm.corpus import read_documents, read_table, text_or_empty
from cargomirror.llm.decontamination import find_contamination
from cargomirror.llm.expressions import total_span_length
from cargomirror.llm.packing import pack_pieces
from cargomirror.llm.phrase_dedup import remove_repeated_phrases
from cargomirror.llm.pii import find_personal_data, fit_pii_model
from cargomirror.llm.pii_examples import generate_examples
from cargomirror.llm.pii_patterns import PATTERN_KINDS
from cargomirror.llm.quality_classifier import (
    KEEP_THRESHOLD,
    fit_quality_model,
    held_out,
    score_quality,
)
from cargomirror.llm.quality_rules import fit_references, evaluate_quality
from cargomirror.llm.secret_scan import GENERIC_RULES, find_secrets
from cargomirror.llm.sharding import assign_shards, rendezvous_shard
from cargomirror.llm.simhash import near_duplicate_groups
from cargomirror.llm.suffix_dedup import remove_repeated_bytes
from cargomirror.llm.tokenizing import tokenize_documents, default_tokenizer
from cargomirror.scratch import checkpoint_reliably

SHARD_WEIGHTS = (1.0,) * 8


def packing_plan(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = tokenize_documents(
        read_documents(spark, folder), tokenizer_path or default_tokenizer()
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed by phrase deduplication, and a digest of the remaining text."""
    return remove_repeated_phrases(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        total_span_length("removed").alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using language references fitted on the corpus."""
    docs = read_documents(spark, folder)
    return evaluate_quality(docs.select("doc_id", "text"), fit_references(docs)).drop(
        "text"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned if one more shard were added."""
    text_bytes = text_or_empty().cast("binary")
    entries = read_documents(spark, folder).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard("doc_id", (*SHARD_WEIGHTS, 1.0))
    # Sorting evaluates its input twice, so checkpoint first to avoid scanning all texts twice.
    return assign_shards(checkpoint_reliably(entries), SHARD_WEIGHTS).withColumn(
        "grown_shard", shard_after_resize
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts of pattern-matched PII, and the spans of all detected PII."""
    findings = find_personal_data(
        read_documents(spark, folder), fit_pii_model(generate_examples(spark))
    )
    pattern_spans = F.filter("personal_data", lambda span: span["by_pattern"])
    return findings.select(
        "doc_id", *_span_report(pattern_spans, PATTERN_KINDS, "personal_data")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per generic rule, and the spans of all detected secrets."""
    kinds = [rule.kind for rule in GENERIC_RULES]
    generic_spans = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    return find_secrets(read_documents(spark, folder)).select(
        "doc_id", *_span_report(generic_spans, kinds, "secrets")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a model trained on the ``labels`` table, excluding held-out documents."""
    docs = read_documents(spark, folder)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out())
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= KEEP_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words that overlap ``benchmark`` items, and a digest of the matched item ids."""
    return find_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of bytes removed by substring deduplication, and a digest of the remaining bytes."""
    return remove_repeated_bytes(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _span_report(
    base_spans: Column, kinds: Sequence[str], spans_col: str
) -> list[Column]:
    """Build report columns: per-kind counts and a digest of ``base_spans``, and all of ``spans_col`` as a string."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return [
        *map(count_spans, kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    ]
