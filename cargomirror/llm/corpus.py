"""Helpers for reading corpus tables and isolating a caller's columns from an operator's intermediate columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.storage import Location

# Rank assigned to documents with a null id, so that they sort last.
MAX_RANK = 2**63 - 1

# Spark does not create input splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet((Location(spark, corpus_dir) / f"{name}.parquet").pattern)


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to yield one input split per core."""
    docs = read_table(spark, corpus_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = docs._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return (
        docs.repartition(parallelism)
        if size_bytes < parallelism * _MIN_SPLIT_BYTES
        else docs
    )


def isolate_columns(df: DataFrame, **inputs: Column) -> DataFrame:
    """Append the named ``inputs`` and give the columns of ``df`` positional aliases to avoid name collisions."""
    aliases = [f"carried_{i}" for i in range(len(df.columns))]
    return df.select("*", *inputs.values()).toDF(*aliases, *inputs)


def restore_columns(
    isolated_df: DataFrame, original_df: DataFrame, *result_cols: str
) -> DataFrame:
    """Undo ``isolate_columns(original_df)`` and append ``result_cols``, replacing columns of the same name."""
    replaced_names = {name.lower() for name in result_cols}
    passthrough_cols = [
        (i, name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in replaced_names
    ]
    return isolated_df.select(
        *[F.col(f"carried_{i}").alias(name) for i, name in passthrough_cols],
        *result_cols,
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_rank() -> Column:
    """Return ``doc_id`` as a non-null sort key."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with duplicate or null ids."""
    return F.struct(
        document_rank().alias("rank"), F.xxhash64(text_or_empty()).alias("digest")
    )
