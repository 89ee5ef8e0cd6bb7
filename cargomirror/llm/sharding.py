"""Weighted rendezvous hashing (Thaler and Ravishankar; weighting from Schindelhauer and Schomaker).

Each key is scored against every shard and assigned to the shard with the lowest score. A score depends
only on the key, the shard and its weight. Adding a shard therefore only moves records into that shard,
and retiring one only moves the records it held.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargomirror.llm.corpus import isolate_columns, restore_columns
from cargomirror.operators.ordering import add_row_number_per_key, sort_evenly


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the shard for ``key``. Shard ``i`` gets keys in proportion to ``weights[i]``; weight 0 retires it."""
    if not any(weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    scores = []
    for shard, weight in enumerate(weights):
        if weight:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + 0.5
            ) / float(2**52)
            scores.append(
                F.struct(
                    (-F.log(uniform) / float(weight)).alias("wait"),
                    F.lit(shard).alias("shard"),
                )
            )
    return F.array_min(F.array(*scores))["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, where ``slot`` is the zero-based, gapless row number within the shard.

    Slots are ordered by a hash of the key, which shuffles each shard deterministically. They are computed over
    range partitions, so no task holds a whole shard. Null is treated as a regular key. Rows with equal keys share
    a shard and get adjacent slots in arbitrary order. No other column is read. Empty input gives an empty result.
    """
    numbered_df = add_row_number_per_key(
        _with_shard(df, weights, key), "shard", ["shuffled", "key"], "slot", first=0
    )
    return restore_columns(numbered_df, df, "shard", "slot")


def find_reassigned_rows(
    df: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the rows that change shard under the new weights, with ``old_shard`` and ``shard`` added."""
    assignments_df = isolate_columns(
        df,
        old_shard=rendezvous_shard(key, old_weights),
        shard=rendezvous_shard(key, new_weights),
    )
    return restore_columns(
        assignments_df.filter("old_shard != shard"), df, "old_shard", "shard"
    )


def write_shards(
    df: DataFrame, weights: Sequence[float], path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard, with each shard's rows in slot order."""
    sorted_df = sort_evenly(_with_shard(df, weights, key), ["shard", "shuffled", "key"])
    restore_columns(sorted_df, df, "shard").write.partitionBy("shard").parquet(path)


def _with_shard(df: DataFrame, weights: Sequence[float], key: str) -> DataFrame:
    return isolate_columns(
        df,
        key=F.col(key),
        shuffled=F.xxhash64(key),
        shard=rendezvous_shard(key, weights),
    )
