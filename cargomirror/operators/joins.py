"""Joins that follow the operational database's key comparison semantics.

Except in ``join_exact``, string keys are compared with trailing spaces trimmed. Comparison is
case-sensitive, blank keys match each other, and null keys never match.

Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
shuffle, and only on a side whose rows are not null-extended. Each join here is structured to allow
that, and reduces the side that cannot be split to one row per key before shuffling it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cargomirror.frames import union_all
from cargomirror.operators.filters import filter_not_null
from cargomirror.operators.versions import Key, keep_last

# Maximum batch size for broadcasting join keys, which are sent as 8-byte hashes.
MAX_BROADCAST_ROWS = 1_000_000


def normalize_join_key(df: DataFrame, key: str) -> Column:
    """Return the ``key`` column, with trailing spaces trimmed if it is a string."""
    return (
        F.rtrim(key) if isinstance(df.schema[key].dataType, StringType) else F.col(key)
    )


def join_on(
    left_df: DataFrame, right_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a shared, normalized key column, keeping the left side's original key value."""
    right_df = right_df.withColumnRenamed(key, "_other")
    return left_df.join(
        right_df,
        normalize_join_key(left_df, key) == normalize_join_key(right_df, "_other"),
        how,
    ).drop("_other")


def join_exact(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on exact, null-safe key equality, the same comparison that ``groupBy`` uses.

    Joining rows to their group's aggregate this way avoids a window, which would send a skewed group
    to a single task. The null-safe comparison reshuffles the aggregate, as AQE skew handling requires.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in key_aliases.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def prefilter(
    df: DataFrame, batch_df: DataFrame, batch_row_count: int, keys: Sequence[Key]
) -> DataFrame:
    """Drop rows of ``df`` that cannot match ``batch_df``, to avoid a full shuffle for a small batch.

    An exact join must follow: false positives may remain, and nothing is dropped if the batch is too large to broadcast.
    """
    if batch_row_count > MAX_BROADCAST_ROWS:
        return df
    key_hash = F.xxhash64(*keys)
    return df.join(
        F.broadcast(batch_df.select(key_hash.alias("_wanted"))),
        key_hash == F.col("_wanted"),
        "left_semi",
    )


def attach_all(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join to ``lookup_df``, repeating each row once per match.

    Runs as the union of an inner join and the unmatched rows, to handle skew on either side.
    """
    unmatched_df = join_on(df, lookup_df.select(key).distinct(), key, "left_anti")
    return union_all([join_on(df, lookup_df, key), unmatched_df])


def attach_greatest(
    df: DataFrame, lookup_df: DataFrame, key: str, order: Sequence[Key]
) -> DataFrame:
    """Left join each row to its highest match by ``order``, avoiding fan-out."""
    top_matches_df = keep_last(
        filter_not_null(lookup_df, key), [normalize_join_key(lookup_df, key)], order
    )
    return join_on(df, top_matches_df, key, "left")


def children_of(
    lines: DataFrame, parents: DataFrame, key: str, unique_parents: bool = False
) -> DataFrame:
    """Semi join ``lines`` to ``parents``, returning each matching line once.

    Set ``unique_parents`` to skip a shuffle when ``key`` is already unique in ``parents``.
    """
    parent_keys_df = parents.select(key)
    return join_on(
        lines,
        parent_keys_df if unique_parents else parent_keys_df.distinct(),
        key,
        "left_semi",
    )


def filter_new_keys(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is non-null and not in ``existing_df``."""
    keyed_df = filter_not_null(df, key).withColumn("_key", normalize_join_key(df, key))
    existing_keys_df = existing_df.select(
        normalize_join_key(existing_df, key).alias("_key")
    ).distinct()
    # Unlike join_on, this leaves no output partitioning that a later join on the key would reuse.
    return join_exact(keyed_df, existing_keys_df, ["_key"], "left_anti").drop("_key")


def filter_not_in(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Apply SQL ``key NOT IN (list)``: return all rows if the list is empty, and none if it contains a null.

    Spark's null-aware anti join always broadcasts the list. Handling the two special cases
    first leaves a regular anti join, which scales to a list of any size.
    """
    total_count, non_null_count = excluded_df.selectExpr(
        "count(*)", f"count({key})"
    ).first()
    if total_count == 0:
        return df
    return (
        df.filter("false")
        if non_null_count < total_count
        else filter_new_keys(df, excluded_df, key)
    )
