"""Deduplication of document versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Key = Column | str


def keep_last(df: DataFrame, keys: Sequence[Key], order: Sequence[Key]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order``. Nulls sort lowest, and null keys form one group.

    Spark plans the rank-1 filter as a window group limit on both sides of the shuffle, so each
    map task emits one row per key regardless of the number of versions.
    """
    window = Window.partitionBy(*keys).orderBy(*[F.desc(column) for column in order])
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def keep_last_sequentially(
    df: DataFrame,
    keys: Sequence[Key],
    order: Sequence[Key],
    batch_keys: Sequence[Key] = (),
) -> DataFrame:
    """Apply ``keep_last`` for each key in turn, deduplicating the output of the previous step.

    This is not equivalent to a composite key, and the order of ``keys`` matters. ``batch_keys``
    identifies batches that are deduplicated independently.
    """
    for key in keys:
        df = keep_last(df, [*batch_keys, key], order)
    return df
