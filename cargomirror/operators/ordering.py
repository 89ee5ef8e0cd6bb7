"""Sorting, row numbering and running totals that never send a whole table or key to a single task.

The sorted table is split into range partitions, identified by ``_slice``. Each partition is processed
locally, and only one aggregate per partition is propagated to the following partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cargomirror.operators.joins import join_exact
from cargomirror.operators.versions import Key
from cargomirror.scratch import checkpoint_reliably

# Spark runs orderBy().limit(n) by merging each partition's first n rows in one task, so n must be small.
MAX_TAKE_ORDERED_ROWS = 1_000

# monotonically_increasing_id() stores the row index within the partition in its lower 33 bits.
_ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}L"


def sort_evenly(df: DataFrame, order: Sequence[Key]) -> DataFrame:
    """Sort globally. Ties are broken by input partition, so equal rows can span several tasks."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )


def add_row_number(
    df: DataFrame, order: Sequence[Key], output_col: str, first: int = 1
) -> DataFrame:
    """Append ``output_col`` with consecutive row numbers by ``order``, starting at ``first``."""
    partitioned_df = range_partition_and_sort(df, order)
    # Collects only one count per shuffle partition, regardless of table size.
    partition_sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=first,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return partitioned_df.withColumn(output_col, F.expr(f"{offset_expr} + _row")).drop(
        "_slice", "_row"
    )


def add_row_number_per_key(
    df: DataFrame, key: str, order: Sequence[Key], output_col: str, first: int = 1
) -> DataFrame:
    """Number rows like ``add_row_number``, restarting for each ``key``. The key must have low cardinality."""
    partitioned_df = range_partition_and_sort(df, [key, *order])
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(key, "_slice")
        .agg(F.count("*").alias("_size"), F.min("_row").alias("_top"))
        .select(
            key,
            "_slice",
            (F.zeroifnull(F.sum("_size").over(preceding_window)) - F.col("_top")).alias(
                "_shift"
            ),
        )
    )
    # Safe to broadcast: rows are sorted by key, so there are fewer offsets than keys plus partitions.
    return (
        join_exact(partitioned_df, F.broadcast(offsets_df), [key, "_slice"])
        .withColumn(output_col, F.col("_row") + F.col("_shift") + first)
        .drop("_slice", "_row", "_shift")
    )


def get_first_n(df: DataFrame, order: Sequence[Key], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``."""
    if n <= MAX_TAKE_ORDERED_ROWS:
        return df.orderBy(*order).limit(n)
    return add_row_number(df, order, "_place").filter(f"_place <= {n:d}").drop("_place")


def get_first_n_per_key(
    df: DataFrame, key: str, order: Sequence[Key], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with their 1-based rank in ``rank_col``."""
    if n <= MAX_TAKE_ORDERED_ROWS:
        ranked_df = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key).orderBy(*order))
        )
    else:
        ranked_df = running_total(
            df.withColumn(rank_col, F.lit(1)), key, order, rank_col, rank_col
        )
    return ranked_df.filter(f"{rank_col} <= {n:d}")


def running_total(
    df: DataFrame, key: str, order: Sequence[Key], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the cumulative sum of ``value_col`` per key, including the current row."""
    partitioned_df = with_cross_partition_aggregates(
        range_partition_and_sort(df, [key, *order]),
        [key],
        _carried=lambda window: F.sum(F.sum(value_col)).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    running_total = F.zeroifnull(
        F.sum(value_col).over(cumulative_partition_window([key]))
    ) + F.zeroifnull("_carried")
    return partitioned_df.withColumn(output_col, running_total).drop(
        "_slice", "_row", "_carried"
    )


def partition_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each key's rows within one partition from ``range_partition_and_sort``."""
    return Window.partitionBy(*keys, "_slice").orderBy("_row")


def cumulative_partition_window(keys: Sequence[str]) -> WindowSpec:
    """Return ``partition_window`` with a frame from the first row through the current row."""
    return partition_window(keys).rowsBetween(Window.unboundedPreceding, 0)


def with_cross_partition_aggregates(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    **aggregates: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Add ``aggregates`` over each key's rows in other partitions. The input must be sorted by ``keys`` first.

    Each function applies a window across the key's partitions to a per-partition aggregate, and must yield null for
    a single-partition key. Only a partition's first and last keys can span partitions, which bounds the broadcast size.
    """
    window = Window.partitionBy(*keys).orderBy("_slice")
    aggregates_df = partitioned_df.groupBy(*keys, "_slice").agg(
        *[agg_fn(window).alias(name) for name, agg_fn in aggregates.items()]
    )
    return join_exact(
        partitioned_df,
        F.broadcast(aggregates_df.dropna("all", subset=list(aggregates))),
        [*keys, "_slice"],
        "left",
    )


def range_partition_and_sort(df: DataFrame, order: Sequence[Key]) -> DataFrame:
    """Sort globally, adding the partition ID as ``_slice`` and the row index within it as ``_row``.

    Range boundaries are sampled and differ between executions, so the result is checkpointed
    before anything relies on them.
    """
    sorted_df = sort_evenly(df, order)
    return checkpoint_reliably(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _slice", f"{_ROW_IN_PARTITION} AS _row"
        )
    )
