"""Approximate statistics for sizing a load. Map tasks shuffle fixed-size sketches instead of keys and values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.functions.cleansing import blank_to_null
from cargomirror.operators.filters import filter_not_null
from cargomirror.plans.groups import CURSOR_GROUPS
from cargomirror.plans.spec import LoadGroup
from cargomirror.plans.stacked import LOAD_GROUP, read_group_headers
from cargomirror.sources import Source, open_source

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

_QUANTILES = {"p50_amt": 0.5, "p90_amt": 0.9, "p99_amt": 0.99}

# The relative rank error of an estimated quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# Map-side sketches are pre-merged in this many groups so that no single task merges all of them.
_MERGE_GROUPS = 256


def approx_key_counts(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count rows and estimate distinct business keys per group; deduplication removes the difference."""
    headers_df = read_group_headers(
        open_source(spark, source), CURSOR_GROUPS, key=_business_key
    )
    # Hash the keys first: the sketch skips empty strings, which are valid keys here.
    sketch = F.hll_sketch_agg(F.expr("IF(key IS NULL, NULL, xxhash64(key))"), _HLL_BITS)
    return headers_df.groupBy(LOAD_GROUP).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_estimate(sketch).alias("distinct_keys"),
    )


def _business_key(group: LoadGroup) -> Column:
    return F.expr(group.version_keys[0] if group.version_keys else "ref_no")


def approx_cost_quantiles(spark: SparkSession, source: Source | str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile cost per charge item; each is an observed amount."""
    lines_df = filter_not_null(
        open_source(spark, source).read("job_cost_lines"), "cost_amt"
    ).select(
        blank_to_null("item_code").alias("item_code"),
        "cost_amt",
        F.expr("CAST(cost_amt AS DOUBLE) AS as_double"),
    )
    quantiles_df = lines_df.groupBy("item_code").agg(
        F.count("*").alias("line_count"),
        F.percentile_approx(
            "as_double", list(_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("at"),
    )
    # The sketch stores doubles, which preserve 15 significant digits. The rare larger amounts are looked
    # up in a second scan; file statistics let it skip all row groups that contain none.
    large_amounts_df = lines_df.filter(
        f"cost_amt NOT BETWEEN -{10**11} AND {10**11}"
    ).distinct()
    join_condition = F.expr("item_code <=> long_item AND array_contains(at, as_double)")
    exact_amounts = [
        F.expr(
            f"coalesce(min(cost_amt) FILTER (WHERE as_double = at[{i}]), try_cast(at[{i}] AS DECIMAL(19,4)))"
        )
        for i in range(len(_QUANTILES))
    ]
    return (
        quantiles_df.join(
            large_amounts_df.withColumnRenamed("item_code", "long_item"),
            join_condition,
            "left",
        )
        .groupBy("item_code", "line_count", "at")
        .agg(
            *[
                amount.alias(name)
                for amount, name in zip(exact_amounts, _QUANTILES, strict=True)
            ]
        )
        .drop("at")
    )


def approx_heavy_keys(
    spark: SparkSession, source: Source | str, share: float = 0.01
) -> DataFrame:
    """Find jobs and customers that account for at least ``share`` of all cost lines and would skew a shuffle.

    The frequent-items sketch's error is below ``share / 4``. A threshold of ``0.75 * share``
    therefore includes every heavy hitter and no key below ``share / 2``.
    """
    key_columns = ("job_no", "customer_name")
    max_tracked = round(20 / share)
    top_k = round(2 / share)
    partial_sketches_df = (
        open_source(spark, source)
        .read("job_cost_lines")
        .groupBy(F.expr(f"spark_partition_id() % {_MERGE_GROUPS}"))
        .agg(
            F.count("*").alias("lines"),
            *[
                F.expr(
                    f"approx_top_k_accumulate(coalesce(rtrim({c}), ''), {max_tracked}) AS {c}"
                )
                for c in key_columns
            ],
        )
    )
    estimate_exprs = [
        f"'{c}', approx_top_k_estimate(approx_top_k_combine({c}, {max_tracked}), {top_k})"
        for c in key_columns
    ]
    # Grouping by a constant yields no row for an empty table, which has no sketch to estimate from.
    return (
        partial_sketches_df.groupBy(F.lit(True))
        .agg(
            F.sum("lines").alias("total_lines"),
            F.expr(f"map({', '.join(estimate_exprs)}) AS estimates"),
        )
        .selectExpr("explode(estimates) AS (key_column, top)", "total_lines")
        .selectExpr(
            "key_column", "inline(top) AS (key_value, approx_lines)", "total_lines"
        )
        .filter(f"key_value != '' AND approx_lines >= {0.75 * share} * total_lines")
    )
