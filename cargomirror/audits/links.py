"""Audit referential integrity between headers and their lookups and lines.

The counting audits union the keys from both sides instead of joining them. A single pre-aggregated
shuffle then yields all counts, even if either side has a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.frames import union_all
from cargomirror.operators.joins import filter_not_in
from cargomirror.plans.documents import read_headers
from cargomirror.plans.groups import ALL_GROUPS
from cargomirror.plans.spec import LoadGroup
from cargomirror.plans.stacked import LOAD_GROUP, read_group_headers, read_group_lines
from cargomirror.sources import Source, open_source
from cargomirror.sources.schemas import CURSOR

# A join key's contribution to each metric, given its counts of header rows (`headers`), lookup rows
# (`lookups`) and lookup rows that can match (`matches`).
_MATCH_METRICS = {
    "header_rows": "headers",
    "unmatched": "IF(matches = 0, headers, 0)",
    "matched_once": "IF(matches = 1, headers, 0)",
    "matched_many": "IF(matches > 1, headers, 0)",
    "joined_rows": "headers * greatest(matches, 1)",
    "unused_lookup_rows": "IF(headers = 0 OR matches = 0, lookups, 0)",
}


def lookup_match_audit(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count headers with zero, one or multiple matches, and unused lookup rows, per lookup table."""
    source = open_source(spark, source)
    return union_all(
        _compute_match_metrics(source, group) for group in ALL_GROUPS if group.lookup
    )


def _compute_match_metrics(source: Source, group: LoadGroup) -> DataFrame:
    join_key = F.rtrim(group.lookup.key).alias("key")
    key_counts_df = _count_keys_by_side(
        ["key"],
        headers=read_headers(source, group).select(join_key),
        lookups=source.read(group.lookup.table).select(join_key),
    )
    return key_counts_df.withColumn(
        "matches", F.expr("IF(key IS NULL, 0, lookups)")
    ).selectExpr(
        f"'{group.lookup.table}' AS lookup_table",
        *[
            f"coalesce(sum({expression}), 0) AS {metric}"
            for metric, expression in _MATCH_METRICS.items()
        ],
    )


def orphan_lines(spark: SparkSession, source: Source | str) -> DataFrame:
    """Find parent keys referenced by lines that match no header, not even a deleted or superseded one."""
    source = open_source(spark, source)
    groups = [group for group in ALL_GROUPS if group.lines]
    parent_keys = {"parent_no": _string_parent_key, "parent_trx_no": _cursor_parent_key}
    key_counts_df = _count_keys_by_side(
        [LOAD_GROUP, *parent_keys],
        headers=read_group_headers(source, groups, **parent_keys),
        line_count=read_group_lines(source, groups, **parent_keys),
    )
    is_null_key = "parent_no IS NULL AND parent_trx_no IS NULL"
    return key_counts_df.filter(
        f"line_count > 0 AND (headers = 0 OR {is_null_key})"
    ).drop("headers")


def jobs_certainly_absent(spark: SparkSession, source: Source | str) -> DataFrame:
    """Find job rows with no totals and those with no cost lines, using SQL ``NOT IN`` semantics.

    A row with a null job number could belong to any job, so a table that contains one yields no results.
    """
    source = open_source(spark, source)
    jobs_df = source.read("freight_jobs")
    return union_all(
        filter_not_in(jobs_df, source.read(table), "job_no").selectExpr(
            f"'{table}' AS key_list", "job_no", "status_code"
        )
        for table in ("job_totals", "job_cost_lines")
    )


def _string_parent_key(group: LoadGroup) -> Column:
    return (
        F.expr("CAST(NULL AS STRING)")
        if group.lines.parent == CURSOR
        else F.rtrim(group.lines.parent)
    )


def _cursor_parent_key(group: LoadGroup) -> Column:
    return F.expr(CURSOR if group.lines.parent == CURSOR else "CAST(NULL AS BIGINT)")


def _count_keys_by_side(keys: list[str], **sides: DataFrame) -> DataFrame:
    """Count rows per key in each DataFrame, naming each count column after its keyword argument."""
    union_df = union_all(
        df.withColumn("side", F.lit(index)) for index, df in enumerate(sides.values())
    )
    return union_df.groupBy(*keys).agg(
        *[F.expr(f"count_if(side = {i}) AS {name}") for i, name in enumerate(sides)]
    )
