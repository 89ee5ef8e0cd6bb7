"""Audit late-arriving data that nightly loads miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.functions.amounts import total
from cargomirror.plans.finance import read_line_amounts
from cargomirror.plans.groups import CURSOR_GROUPS, INVOICES_AND_RECEIPTS
from cargomirror.plans.replays import with_nightly_watermark
from cargomirror.plans.stacked import LOAD_GROUP, read_group_headers, filter_by_doc_kind
from cargomirror.sources import Source, open_source
from cargomirror.sources.schemas import CURSOR, KIND, POSTED_AT


def late_headers(spark: SparkSession, source: Source | str) -> DataFrame:
    """Find headers that arrived below an earlier nightly load's watermark and are therefore never loaded."""
    headers_df = read_group_headers(
        open_source(spark, source), CURSOR_GROUPS, CURSOR, POSTED_AT
    )
    return (
        with_nightly_watermark(headers_df)
        .filter(f"{CURSOR} < watermark")
        .select(LOAD_GROUP, CURSOR, POSTED_AT, "watermark")
    )


def late_lines(spark: SparkSession, source: Source | str) -> DataFrame:
    """Find invoice and payment versions with lines posted on a later day than their header.

    Lines are only fetched together with their header, so ``late_amt`` is missing from the replica.
    """
    source = open_source(spark, source)
    header_dates_df = filter_by_doc_kind(
        source.read("finance_docs"), INVOICES_AND_RECEIPTS
    ).select(KIND, CURSOR, F.to_date(POSTED_AT).alias("header_day"))
    # Pre-aggregate by header and day so that a header with many lines does not skew the join.
    daily_lines_df = (
        read_line_amounts(source)
        .groupBy(KIND, CURSOR, F.to_date(POSTED_AT).alias("line_day"))
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    )
    return (
        daily_lines_df.join(header_dates_df, [KIND, CURSOR])
        .withColumn("days_late", F.datediff("line_day", "header_day"))
        .groupBy(KIND, CURSOR)
        .agg(
            F.sum("lines").alias("line_count"),
            F.expr("sum(lines) FILTER (WHERE days_late > 0)").alias("late_count"),
            total("amount", where="days_late > 0").alias("late_amt"),
            F.max("days_late").alias("max_days_late"),
        )
        .filter("max_days_late > 0")
    )
