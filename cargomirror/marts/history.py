"""SCD Type 2 history of invoices and payments, with a validity period per version for point-in-time queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cargomirror.functions.amounts import TOTAL_TYPE
from cargomirror.functions.dates import timestamp_ntz_literal
from cargomirror.marts.builds import read_latest_build, open_mart
from cargomirror.operators.ordering import (
    partition_window,
    cumulative_partition_window,
    range_partition_and_sort,
    with_cross_partition_aggregates,
)
from cargomirror.plans.finance import gross_amount
from cargomirror.plans.groups import INVOICES_AND_RECEIPTS
from cargomirror.plans.stacked import filter_by_doc_kind
from cargomirror.sources import Source, open_source
from cargomirror.sources.schemas import CURSOR, KIND, POSTED_AT

HISTORY = "document_history"

_DOCUMENT_KEY = [KIND, "ref_no"]


def finance_document_history(
    spark: SparkSession, source: Source | str, path: str | None = None
) -> DataFrame:
    """Build the history of invoices and payments, and return the stored table."""
    mart = open_mart(spark, path)
    with mart.next_commit() as commit:
        commit.write(
            HISTORY, validity_periods(open_source(spark, source)), keep_empty=True
        )
    return read_latest_build(mart, HISTORY)[0]


def get_documents_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the version of each document that was current at ``as_of``."""
    as_of_ts = timestamp_ntz_literal(as_of)
    return history.filter(
        (F.col("valid_from") <= as_of_ts)
        & (F.isnull("valid_to") | (as_of_ts < F.col("valid_to")))
    )


def validity_periods(source: Source) -> DataFrame:
    """Return one row per version that was ever current, i.e. had its document's highest ``trx_no`` when posted.

    Windows run within range partitions, so a document with many versions does not cause a skewed task.
    """
    versions = filter_by_doc_kind(
        source.read("finance_docs"), INVOICES_AND_RECEIPTS
    ).select(*_DOCUMENT_KEY, CURSOR, POSTED_AT, gross_amount().alias("amount"))
    versions = with_cross_partition_aggregates(
        range_partition_and_sort(versions, [*_DOCUMENT_KEY, POSTED_AT, F.desc(CURSOR)]),
        _DOCUMENT_KEY,
        highest_before=lambda window: F.max(F.max(CURSOR)).over(
            _preceding_rows_window(window)
        ),
    )
    running_max = F.greatest(
        F.max(CURSOR).over(cumulative_partition_window(_DOCUMENT_KEY)), "highest_before"
    )
    effective_versions = with_cross_partition_aggregates(
        versions.withColumn("highest", running_max).filter(f"{CURSOR} = highest"),
        _DOCUMENT_KEY,
        count_before=lambda window: F.sum(F.count("*")).over(
            _preceding_rows_window(window)
        ),
        amount_before=lambda window: F.lag(F.max_by("amount", CURSOR)).over(window),
        posted_after=lambda window: F.lead(F.min(POSTED_AT)).over(window),
    )
    local_window = partition_window(_DOCUMENT_KEY)
    previous_amount = F.coalesce(
        F.lag("amount").over(local_window), "amount_before", F.lit(0)
    )
    return effective_versions.select(
        *_DOCUMENT_KEY,
        (F.row_number().over(local_window) + F.zeroifnull("count_before"))
        .cast("int")
        .alias("version_no"),
        CURSOR,
        F.col(POSTED_AT).alias("valid_from"),
        F.coalesce(F.lead(POSTED_AT).over(local_window), "posted_after").alias(
            "valid_to"
        ),
        F.col("amount").cast(TOTAL_TYPE),
        (F.col("amount") - previous_amount).cast(TOTAL_TYPE).alias("amount_change"),
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
