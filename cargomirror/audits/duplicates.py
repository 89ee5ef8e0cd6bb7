"""Audit the rows that deduplication drops and the duplicates that it cannot detect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.frames import union_all
from cargomirror.functions.amounts import total
from cargomirror.functions.keys import folded, trimmed_or_null
from cargomirror.operators.filters import filter_not_blank
from cargomirror.operators.joins import join_exact
from cargomirror.operators.versions import keep_last
from cargomirror.plans.documents import read_headers
from cargomirror.plans.groups import (
    CURSOR_GROUPS,
    INVOICES_AND_RECEIPTS,
    VENDOR_INVOICE,
)
from cargomirror.plans.spec import LoadGroup
from cargomirror.plans.stacked import (
    LOAD_GROUP,
    case_when,
    read_group_headers,
    filter_by_doc_kind,
)
from cargomirror.sources import Source, open_source
from cargomirror.sources.schemas import CURSOR, KIND


def superseded_documents(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return each header a full load drops, with the deduplication key and the superseding version.

    A version retained on the first key can still be superseded on the second.
    """
    source = open_source(spark, source)
    num_passes = max(len(group.version_keys) for group in CURSOR_GROUPS)
    return union_all(
        _find_superseded_in_pass(source, pass_index) for pass_index in range(num_passes)
    )


def _find_superseded_in_pass(source: Source, pass_index: int) -> DataFrame:
    groups = [group for group in CURSOR_GROUPS if len(group.version_keys) > pass_index]

    def build_dedup_keys(group: LoadGroup) -> Column:
        return F.array(
            *[
                group.header.cleansed(key)
                for key in group.version_keys[: pass_index + 1]
            ]
        )

    headers_df = read_group_headers(source, groups, CURSOR, keys=build_dedup_keys)
    for prior_pass in range(pass_index):
        headers_df = keep_last(
            headers_df, [LOAD_GROUP, F.expr(f"keys[{prior_pass}]")], [CURSOR]
        )
    headers_df = headers_df.selectExpr(LOAD_GROUP, CURSOR, f"keys[{pass_index}] AS key")
    latest_versions_df = (
        headers_df.groupBy(LOAD_GROUP, "key")
        .agg(F.max(CURSOR).alias("superseded_by"), F.count("*").alias("versions"))
        .filter("versions > 1")
    )
    dropped_on = case_when(
        LOAD_GROUP,
        {group.name: F.lit(group.version_keys[pass_index]) for group in groups},
    )
    return (
        join_exact(headers_df, latest_versions_df, [LOAD_GROUP, "key"])
        .filter(f"{CURSOR} < superseded_by")
        .select(LOAD_GROUP, CURSOR, dropped_on.alias("dropped_on"), "superseded_by")
    )


def key_spelling_variants(spark: SparkSession, source: Source | str) -> DataFrame:
    """Find invoices and payments whose ``ref_no`` has multiple spellings.

    Deduplication uses exact matching, so each of the ``spellings`` is loaded as a separate document.
    """
    documents_df = filter_not_blank(
        filter_by_doc_kind(
            open_source(spark, source).read("finance_docs"), INVOICES_AND_RECEIPTS
        ),
        "ref_no",
    )
    return (
        documents_df.groupBy(KIND, folded("ref_no").alias("ref_key"))
        .agg(
            F.count_distinct("ref_no").alias("spellings"),
            F.count("*").alias("versions"),
            F.max(CURSOR).alias("latest_trx_no"),
        )
        .filter("spellings > 1")
    )


def duplicate_vendor_invoices(spark: SparkSession, source: Source | str) -> DataFrame:
    """Find each vendor's invoice numbers entered under multiple ``ref_no`` values, which may be paid twice."""
    source = open_source(spark, source)
    headers_df = filter_not_blank(
        read_headers(source, VENDOR_INVOICE), "ref_no"
    ).withColumns(
        {"ref_no": F.rtrim("ref_no"), "invoice_no": trimmed_or_null("invoice_no")}
    )
    invoices_df = keep_last(headers_df, ["ref_no"], [CURSOR]).filter(
        "invoice_no IS NOT NULL"
    )
    vendors_df = (
        filter_not_blank(
            filter_not_blank(source.read("vendor_vat_records"), "ref_no"), "vendor_name"
        )
        .selectExpr("rtrim(ref_no) AS ref_no", "rtrim(vendor_name) AS vendor_name")
        .distinct()
    )
    return (
        join_exact(vendors_df, invoices_df, ["ref_no"])
        .groupBy("vendor_name", "invoice_no")
        .agg(
            F.count("*").alias("invoice_count"),
            F.min(CURSOR).alias("first_trx_no"),
            F.max(CURSOR).alias("last_trx_no"),
            total("invoice_and_vat_local_amt").alias("billed_amt"),
        )
        .filter("invoice_count > 1")
    )
