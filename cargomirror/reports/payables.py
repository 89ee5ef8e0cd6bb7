"""Accounts payable and VAT reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.functions.amounts import total
from cargomirror.functions.dates import month_of
from cargomirror.plans.documents import read_current_headers, join_top_lookup_match
from cargomirror.plans.finance import read_current_finance_docs
from cargomirror.plans.groups import CREDIT_INVOICE, VENDOR_INVOICE
from cargomirror.sources import Source, open_source
from cargomirror.sources.schemas import KIND, POSTED_AT


def vendor_payables(spark: SparkSession, source: Source | str) -> DataFrame:
    """Aggregate billed, paid and open amounts by vendor and billing currency, without currency conversion."""
    source = open_source(spark, source)
    return (
        join_top_lookup_match(
            read_current_headers(source, VENDOR_INVOICE), source, VENDOR_INVOICE
        )
        .groupBy("vendor_name", "curr_code")
        .agg(
            F.count("*").alias("invoice_count"),
            total("invoice_and_vat_local_amt").alias("billed_amt"),
            total("paid_amt").alias("paid_amt"),
        )
        .withColumn("open_amt", F.expr("billed_amt - paid_amt"))
    )


def vat_by_month(spark: SparkSession, source: Source | str) -> DataFrame:
    """Aggregate sales per VAT class and output, input and net VAT by posting month."""
    is_sale = f"{KIND} = '{CREDIT_INVOICE.kind}'"
    return (
        read_current_finance_docs(
            open_source(spark, source), [CREDIT_INVOICE, VENDOR_INVOICE]
        )
        .groupBy(month_of(POSTED_AT).alias("posted_month"))
        .agg(
            total("total_std_amt", where=is_sale).alias("std_sales"),
            total("total_zero_amt", where=is_sale).alias("zero_sales"),
            total("total_exm_amt", where=is_sale).alias("exempt_sales"),
            total("total_local_vat_amt", where=is_sale).alias("output_vat"),
            total("vat_amt", where=f"NOT {is_sale}").alias("input_vat"),
        )
        .withColumn("net_vat", F.expr("output_vat - input_vat"))
    )
