"""Upsert customer invoices into a table that holds only the current version of each.

The replica is append-only, so an invoice that is saved again appears in it more than once and a
plain sum would double-count it. Use this table for aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cargomirror.loads.incremental import read_batch_lines
from cargomirror.operators.joins import join_exact
from cargomirror.plans.documents import read_current_headers, read_headers
from cargomirror.plans.groups import CREDIT_INVOICE
from cargomirror.plans.periods import YEAR_START
from cargomirror.scratch import new_scratch_path
from cargomirror.sinks import KeyedTable
from cargomirror.sources import Source, open_source
from cargomirror.sources.schemas import CURSOR

_HEADER = CREDIT_INVOICE.header
_SCHEMA = StructType(
    [
        *_HEADER.schema,
        StructField("change", StringType()),
        StructField("merge_no", IntegerType()),
    ]
)


def current_invoice_table(spark: SparkSession, path: str, **options) -> KeyedTable:
    """Open the table at ``path``, which has the invoice columns plus each row's last ``change`` and ``merge_no``."""
    return KeyedTable(
        spark, path, _SCHEMA, ["ref_no"], CREDIT_INVOICE.detail.schema, **options
    )


def merge_invoices(
    header_source: Source, line_source: Source, table: KeyedTable
) -> int | None:
    """Upsert a batch of invoices and replace their lines. Return the ``merge_no``, or None if nothing changed.

    The highest ``trx_no`` is kept, so late-arriving older versions and replayed batches have no effect.
    """
    with table.upsert() as upsert:
        stored = table.read(
            near=read_headers(header_source, CREDIT_INVOICE)
        ).selectExpr("ref_no", f"{CURSOR} AS stored_trx_no")
        changes = join_exact(
            read_current_headers(header_source, CREDIT_INVOICE),
            stored,
            ["ref_no"],
            "left",
        ).filter(f"stored_trx_no IS NULL OR {CURSOR} > stored_trx_no")
        change_type_expr = "IF(stored_trx_no IS NULL, 'inserted', 'updated') AS change"
        staged = upsert.put(
            _HEADER.cleanse(
                changes, change_type_expr, f"{upsert.commit.number} AS merge_no"
            )
        )
        if not staged.count:
            return None
        upsert.put_lines(read_batch_lines(line_source, CREDIT_INVOICE, staged))
        return upsert.commit.number


def merge_invoice_deliveries(
    spark: SparkSession,
    source: Source | str,
    path: str | None = None,
    closings: Sequence[date] = (YEAR_START,),
) -> DataFrame:
    """Merge the invoices of each period between ``closings`` in order and summarize the final table.

    Returns one row per invoice, with its stored line count and its change type in the last merge.
    """
    source = open_source(spark, source)
    table = current_invoice_table(
        spark, path or new_scratch_path(spark, "current-invoices")
    )
    merge_numbers = [
        merge_invoices(source.posted(since, before), source, table)
        for since, before in pairwise([None, *sorted(closings), None])
    ]
    line_counts = table.stored_lines().groupBy(CURSOR).count()
    return (
        table.read()
        .join(line_counts, CURSOR, "left")
        .select(
            "ref_no",
            CURSOR,
            "invoice_and_vat_local_amt",
            F.zeroifnull("count").alias("line_count"),
            F.when(F.col("merge_no") == merge_numbers[-1], F.col("change"))
            .otherwise("unchanged")
            .alias("last_change"),
        )
    )
