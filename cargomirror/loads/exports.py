"""Exports to downstream tables that are owned by other teams and use their own column names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.frames import create_literal_df
from cargomirror.functions.amounts import TOTAL_TYPE, total
from cargomirror.plans.documents import read_headers
from cargomirror.plans.groups import CUSTOMER_RECEIPT
from cargomirror.plans.periods import YEAR_START
from cargomirror.scratch import new_scratch_path
from cargomirror.sinks import ParquetTable
from cargomirror.sinks.base import ExistingTable
from cargomirror.sources import Source, open_source

CASH_BOOK_COLUMNS = "entry_no BIGINT, entry_ref STRING, payer STRING, received_at TIMESTAMP_NTZ, amount DECIMAL(19,4)"


def try_append_batches(
    table: ExistingTable, batches: Iterable[DataFrame], amount_column: str
) -> DataFrame:
    """Append each batch atomically, continuing with the next if one fails.

    Returns one row per ``attempt`` with the batch's row count and ``status``, and the table's row count and
    sum of ``amount_column`` after that attempt.
    """
    report_rows = []
    for attempt, batch_df in enumerate(batches, 1):
        result = table.offer(batch_df)
        batch_row_count = batch_df.count() if result.error else result.rows_written
        report_rows.append(
            (
                attempt,
                batch_row_count,
                result.status,
                *table.read().agg(F.count("*"), total(amount_column)).first(),
            )
        )
    report_schema = f"attempt INT, rows_offered BIGINT, status STRING, rows_stored BIGINT, amt_stored {TOTAL_TYPE}"
    return create_literal_df(table.read().sparkSession, report_rows, report_schema)


def export_cash_book(
    spark: SparkSession,
    source: Source | str,
    path: str | None = None,
    closings: Sequence[date] = (YEAR_START,),
) -> DataFrame:
    """Append every version of every customer payment, uncleansed, to a cash book table and return its contents.

    Each period between ``closings`` is appended as one batch, with columns matched by position. ``path``
    must point to an existing ``ParquetTable``; if omitted, a new table is created.
    """
    source = open_source(spark, source)
    if path is None:
        cash_book = ParquetTable.create(
            spark, new_scratch_path(spark, "cash-book"), CASH_BOOK_COLUMNS
        )
    else:
        cash_book = ParquetTable(spark, path)
    for period_start, period_end in pairwise([None, *sorted(closings), None]):
        receipts_df = read_headers(
            source.posted(period_start, period_end), CUSTOMER_RECEIPT
        )
        cash_book.append(
            receipts_df.select(
                "trx_no", "ref_no", "customer_name", "receipt_date", "receipt_local_amt"
            )
        )
    return cash_book.read()
