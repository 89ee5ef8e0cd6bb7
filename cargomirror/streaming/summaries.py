"""Streaming aggregations that incrementally maintain a summary table with one row per key.

Late rows must never be dropped, so Spark's state store could never evict a key. The target table holds
the state instead: each micro-batch is aggregated, merged with the existing rows for its keys and
upserted. The batch id is committed with the rows so that replays can be detected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargomirror.frames import create_empty_df
from cargomirror.functions.amounts import as_total, in_cents
from cargomirror.functions.dates import month_of
from cargomirror.functions.keys import trimmed_or_null
from cargomirror.operators.filters import filter_not_null
from cargomirror.operators.joins import join_exact
from cargomirror.plans.groups import CUSTOMS, SALES_LEDGER
from cargomirror.plans.stacked import filter_by_doc_kind
from cargomirror.scratch import new_scratch_path
from cargomirror.sinks import KeyedTable
from cargomirror.sources import Arrivals, ParquetSource
from cargomirror.sources.schemas import CURSOR, POSTED_AT, SCHEMAS
from cargomirror.streaming.runner import start, get_stream_id


@dataclass(frozen=True)
class Summary:
    """Definition of an aggregate table whose result does not depend on row order or batch boundaries.

    ``of_each_row`` maps each source row to a partial aggregate. ``combined`` returns the aggregate
    expressions that merge partial aggregates with the same key.
    """

    source_table: str
    keys: Sequence[str]
    of_each_row: Callable[[DataFrame], DataFrame]
    combined: Callable[[], Sequence[Column]]

    def combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""
        return (
            partials_df.groupBy(*self.keys)
            .agg(*self.combined())
            .selectExpr(*partials_df.columns)
        )

    def table(self, spark: SparkSession, path: str, **options) -> KeyedTable:
        """Return the summary table stored at ``path``."""
        schema = self.of_each_row(
            create_empty_df(spark, SCHEMAS[self.source_table])
        ).schema
        return KeyedTable(spark, path, schema, self.keys, **options)


def _to_approval_summary(approvals: DataFrame) -> DataFrame:
    return CUSTOMS.header.cleanse(
        filter_not_null(approvals, "booking_no"), "1L AS version_count"
    )


def _latest_approval_aggregates() -> list[Column]:
    value_columns = [
        name for name in CUSTOMS.header.schema.names if name != "booking_no"
    ]
    return [F.max_by(name, CURSOR).alias(name) for name in value_columns] + [
        F.sum("version_count").alias("version_count")
    ]


def _to_balance_summary(documents: DataFrame) -> DataFrame:
    entries_df = filter_by_doc_kind(documents, [SALES_LEDGER]).withColumn(
        "local_amt", in_cents("local_amt")
    )
    return entries_df.select(
        trimmed_or_null("customer_name").alias("customer_name"),
        month_of(POSTED_AT).alias("posted_month"),
        F.expr("1L AS entry_count"),
        as_total("greatest(local_amt, 0)").alias("debit_amt"),
        as_total("greatest(-local_amt, 0)").alias("credit_amt"),
        as_total("local_amt").alias("net_amt"),
        F.expr(f"{CURSOR} AS last_trx_no"),
    )


def _balance_aggregates() -> list[Column]:
    sums = [
        F.sum(name).alias(name)
        for name in ("entry_count", "debit_amt", "credit_amt", "net_amt")
    ]
    return [*sums, F.max("last_trx_no").alias("last_trx_no")]


LATEST_APPROVALS = Summary(
    CUSTOMS.table, ["booking_no"], _to_approval_summary, _latest_approval_aggregates
)
MONTHLY_BALANCES = Summary(
    SALES_LEDGER.table,
    ["customer_name", "posted_month"],
    _to_balance_summary,
    _balance_aggregates,
)


def stream_summary(
    arrivals: Arrivals,
    summary: Summary,
    table: KeyedTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that incrementally updates ``table`` from ``arrivals``, a stream of the summary's source table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(batch_df, summary, table, get_stream_id(batch_df), batch_id)

    return start(
        arrivals.transform(summary.of_each_row), process_batch, checkpoint_dir, every
    )


def merge_batch(
    batch_df: DataFrame,
    summary: Summary,
    table: KeyedTable,
    stream_id: str,
    batch_id: int,
) -> None:
    """Merge a micro-batch of partial aggregates into the summary table, skipping batches already committed."""
    with table.upsert() as upsert:
        last_commit_tags = {"stream": stream_id, "batch": -1} | table.folder.tags_of(
            upsert.commit.previous
        )
        if last_commit_tags["stream"] != stream_id:
            raise ValueError(
                f"{table.folder.location.uri} was built by another stream, whose rows would be counted "
                "twice; use its progress folder or a new table"
            )
        if batch_id <= int(last_commit_tags["batch"]):
            return
        keys_df = batch_df.select(*summary.keys)
        existing_df = join_exact(
            table.read(near=keys_df), keys_df.distinct(), summary.keys, "left_semi"
        )
        upsert.put(summary.combine(existing_df.unionByName(batch_df)))
        upsert.commit.tag(stream=stream_id, batch=batch_id)


def stream_available_to_summary(
    spark: SparkSession,
    folder: str,
    summary: Summary,
    path: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files currently in ``folder`` into the table at ``path``, which also stores the checkpoint."""
    path = path or new_scratch_path(spark, "summary")
    table = summary.table(spark, path)
    arrivals = ParquetSource(spark, folder).stream(
        summary.source_table, files_per_batch
    )
    stream_summary(arrivals, summary, table, f"{path}/_progress").awaitTermination()
    return table.read()


def stream_latest_approvals(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream customs approvals and return the latest (highest ``trx_no``) per booking, with its version count."""
    return stream_available_to_summary(spark, folder, LATEST_APPROVALS, **options)


def stream_monthly_balances(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream the sales ledger and return debits, credits and net movement per customer and month."""
    return stream_available_to_summary(spark, folder, MONTHLY_BALANCES, **options)
