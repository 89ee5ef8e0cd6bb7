"""Sales star schema: invoice lines as facts, with customer, job and charge item dimensions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.functions.amounts import TOTAL_TYPE, in_cents
from cargomirror.functions.keys import trimmed_or_null
from cargomirror.marts.builds import read_latest_build, open_mart
from cargomirror.operators.joins import join_exact
from cargomirror.operators.ordering import add_row_number
from cargomirror.plans.documents import read_current_headers
from cargomirror.plans.groups import CREDIT_INVOICE, JOBS
from cargomirror.scratch import get_scratch_folder, write_table
from cargomirror.sinks.commits import CommitFolder
from cargomirror.sources import Source, open_source
from cargomirror.sources.schemas import CURSOR, POSTED_AT
from cargomirror.storage import TemporaryFolder


class Dimension(NamedTuple):
    """A dimension table with one member per distinct natural key (``value``) in the facts.

    The surrogate ``key`` starts at 1; 0 is reserved for the null member.
    """

    table: str
    key: str
    value: str


FACTS = "sales_facts"
JOB = Dimension("jobs", "job_key", "job_no")
DIMENSIONS = (
    Dimension("customers", "customer_key", "customer_name"),
    JOB,
    Dimension("items", "item_key", "item_code"),
)

_LINE = (CURSOR, "line_item_no", "posted_date")
_MEASURES = ("qty", "local_amt")


def build_sales_mart(source: Source, mart: CommitFolder) -> None:
    """Commit current customer invoice lines with their dimensions. Surrogate keys are valid within one build only."""
    with TemporaryFolder(
        get_scratch_folder(source.spark), "sales"
    ) as scratch, mart.next_commit() as commit:
        facts = lines = write_table(_invoice_lines(source), scratch / "lines")
        for dimension in DIMENSIONS:
            dim_df = _build_dimension(lines, dimension)
            if dimension is JOB:
                dim_df = dim_df.join(_job_types(source), JOB.value, "left").select(
                    *dim_df.columns, "job_type"
                )
            stored_dim_df = commit.write(dimension.table, dim_df, keep_empty=True).rows
            facts = join_exact(
                facts,
                stored_dim_df.select(dimension.key, dimension.value),
                [dimension.value],
            )
        commit.write(
            FACTS,
            facts.select(*_LINE, *[d.key for d in DIMENSIONS], *_MEASURES),
            keep_empty=True,
        )


def sales_star_schema(
    spark: SparkSession, source: Source | str, path: str | None = None
) -> DataFrame:
    """Build the sales mart and return the stored fact table joined to its dimensions."""
    mart = open_mart(spark, path)
    build_sales_mart(open_source(spark, source), mart)
    facts, *dim_dfs = read_latest_build(
        mart, FACTS, *[dimension.table for dimension in DIMENSIONS]
    )
    for dimension, dim_df in zip(DIMENSIONS, dim_dfs):
        facts = facts.join(dim_df, dimension.key)
    return facts.select(
        *_LINE, *[name for dim_df in dim_dfs for name in dim_df.columns], *_MEASURES
    )


def _invoice_lines(source: Source) -> DataFrame:
    invoices = read_current_headers(source, CREDIT_INVOICE).select(
        CURSOR,
        F.col(POSTED_AT).cast("date").alias("posted_date"),
        *[trimmed_or_null(name).alias(name) for name in ("customer_name", "job_no")],
    )
    lines = source.read("finance_lines", CREDIT_INVOICE.kind).select(
        CURSOR,
        "line_item_no",
        trimmed_or_null("item_code").alias("item_code"),
        *[in_cents(name).cast(TOTAL_TYPE).alias(name) for name in _MEASURES],
    )
    return lines.join(invoices, CURSOR)


def _build_dimension(lines: DataFrame, dimension: Dimension) -> DataFrame:
    _, key_col, value_col = dimension
    members = add_row_number(
        lines.select(value_col).dropna().distinct(), [value_col], key_col
    ).select(key_col, value_col)
    return members.union(
        lines.filter(F.isnull(value_col))
        .selectExpr(f"0L AS {key_col}", value_col)
        .distinct()
    )


def _job_types(source: Source) -> DataFrame:
    """Return the maximum ``job_type`` for each job, including soft-deleted rows."""
    jobs = source.read(JOBS.table).groupBy(F.rtrim("job_no").alias("job_no"))
    return jobs.agg(F.max(trimmed_or_null("job_type")).alias("job_type"))
