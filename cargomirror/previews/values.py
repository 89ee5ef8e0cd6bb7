"""Previews of each cleansing rule, showing the source value next to the value the replica would store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargomirror.functions.cleansing import (
    blank_to_null,
    null_to_blank,
    null_to_placeholder,
    null_to_zero,
    placeholder_to_null,
    to_money,
)
from cargomirror.plans.spec import CleansingRule
from cargomirror.sources import Source, open_source


def preview_cleansing_rule(
    df: DataFrame, keys: list[str], column: str, rule: CleansingRule
) -> DataFrame:
    """Select ``keys``, the original ``column``, and the result of applying ``rule`` to it as ``cleansed``."""
    return df.select(*keys, column, rule(column).alias("cleansed"))


def cleansed_descriptions(spark: SparkSession, source: Source | str) -> DataFrame:
    """Preview replacing blank cost line descriptions with null."""
    lines = open_source(spark, source).read("job_cost_lines")
    return preview_cleansing_rule(
        lines, ["job_no", "line_item_no"], "description", blank_to_null
    )


def cleansed_sailing_dates(spark: SparkSession, source: Source | str) -> DataFrame:
    """Preview replacing placeholder sailing dates on bills of lading with null."""
    bills = open_source(spark, source).read("sea_bills")
    return preview_cleansing_rule(
        bills, ["doc_kind", "trx_no"], "etd_date", placeholder_to_null
    )


def defaulted_job_types(spark: SparkSession, source: Source | str) -> DataFrame:
    """Preview replacing null job types with an empty string."""
    return preview_cleansing_rule(
        open_source(spark, source).read("freight_jobs"),
        ["job_no"],
        "job_type",
        null_to_blank,
    )


def defaulted_job_dates(spark: SparkSession, source: Source | str) -> DataFrame:
    """Preview replacing null job dates with the placeholder timestamp."""
    jobs = open_source(spark, source).read("freight_jobs")
    return preview_cleansing_rule(jobs, ["job_no"], "job_date", null_to_placeholder)


def defaulted_weights(spark: SparkSession, source: Source | str) -> DataFrame:
    """Preview replacing null gross weights on cargo lines with zero."""
    lines = open_source(spark, source).read("cargo_lines")
    return preview_cleansing_rule(
        lines,
        ["doc_kind", "awb_no", "bl_no", "line_item_no"],
        "gross_weight",
        null_to_zero,
    )


def stored_cost_amounts(spark: SparkSession, source: Source | str) -> DataFrame:
    """Preview casting cost amounts to the replica's decimal type (scale 2). Fails on overflow, as a load would."""
    lines = open_source(spark, source).read("job_cost_lines")
    return preview_cleansing_rule(
        lines, ["job_no", "line_item_no"], "cost_amt", to_money
    )
