"""Profile the effect of cleansing on each source column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, TimestampNTZType

from cargomirror.frames import union_all
from cargomirror.functions.cleansing import MONEY_TYPE, PLACEHOLDER_TIME
from cargomirror.sources import Source, open_source
from cargomirror.sources.schemas import KIND, POSTED_AT, SCHEMAS

_PROFILE_METRICS = ("null_count", "blank_count", "rounded_count", "overflow_count")

# SQL condition templates for the metrics that apply to each column type.
_METRIC_CONDITIONS = {
    StringType: {"blank_count": "rtrim({0}) = ''"},
    TimestampNTZType: {"blank_count": f"{{0}} = {PLACEHOLDER_TIME}"},
    DecimalType: {
        "rounded_count": f"round({{0}}, {MONEY_TYPE.scale}) != {{0}}",
        "overflow_count": f"abs(round({{0}}, {MONEY_TYPE.scale})) >= {10 ** (MONEY_TYPE.precision - MONEY_TYPE.scale)}",
    },
}


def cleansing_profile(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count nulls, blanks, and amounts that would be rounded or overflow, per table, document kind and column.

    Scans each table once and never fails on a bad value, so it can be used to diagnose a failed load.
    """
    source = open_source(spark, source)
    return union_all(_profile_table(source, table) for table in SCHEMAS)


def _profile_table(source: Source, table: str) -> DataFrame:
    schema = SCHEMAS[table]
    columns = [
        c
        for c in schema
        if type(c.dataType) in _METRIC_CONDITIONS and c.name not in (KIND, POSTED_AT)
    ]
    return (
        source.read(table)
        .groupBy(F.expr(KIND if KIND in schema.names else f"'all' AS {KIND}"))
        .agg(
            F.expr(
                f"array({', '.join(_column_metrics_sql(column) for column in columns)}) AS columns"
            )
        )
        .selectExpr(f"'{table}' AS table_name", KIND, "inline(columns)")
    )


def _column_metrics_sql(column: StructField) -> str:
    conditions = {"null_count": "{0} IS NULL"} | _METRIC_CONDITIONS[
        type(column.dataType)
    ]
    count_exprs = {
        metric: f"count_if({condition.format(column.name)})"
        for metric, condition in conditions.items()
    }
    fields = [
        f"{count_exprs.get(metric, '0L')} AS {metric}" for metric in _PROFILE_METRICS
    ]
    return f"struct('{column.name}' AS column_name, count(*) AS row_count, {', '.join(fields)})"
