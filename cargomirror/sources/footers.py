"""Executor-side validation that every Parquet file of a table contains the declared columns."""

from __future__ import annotations

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cargomirror.sources.base import MissingColumnsError

_MISSING_COLUMN_PATTERN = re.compile(
    r"reading file (\S+?)\.\s.*?Required column is missing.*?\[(\w+)\]", re.DOTALL
)


def require_columns_in_every_file(df: DataFrame, table: str) -> None:
    """Raise if any input file is missing a column of ``df``, which must be an untransformed Parquet read.

    Spark reads a missing column as nulls unless it is declared NOT NULL, which reader options cannot express,
    so the underlying relation is copied with a non-nullable schema. The filter prunes every row group
    based on its statistics, so tasks read only the footers.
    """
    session = df.sparkSession._jsparkSession
    relation = df._jdf.queryExecution().analyzed().relation()
    partition_columns = set(relation.partitionSchema().fieldNames())
    data_fields = [
        StructField(f.name, f.dataType, False)
        for f in df.schema
        if f.name not in partition_columns
    ]
    # Only the vectorized reader enforces NOT NULL.
    strict_session = session.cloneSession()
    strict_session.conf().set("spark.sql.parquet.enableVectorizedReader", "true")
    strict_session.conf().set("spark.sql.files.ignoreCorruptFiles", "false")
    strict_relation = relation.copy(
        relation.location(),
        relation.partitionSchema(),
        session.parseDataType(StructType(data_fields).json()),
        relation.bucketSpec(),
        relation.fileFormat(),
        relation.options(),
        strict_session,
    )
    string_column = next(
        f.name for f in data_fields if isinstance(f.dataType, StringType)
    )
    empty_df = DataFrame(
        strict_session.baseRelationToDataFrame(strict_relation), df.sparkSession
    ).filter(F.col(string_column) < "")
    try:
        empty_df.write.format("noop").mode("append").save()
    except (Py4JJavaError, PySparkException) as error:
        if match := _MISSING_COLUMN_PATTERN.search(str(error)):
            raise MissingColumnsError(
                f"source table {table} lacks the column {match[2]} in {match[1]}"
            ) from error
        raise
