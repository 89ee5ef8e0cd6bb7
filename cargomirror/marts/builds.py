"""Data mart storage. Each build writes all its tables in one commit, and readers use the latest build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargomirror.scratch import new_scratch_path
from cargomirror.sinks.commits import CommitFolder
from cargomirror.storage import Location


def open_mart(spark: SparkSession, path: str | None = None) -> CommitFolder:
    """Open the mart at ``path``, or a new mart in the shared scratch folder if no path is given."""
    return CommitFolder(Location(spark, path or new_scratch_path(spark, "mart")))


def read_latest_build(mart: CommitFolder, *tables: str) -> list[DataFrame]:
    """Read the named tables from the latest build, as a consistent snapshot."""
    if not (build := mart.last()):
        raise FileNotFoundError(f"nothing has been built at {mart.location.uri}")
    return [
        mart.location.spark.read.parquet(mart.table_in(build, table).pattern)
        for table in tables
    ]
