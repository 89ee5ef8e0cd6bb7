"""Sources for operational tables stored as Parquet files or registered in a Spark catalog."""

from __future__ import annotations

import json
import threading
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cargomirror.sources.base import (
    Arrivals,
    Source,
    require_columns,
    apply_read_filters,
    cast_to_declared_types,
)
from cargomirror.sources.footers import require_columns_in_every_file
from cargomirror.sources.schemas import SCHEMAS
from cargomirror.storage import Location

# By default, a file stream skips files more than a week older than the latest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"


class ParquetSource(Source):
    """Reads each table from a file or directory named ``<table>.parquet`` under ``root``.

    Reads fail if any file is missing a declared column. Each file is validated once per source instance.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = Location(spark, root)
        self._to_json = getattr(
            spark._jvm, "com.fasterxml.jackson.databind.ObjectMapper"
        )()
        self._checked_files: set[str] = set()
        self._checking: dict[str, threading.Lock] = defaultdict(threading.Lock)

    def read(self, table, kind=None, after=None, upto=None):
        return apply_read_filters(self._checked_scan(table), kind, after, upto)

    def stream(self, table: str, files_per_batch: int | None = None) -> Arrivals:
        """Read the table as a stream of its existing files, followed by new files as they arrive."""
        self._checked_scan(table)
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A glob pattern matches either a single file or a directory; a plain path must be a directory.
        return Arrivals(
            reader.parquet(f"{self.root.pattern}/{{{table}.parquet}}"),
            lambda: self._checked_scan(table),
        )

    def _checked_scan(self, table: str) -> DataFrame:
        location = self.root / f"{table}.parquet"
        if not location.exists():
            raise FileNotFoundError(f"source table {table} is not at {location.uri}")
        df = self.spark.read.schema(SCHEMAS[table]).parquet(location.pattern)
        # Fetch the listing as one JSON string, because a Py4J call per element is slow for large listings.
        files = set(json.loads(self._to_json.writeValueAsString(df._jdf.inputFiles())))
        with self._checking[table]:
            if new_files := files - self._checked_files:
                require_columns(table, location.parquet_columns())
                if len(files) > 1:
                    require_columns_in_every_file(
                        (
                            df
                            if new_files == files
                            else self._scan_of(table, location, new_files)
                        ),
                        table,
                    )
                self._checked_files |= new_files
        return df

    def _scan_of(self, table: str, base_path: Location, files: set[str]) -> DataFrame:
        patterns = [Location(self.spark, unquote(file)).pattern for file in files]
        return (
            self.spark.read.schema(SCHEMAS[table])
            .option("basePath", base_path.uri)
            .parquet(*patterns)
        )


class CatalogSource(Source):
    """Reads tables or views from one namespace of the session catalog, in any format that Spark supports."""

    def __init__(self, spark: SparkSession, namespace: str):
        super().__init__(spark)
        self.namespace = namespace

    def read(self, table, kind=None, after=None, upto=None):
        df = self.spark.table(f"{self.namespace}.{table}")
        require_columns(table, [name.lower() for name in df.columns])
        return apply_read_filters(
            cast_to_declared_types(df.select(*SCHEMAS[table].names), table),
            kind,
            after,
            upto,
        )
