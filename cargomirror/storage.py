"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop file system API, so a location can be any URI that Spark can read.
"""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from functools import cached_property
from typing import Self

from pyspark.sql import SparkSession

_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs")


class Location:
    """A file or directory on storage accessible to all executors."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped, since Spark's readers treat every path as a glob pattern."""
        return re.sub(r"([*?\[\]{}\\])", r"\\\1", self.uri)

    @cached_property
    def renames_atomically(self) -> bool:
        """Whether this file system renames directories atomically rather than copying them."""
        return self._fs.getUri().getScheme() in _ATOMIC_RENAME_SCHEMES

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, relative to this directory. Paths must not contain commas."""
        matches = self._fs.globStatus(
            Location(self.spark, f"{self.pattern}/{pattern}")._path
        )
        if not matches:
            return []
        # Fetch the listing as one string, because a Py4J call per element is slow for large listings.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return listing[1:-1].replace(f"{self._qualified}/", "").split(",")

    def touch(self) -> None:
        """Create an empty file."""
        self._fs.create(self._path, False).close()

    def rename_to(self, target: Location) -> None:
        """Rename to ``target``. If it exists, raise ``FileExistsError`` rather than overwrite it or move into it."""
        if self.renames_atomically:
            self._rename_if_free(target)
        elif target.exists():
            raise FileExistsError(target.uri)
        elif not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    def holds(self, other: Location) -> bool:
        """Return whether ``other`` is a descendant of this directory."""
        return other._qualified.startswith(f"{self._qualified}/")

    def parquet_columns(self) -> set[str] | None:
        """Return the first Parquet file's lowercase column names, or None if there is no file. Runs no Spark job."""
        status = self._first_data_file(self._path)
        if status is None:
            return None
        file = self._java("org.apache.parquet.hadoop.util.HadoopInputFile").fromStatus(
            status, self._conf
        )
        options = (
            self._java("org.apache.parquet.HadoopReadOptions")
            .builder(self._conf)
            .build()
        )
        with closing(
            self._java("org.apache.parquet.hadoop.ParquetFileReader").open(
                file, options
            )
        ) as reader:
            data_columns = re.findall(
                r"\[([^\[\]]+)\]",
                reader.getFileMetaData().getSchema().getColumns().toString(),
            )
        partition_columns = re.findall(
            r"/([^/=]+)=", status.getPath().toString().removeprefix(self._qualified)
        )
        return {name.lower() for name in data_columns + partition_columns}

    def _rename_if_free(self, target: Location) -> None:
        """Rename via ``FileContext``, which unlike ``FileSystem`` rejects an existing target as part of the rename."""
        context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            self._fs.getUri(), self._conf
        )
        rename_option = self._java("org.apache.hadoop.fs.Options$Rename")
        no_overwrite = self.spark.sparkContext._gateway.new_array(rename_option, 0)
        try:
            context.rename(self._path, target._path, no_overwrite)
        except Exception as error:
            if target.exists():
                raise FileExistsError(target.uri) from error
            raise

    def _first_data_file(self, path):
        entries = self._fs.listStatusIterator(path)
        while entries.hasNext():
            entry = entries.next()
            if not entry.getPath().getName().startswith(("_", ".")):
                data_file = (
                    entry if entry.isFile() else self._first_data_file(entry.getPath())
                )
                if data_file is not None:
                    return data_file
        return None

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _conf(self):
        return self.spark._jsc.hadoopConfiguration()

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self._conf)

    @cached_property
    def _qualified(self) -> str:
        return self._fs.makeQualified(self._path).toString()


class ManagedFolder(Location):
    """A directory created by this run, deleted on exiting a ``with`` block unless it was renamed or ``kept`` is set.

    Nothing else in the library deletes files.
    """

    kept = False

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        if not self.kept:
            self._fs.delete(self._path, True)

    def discard(self, name: str) -> None:
        """Recursively delete the file or subdirectory ``name`` from this directory."""
        self._fs.delete((self / name)._path, True)


class TemporaryFolder(ManagedFolder):
    """A uniquely named directory, created lazily on the first write."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.uri}/{prefix}-{uuid.uuid4().hex}")


class ExclusiveFolder(ManagedFolder):
    """A new directory with a given name. Raises ``FileExistsError`` unless this run created it exclusively."""

    def __init__(self, parent: Location, name: str):
        super().__init__(parent.spark, f"{parent.uri}/{name}")
        marker_file = f"_claim-{uuid.uuid4().hex}"
        if not self.exists():
            (self / marker_file).touch()
        if self.glob("*") != [marker_file]:
            raise FileExistsError(self.uri)
