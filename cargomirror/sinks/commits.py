"""Atomic writes to Parquet.

A batch is written to a hidden staging folder, which is then renamed to ``commit_no=<n>``. Each table
is a plain Parquet subfolder, so any tool can read ``commit_no=*/<table>``.

Object stores have no atomic rename, as they copy files one by one. On these, a batch is written directly
to its final folder and is considered committed only once the empty ``_published`` marker file exists.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

from cargomirror.frames import create_empty_df
from cargomirror.scratch import write_table_with_metrics
from cargomirror.sinks.base import ConcurrentWriteError, StagedBatch, batch_metrics
from cargomirror.storage import (
    ExclusiveFolder,
    Location,
    ManagedFolder,
    TemporaryFolder,
)

COMMIT_NO = "commit_no"

_TAG_PREFIX = "_tag-"
_PUBLISHED_MARKER = "_published"


class Commit:
    """The staged tables of one batch, to be published after commit number ``previous``."""

    def __init__(self, number: int, previous: int, staging: ManagedFolder):
        self.number = number
        self.previous = previous
        self.has_tables = False
        self._staging = staging

    def write(
        self,
        table: str,
        rows: DataFrame,
        cursor: str | None = None,
        keep_empty: bool = False,
    ) -> StagedBatch:
        """Stage a table in the commit. An empty table is discarded unless ``keep_empty`` is set."""
        staged_rows, metrics = write_table_with_metrics(
            rows, self._staging / table, **batch_metrics(cursor)
        )
        if metrics["count"] or keep_empty:
            self.has_tables = True
        else:
            self._staging.discard(table)
        return StagedBatch(staged_rows, **metrics)

    def tag(self, **tags: object) -> None:
        """Attach short key-value tags, encoded in the name of an empty file published with the tables."""
        (
            self._staging
            / (
                _TAG_PREFIX
                + "+".join(f"{name}.{value}" for name, value in tags.items())
            )
        ).touch()


class CommitFolder:
    """A folder of numbered commits."""

    def __init__(self, location: Location):
        self.location = location

    def numbers(self, table: str | None = None) -> list[int]:
        """Return published commit numbers in ascending order, optionally only for commits containing ``table``."""
        pattern = (
            f"{COMMIT_NO}=*"
            if self.location.renames_atomically
            else f"{COMMIT_NO}=*/{_PUBLISHED_MARKER}"
        )
        published = self._numbers_in(pattern)
        return sorted(
            published & self._numbers_in(f"{COMMIT_NO}=*/{table}")
            if table and published
            else published
        )

    def last(self) -> int:
        """Return the latest published commit number, or 0 if there is none."""
        return max(self.numbers(), default=0)

    def tags_of(self, number: int) -> dict[str, str]:
        """Return the tags of a commit, or an empty dict for commit number 0."""
        files = (
            self.location.glob(f"{COMMIT_NO}={number}/{_TAG_PREFIX}*") if number else []
        )
        return {
            name: value
            for file in files
            for name, value in re.findall(r"(\w+)\.([^+]*)", file.split(_TAG_PREFIX)[1])
        }

    def table_in(self, number: int, table: str) -> Location:
        """Return the location of ``table`` in the given commit."""
        return self.location / f"{COMMIT_NO}={number}" / table

    def read(
        self, table: str, schema: StructType, numbers: Sequence[int] | None = None
    ) -> DataFrame:
        """Read a snapshot of ``table`` with a ``commit_no`` column. Later commits do not affect the result."""
        spark = self.location.spark
        read_schema = StructType([*schema, StructField(COMMIT_NO, IntegerType())])
        numbers = self.numbers(table) if numbers is None else numbers
        if not numbers:
            return create_empty_df(spark, read_schema)
        paths = [self.table_in(number, table).pattern for number in numbers]
        return (
            spark.read.schema(read_schema)
            .option("basePath", self.location.uri)
            .parquet(*paths)
        )

    @contextmanager
    def next_commit(self) -> Iterator[Commit]:
        """Yield a new commit and publish it on exit, unless the ``with`` block raises or stages no tables.

        Uses optimistic concurrency control: the previous commit is recorded before the block reads anything.
        If another writer publishes in the meantime, this commit fails instead of writing duplicate rows.
        """
        previous = self.last()
        number, folder = self._reserve(previous)
        with folder:
            commit = Commit(number, previous, folder)
            yield commit
            if commit.has_tables:
                self._publish(commit, folder)

    def _reserve(self, previous: int) -> tuple[int, ManagedFolder]:
        if self.location.renames_atomically:
            return previous + 1, TemporaryFolder(self.location, "_staging")
        number = max(self._numbers_in(f"{COMMIT_NO}=*"), default=0) + 1
        with self._alone():
            return number, ExclusiveFolder(self.location, f"{COMMIT_NO}={number}")

    def _publish(self, commit: Commit, folder: ManagedFolder) -> None:
        with self._alone():
            if self.location.renames_atomically:
                (folder / _PUBLISHED_MARKER).touch()
                folder.rename_to(self.location / f"{COMMIT_NO}={commit.number}")
            elif self.last() == commit.previous:
                # Disable cleanup first: the store may have created the marker even if the call fails.
                folder.kept = True
                (folder / _PUBLISHED_MARKER).touch()
            else:
                raise FileExistsError(folder.uri)

    @contextmanager
    def _alone(self) -> Iterator[None]:
        try:
            yield
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another writer has published to {self.location.uri}"
            ) from error

    def _numbers_in(self, pattern: str) -> set[int]:
        return {int(re.search(r"\d+", path)[0]) for path in self.location.glob(pattern)}
