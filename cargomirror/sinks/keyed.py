"""A Parquet table with one current row per key, maintained through upserts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cargomirror.operators.joins import children_of, join_exact, prefilter
from cargomirror.operators.versions import keep_last
from cargomirror.sinks.base import StagedBatch, align_columns_by_position
from cargomirror.sinks.commits import COMMIT_NO, Commit, CommitFolder
from cargomirror.sources.schemas import CURSOR
from cargomirror.storage import Location


class KeyedTable:
    """A merge-on-read table. Upserts write only changed rows, so cost scales with batch size, not table size.

    Reads merge the latest snapshot with subsequent deltas. A new snapshot is written every
    ``snapshot_every`` commits to limit the merge cost. Keys are compared with null-safe equality.

    If ``line_schema`` is set, each row has child lines, joined on ``trx_no``, that are replaced along with it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        line_schema: StructType | None = None,
        snapshot_every: int = 20,
    ):
        self.folder = CommitFolder(Location(spark, path))
        self.schema = schema
        self.keys = list(keys)
        self.line_schema = line_schema
        self.snapshot_every = snapshot_every

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key. If ``near`` is given, keys absent from it may be filtered out."""
        snapshot_commits, delta_commits = self._commits_in_use()
        snapshot_df = self.folder.read("all_rows", self.schema, snapshot_commits)
        changes_df = self.folder.read("changed_rows", self.schema, delta_commits)
        if near is not None and snapshot_commits:
            batch_size = near.count()
            snapshot_df, changes_df = (
                prefilter(df, near, batch_size, self.keys)
                for df in (snapshot_df, changes_df)
            )
        if len(delta_commits) > 1:
            changes_df = keep_last(changes_df, self.keys, [COMMIT_NO])
        return (
            self.overlay(snapshot_df, changes_df) if delta_commits else snapshot_df
        ).drop(COMMIT_NO)

    def read_lines(self) -> DataFrame:
        """Return the child lines of the current rows."""
        return children_of(
            self.stored_lines(), self.read(), CURSOR, unique_parents=True
        )

    @contextmanager
    def upsert(self) -> Iterator[Upsert]:
        """Atomically commit the rows and lines written inside the ``with`` block."""
        with self.folder.next_commit() as commit:
            yield Upsert(self, commit)

    def overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge ``changes_df`` into ``base_df``, replacing rows with matching keys and adding the rest."""
        return join_exact(
            base_df, changes_df.select(*self.keys), self.keys, "left_anti"
        ).unionByName(changes_df)

    def stored_lines(self) -> DataFrame:
        """Return all lines from the latest snapshot and subsequent deltas, including those of superseded rows."""
        snapshot_commits, delta_commits = self._commits_in_use()
        added_df = self.folder.read("changed_lines", self.line_schema, delta_commits)
        return (
            self.folder.read("all_lines", self.line_schema, snapshot_commits)
            .unionByName(added_df)
            .drop(COMMIT_NO)
        )

    def _commits_in_use(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot commit (an empty list if the table is empty) and subsequent delta commits."""
        delta_commits = []
        for commit_no in reversed(self.folder.numbers()):
            if self.folder.table_in(commit_no, "all_rows").exists():
                return [commit_no], delta_commits
            delta_commits.append(commit_no)
        return [], delta_commits


class Upsert:
    """A single upsert transaction on a ``KeyedTable``."""

    def __init__(self, table: KeyedTable, commit: Commit):
        self.commit = commit
        self._table = table
        self._is_first = not commit.previous
        self._new_snapshot: DataFrame | None = None

    def put(self, df: DataFrame) -> StagedBatch:
        """Upsert the rows of ``df``, which must not contain duplicate keys."""
        table = self._table
        name = "all_rows" if self._is_first else "changed_rows"
        staged = self.commit.write(
            name,
            align_columns_by_position(df, table.schema),
            CURSOR if table.line_schema else None,
        )
        if (
            staged.count
            and not self._is_first
            and self.commit.number % table.snapshot_every == 0
        ):
            self._new_snapshot = self.commit.write(
                "all_rows", table.overlay(table.read(), staged.rows)
            ).rows
        return staged

    def put_lines(self, df: DataFrame) -> None:
        """Write the child lines of the upserted rows."""
        name = "all_lines" if self._is_first else "changed_lines"
        added_df = self.commit.write(
            name,
            align_columns_by_position(df, self._table.line_schema),
            keep_empty=True,
        ).rows
        if self._new_snapshot is not None:
            all_lines_df = self._table.stored_lines().unionByName(added_df)
            current_lines_df = children_of(
                all_lines_df, self._new_snapshot, CURSOR, unique_parents=True
            )
            self.commit.write("all_lines", current_lines_df, keep_empty=True)
