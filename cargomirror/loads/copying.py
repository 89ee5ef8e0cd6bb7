"""Copy a replica, either to migrate between a database and Parquet or to compact many small commits into one."""

from __future__ import annotations

from cargomirror.loads.incremental import RowsWritten, log_rows_written
from cargomirror.plans.spec import LoadGroup
from cargomirror.sinks import ConcurrentWriteError, Replica


def copy_group(
    source_replica: Replica, target_replica: Replica, group: LoadGroup
) -> RowsWritten:
    """Copy a group's tables unchanged into a replica with no rows for that group. Loads can resume on the copy."""
    if source_replica.lacks_lines(group.header):
        group = group.without_lines()
    with target_replica.transaction(group.header) as transaction:
        if transaction.resume_point is not None:
            raise ValueError(f"the copy already holds rows of {group.header.name}")
        rows_written = {
            table.name: transaction.append(table, source_replica.read(table)).count
            for table in group.targets
        }
        if source_replica.read(group.header).count() != rows_written[group.header.name]:
            raise ConcurrentWriteError(
                f"{group.header.name} was loaded while it was being copied"
            )
    return log_rows_written(rows_written)
