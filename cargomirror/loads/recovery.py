"""Backfill late-arriving documents that incremental runs miss because they fall below the high-water mark."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cargomirror.loads.incremental import (
    RowsWritten,
    log_rows_written,
    require_cursor,
    stage_batch,
)
from cargomirror.operators.filters import filter_cursor_range
from cargomirror.operators.joins import join_on
from cargomirror.plans.documents import read_current_headers, join_top_lookup_match
from cargomirror.plans.spec import LoadGroup
from cargomirror.sinks import Replica
from cargomirror.sources import Source
from cargomirror.sources.schemas import CURSOR


def recover_missed(source: Source, replica: Replica, group: LoadGroup) -> RowsWritten:
    """Append current documents below the high-water mark that are missing from the replica, with their lines.

    Superseded late versions are skipped, and the high-water mark does not change, so incremental runs
    are unaffected. This scans the group's full history; run it occasionally, not nightly.
    """
    require_cursor(group)
    with replica.transaction(group.header) as transaction:
        watermark = transaction.resume_point
        rows_written = stage_batch(
            transaction,
            source,
            group,
            (
                None
                if watermark is None
                else _find_missed_documents(source, replica, group, watermark)
            ),
        )
    return log_rows_written(rows_written)


def _find_missed_documents(
    source: Source, replica: Replica, group: LoadGroup, watermark: int
) -> DataFrame:
    candidates = filter_cursor_range(
        read_current_headers(source, group), CURSOR, upto=watermark
    )
    missing_headers = join_on(
        candidates, replica.read(group.header).select(CURSOR), CURSOR, "left_anti"
    )
    return group.header.cleanse(join_top_lookup_match(missing_headers, source, group))
