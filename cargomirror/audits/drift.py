"""Measure drift between a replica and its source.

Loads only append above a watermark, so newer versions, late postings and edits leave differences that
no regular run repairs. This audit counts them to show when to recover missed rows or rebuild.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargomirror.frames import union_all
from cargomirror.plans.batches import get_next_batch
from cargomirror.plans.groups import CURSOR_GROUPS
from cargomirror.plans.spec import LoadGroup
from cargomirror.sinks import Replica
from cargomirror.sources import Source
from cargomirror.sources.schemas import CURSOR

# Condition per drift metric, based on a header's hash in the replica (`stored`) and in a full load (`now`).
_DRIFT_CONDITIONS = {
    "matching_rows": "stored = now",
    "changed_rows": "stored != now",
    "outdated_rows": "now IS NULL",
    "missed_rows": "stored IS NULL AND behind_mark",
    "pending_rows": "stored IS NULL AND NOT behind_mark",
}


def replica_drift(
    source: Source, replica: Replica, groups: Sequence[LoadGroup] = CURSOR_GROUPS
) -> DataFrame:
    """Compare each header table with what a full load would store now.

    A replica row is matching, changed (it or its lookup was edited in place), or outdated (superseded or
    deleted). A current row absent from the replica is pending if the next run loads it, otherwise missed.
    """
    return union_all(_compute_group_drift(source, replica, group) for group in groups)


def _compute_group_drift(
    source: Source, replica: Replica, group: LoadGroup
) -> DataFrame:
    watermark = replica.highest(group.header)
    return (
        _hash_rows(replica.read(group.header), "stored")
        .join(
            _hash_rows(get_next_batch(source, group, after=None), "now"), CURSOR, "full"
        )
        .withColumn(
            "behind_mark",
            F.lit(False) if watermark is None else F.col(CURSOR) <= watermark,
        )
        .selectExpr(
            f"'{group.header.name}' AS target_table",
            *[
                f"count_if({condition}) AS {metric}"
                for metric, condition in _DRIFT_CONDITIONS.items()
            ],
        )
    )


def _hash_rows(df: DataFrame, hash_column: str) -> DataFrame:
    """Select the cursor and a row hash to reduce shuffle size. JSON encoding keeps nulls distinguishable."""
    row_json = F.to_json(
        F.struct("*"), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return df.select(CURSOR, F.md5(row_json).alias(hash_column))
