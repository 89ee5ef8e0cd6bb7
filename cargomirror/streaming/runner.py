"""Helpers for running streaming queries with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cargomirror.sources import Arrivals


def start(
    arrivals: Arrivals,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``arrivals`` and its id to ``process_batch``.

    If ``every`` is a trigger interval, such as ``"5 minutes"``, the query keeps running. Otherwise it processes
    the currently available files and stops. A restart resumes from the checkpoint in ``checkpoint_dir``.
    """

    def verify_and_process(batch_df: DataFrame, batch_id: int) -> None:
        arrivals.verify()
        process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = arrivals.rows.writeStream.foreachBatch(verify_and_process).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()


def get_stream_id(batch_df: DataFrame) -> str:
    """Return the id of the streaming query that produced ``batch_df``. The id is stable across restarts."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
