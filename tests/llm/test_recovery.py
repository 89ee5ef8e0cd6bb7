"""Test that results are unchanged when the executor and all its shuffle output are lost mid-job."""

from __future__ import annotations

import threading
from contextlib import contextmanager

import pytest

from cargomirror.llm import queries
from tests.helpers import to_multiset, simulate_executor_loss, restore_executor


@contextmanager
def losing_the_executor(spark):
    """Simulate loss of the only executor after every third Spark job; yield a list of the job counts at each loss."""
    scheduler = spark._jsc.sc().dagScheduler()
    stop_event = threading.Event()
    losses = []

    def inject_failures():
        jobs_at_last_loss = scheduler.numTotalJobs()
        while not stop_event.wait(0.02):
            if (jobs_started := scheduler.numTotalJobs()) >= jobs_at_last_loss + 3:
                simulate_executor_loss(spark)
                losses.append(jobs_at_last_loss := jobs_started)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield losses
    finally:
        stop_event.set()
        thread.join()
        restore_executor(spark)


@pytest.mark.parametrize(
    "job", [queries.packing_plan, queries.repeated_bytes, queries.near_duplicates]
)
def test_job_recovers_from_executor_loss(spark, data_dir, job):
    input_dir = str(data_dir / "sf0.001")
    with losing_the_executor(spark) as losses:
        recovered_result = to_multiset(job(spark, input_dir))
    assert losses and recovered_result == to_multiset(job(spark, input_dir))
