"""Jobs must recompute shuffle files lost to executor failure and produce the same results."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tillroll.llm import jobs, substring_dedup

POLL_SECONDS = 0.01
SECONDS_BETWEEN_LOSSES = 0.3


@contextmanager
def losing_shuffle_files(spark) -> Iterator[set[int]]:
    """Repeatedly unregister all shuffle output, at most once per job; yield affected job ids."""
    spark_env = spark._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(POLL_SECONDS):
            active_job_ids = set(status_tracker.getActiveJobsIds())
            if active_job_ids and not active_job_ids & affected_job_ids:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.update(active_job_ids)
                stop_event.wait(SECONDS_BETWEEN_LOSSES)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "job",
    [
        jobs.training_shards,
        jobs.document_languages,
        jobs.near_duplicate_groups,
        jobs.repeated_lines,
        jobs.repeated_substrings,
        jobs.benchmark_leaks,
        jobs.exact_duplicate_groups,
    ],
    ids=lambda job: job.__name__,
)
def test_result_is_unchanged_after_shuffle_file_loss(
    spark, small_dir, monkeypatch, job
):
    monkeypatch.setattr(substring_dedup, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(substring_dedup, "RUN_SUFFIXES", 500)
    expected = sorted(job(spark, small_dir).collect())
    with losing_shuffle_files(spark) as affected_job_ids:
        actual = sorted(job(spark, small_dir).collect())
    assert affected_job_ids and actual == expected
