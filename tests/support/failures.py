"""Simulate executor loss for running jobs in a local Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.01


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Unregister all shuffle output whenever a job starts, forcing Spark to recompute it."""
    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_outputs() -> None:
        seen_job_ids: set[int] = set()
        while not stop_event.wait(_POLL_SECONDS):
            active_job_ids = set(sc.statusTracker().getActiveJobsIds())
            if active_job_ids - seen_job_ids:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
            seen_job_ids |= active_job_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
