"""Collect per-task input, shuffle and output metrics from a dedicated Spark event log."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    stage: int
    rows_read: int = 0
    rows_written: int = 0
    rows_received: int = 0
    bytes_shuffled: int = 0
    lost_input: bool = False


@contextmanager
def recorded_tasks(spark: SparkSession, scratch: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with metrics for the tasks run inside the block."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_dir = Path(tempfile.mkdtemp(dir=scratch))
    conf = sc.conf().clone()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    tasks: list[Task] = []
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "tasks").open() as log:
        task_end_events = (
            json.loads(line) for line in log if '"SparkListenerTaskEnd"' in line[:40]
        )
        tasks.extend(map(_parse_task_event, task_end_events))


def _parse_task_event(event: dict) -> Task:
    metrics = event.get("Task Metrics")
    end_reason = event["Task End Reason"]["Reason"]
    if not metrics:
        return Task(event["Stage ID"], lost_input=end_reason == "FetchFailed")
    return Task(
        event["Stage ID"],
        metrics["Input Metrics"]["Records Read"],
        metrics["Output Metrics"]["Records Written"],
        metrics["Shuffle Read Metrics"]["Total Records Read"],
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
    )
