"""Collect Spark task metrics from an event log."""

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class ExecutionMetrics(NamedTuple):
    shuffled_rows: int
    task_memory: int


def measure_execution(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> ExecutionMetrics:
    """Run ``action`` and return the total rows shuffled and the highest per-task peak execution memory in bytes."""
    log_dir.mkdir()
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return ExecutionMetrics(
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
        max(task["Peak Execution Memory"] for task in task_metrics),
    )
