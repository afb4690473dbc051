"""Helpers for reading Spark execution metrics from the test session's event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


class Activity(list):
    """Spark listener events captured during a ``recorded`` block."""

    def rows_scanned(self, location: str) -> int:
        """Return the total output rows of all scans whose table path contains ``location``."""

        def find_metric_ids(node: dict) -> Iterator[int]:
            if location in node["metadata"].get("Location", ""):
                row_metrics = (
                    m for m in node["metrics"] if m["name"] == "number of output rows"
                )
                yield from (metric["accumulatorId"] for metric in row_metrics)
            for child in node["children"]:
                yield from find_metric_ids(child)

        metric_ids = {
            i
            for e in self
            if "sparkPlanInfo" in e
            for i in find_metric_ids(e["sparkPlanInfo"])
        }
        updates = (
            update
            for task in self._tasks()
            for update in task["Task Info"]["Accumulables"]
        )
        return sum(
            int(update["Update"]) for update in updates if update["ID"] in metric_ids
        )

    def rows_shuffled(self) -> int:
        write_metrics = (
            task["Task Metrics"]["Shuffle Write Metrics"] for task in self._tasks()
        )
        return sum(metrics["Shuffle Records Written"] for metrics in write_metrics)

    def bytes_shuffled(self) -> int:
        write_metrics = (
            task["Task Metrics"]["Shuffle Write Metrics"] for task in self._tasks()
        )
        return sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics)

    def _tasks(self) -> list[dict]:
        return [event for event in self if "Task Metrics" in event]


@contextmanager
def recorded(spark: SparkSession, log_dir: Path) -> Iterator[Activity]:
    """Log Spark events to a new directory. The yielded ``Activity`` is populated on exit."""
    log_dir.mkdir()
    context, jvm = spark._jsc.sc(), spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty(120_000)
    context.addSparkListener(listener)
    activity = Activity()
    try:
        yield activity
    finally:
        context.listenerBus().waitUntilEmpty(120_000)
        context.removeSparkListener(listener)
        listener.stop()
    activity.extend(map(json.loads, (log_dir / "events").read_bytes().splitlines()))
