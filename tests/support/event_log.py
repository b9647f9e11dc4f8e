"""Scan and shuffle metrics from a Spark event log scoped to a single ``with`` block."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def event_log(spark: SparkSession, folder: Path) -> Iterator[None]:
    """Log the Spark events emitted inside the ``with`` block to a new directory."""
    folder.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for feature in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{feature}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "block",
        sc.applicationAttemptId(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


def rows_scanned(folder: Path, location: str) -> int:
    """Count the rows that logged tasks read from files whose path contains ``location``."""
    events = [json.loads(line) for line in (folder / "block").read_text().splitlines()]
    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    for node in nodes:
        nodes.extend(node["children"])
    accumulator_ids = {
        metric["accumulatorId"]
        for node in nodes
        if location in node["metadata"].get("Location", "")
        for metric in node["metrics"]
        if metric["name"] == "number of output rows"
    }
    tasks = [
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    updates = (update for task in tasks for update in task["Accumulables"])
    return sum(
        int(update["Update"]) for update in updates if update["ID"] in accumulator_ids
    )


def total_shuffle_write(folder: Path, unit: str) -> int:
    """Return the total shuffle write of the logged tasks. ``unit`` is ``Bytes`` or ``Records``."""
    events = [json.loads(line) for line in (folder / "block").read_text().splitlines()]
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return sum(
        metrics["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for metrics in task_metrics
    )
