"""Helpers for capturing and inspecting Spark event logs in tests."""

import contextlib
import json
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession


@contextlib.contextmanager
def recorded_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is filled with the block's Spark events on exit. Creates ``folder`` for the log."""
    folder.mkdir()
    context = spark._jsc.sc()
    jvm = spark._jvm
    events = []
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield events
        context.listenerBus().waitUntilEmpty(60_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events.extend(map(json.loads, (folder / "events").read_bytes().splitlines()))


def get_sorts_before_writes(events: list[dict]) -> list[str]:
    """Return descriptions of the Sort nodes that directly feed a write. Fails if nothing was written."""

    def walk_plan(plan: dict) -> Iterator[dict]:
        if not plan["nodeName"].startswith(("WholeStageCodegen", "InputAdapter")):
            yield plan
        for child in plan["children"]:
            yield from walk_plan(child)

    nodes = [
        node
        for event in events
        if "sparkPlanInfo" in event
        for node in walk_plan(event["sparkPlanInfo"])
    ]
    write_inputs = [
        child
        for parent, child in zip(nodes, nodes[1:])
        if parent["nodeName"] == "WriteFiles"
    ]
    assert write_inputs
    return [node["simpleString"] for node in write_inputs if node["nodeName"] == "Sort"]


def max_broadcast_rows(events: list[dict]) -> int:
    """Return the row count of the largest broadcast table."""

    def iter_accumulator_ids(plan: dict) -> Iterator[int]:
        if plan["nodeName"] == "BroadcastExchange":
            yield {
                metric["name"]: metric["accumulatorId"] for metric in plan["metrics"]
            }["number of output rows"]
        for child in plan["children"]:
            yield from iter_accumulator_ids(child)

    accumulator_ids = {
        key
        for event in events
        if "sparkPlanInfo" in event
        for key in iter_accumulator_ids(event["sparkPlanInfo"])
    }
    updates = (update for event in events for update in event.get("accumUpdates", []))
    return max((count for key, count in updates if key in accumulator_ids), default=0)


def sum_task_metric(events: list[dict], group: str, metric: str) -> int:
    """One of the tasks' counters, such as ``Input Metrics`` and ``Records Read``, summed over all tasks."""
    return sum(
        event["Task Metrics"][group][metric]
        for event in events
        if "Task Metrics" in event
    )
