"""Capture the physical plans and task metrics of a Spark action from a dedicated event log."""

import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple


class ExecutionProfile(NamedTuple):
    """Physical plans per query and task metrics per stage."""

    plans: list[dict]
    stages: dict[int, list[dict]]

    def tasks(self) -> list[dict]:
        return [task for tasks in self.stages.values() for task in tasks]

    def operators(self) -> list[str]:
        """Return the operator names in all plans, excluding cached plans under InMemoryTableScan."""
        names, stack = [], list(self.plans)
        while stack:
            node = stack.pop()
            names.append(node["nodeName"].strip())
            stack += [] if names[-1] == "InMemoryTableScan" else node["children"]
        return names


def profile_action(
    spark, action: Callable[[], object], log_dir: Path
) -> ExecutionProfile:
    """Run and profile the action, writing its event log to the new directory ``log_dir``."""
    log_dir.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()

    profile = ExecutionProfile([], {})
    for event in map(json.loads, (log_dir / "events").read_bytes().splitlines()):
        if event["Event"].endswith("SQLExecutionStart"):
            profile.plans.append(event["sparkPlanInfo"])
        elif event["Event"].endswith("TaskEnd"):
            profile.stages.setdefault(event["Stage ID"], []).append(
                event["Task Metrics"]
            )
    return profile
