"""Helpers for inspecting executed physical plans in the test session's Spark event log."""

import json
import re
import uuid
from contextlib import contextmanager
from pathlib import Path

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

# These events would make up nearly all of the event log if not excluded.
UNUSED_EVENTS = (
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerJobStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@contextmanager
def executed_plans(spark):
    """Capture the physical plan of each action in the block, including writes.

    The yielded list is populated only after the block exits.
    """
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    plans = []
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    start_offset = log_path.stat().st_size
    sc.addJobTag(job_tag)
    try:
        yield plans
    finally:
        sc.removeJobTag(job_tag)

    sc._jsc.sc().listenerBus().waitUntilEmpty(600_000)
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        tagged_events = [
            line
            for line in log_file
            if b"SQLExecutionStart" in line and job_tag.encode() in line
        ]
    plans += [json.loads(line)["physicalPlanDescription"] for line in tagged_events]


def find_slow_operators(plans):
    """Return the `SLOW_OPERATORS` that appear in any of the plans."""
    return [
        operator
        for operator in SLOW_OPERATORS
        if any(operator in plan for plan in plans)
    ]


def count_table_scans(plans, table_name):
    """Count the scans of a Parquet table across the plans."""
    lines = (line for plan in plans for line in plan.splitlines())
    return sum(
        line.startswith("Location:") and f"/{table_name}.parquet" in line
        for line in lines
    )


def distinct_scans(plans, folder_name):
    """Count the scans of a folder, deduplicated within each plan.

    A plan prints a reused subquery at every reference but executes it only once.
    """
    scan_pattern = rf"Output .*\nBatched: .*\nLocation: .*/{re.escape(folder_name)}]"
    return sum(len(set(re.findall(scan_pattern, plan))) for plan in plans)
