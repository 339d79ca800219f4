"""Helpers for inspecting the physical plans and stages that Spark executes for a block of code."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def executed_steps(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the description of each physical operator run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    steps, start_execution_id = [], run_marker_query()
    yield steps
    for execution in map(
        status_store.execution, range(start_execution_id + 1, run_marker_query())
    ):
        if execution.isDefined():
            steps += _get_final_operators(execution.get().physicalPlanDescription())


def _get_final_operators(plan: str) -> list[str]:
    """Return the operators in the final adaptive (AQE) plan, where a reused exchange replaces its entire subtree."""
    final_plan = re.sub(r"(?s)\+- == Initial Plan ==.*?\n\n", "\n\n", plan)
    node_ids = set(re.findall(r"(?m) \((\d+)\)(?:,.*)?$", final_plan))
    return [
        step
        for node_id, step in re.findall(r"(?ms)^\((\d+)\) (.*?)\n\n", plan + "\n\n")
        if node_id in node_ids
    ]


@contextmanager
def executed_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages += map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, sorted(stage_ids)),
    )
