"""Helpers for inspecting Spark execution: jobs, physical plans and per-operator row counts."""

import uuid
from collections.abc import Callable, Iterator

from pyspark import SparkStageInfo
from pyspark.sql import DataFrame, SparkSession


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    return len(_get_job_ids(spark, action))


def stages(spark: SparkSession, action: Callable[[], object]) -> list[SparkStageInfo]:
    """Run an action and return the stages it executed, excluding skipped stages."""
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in _get_job_ids(spark, action)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        stage
        for stage in map(tracker.getStageInfo, sorted(stage_ids))
        if stage and stage.numCompletedTasks
    ]


def _get_job_ids(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group_id)


def collect_operator_row_counts(df: DataFrame) -> list[tuple[str, int | None]]:
    """Execute a DataFrame and return the name and output row count of each operator in its final physical plan."""

    def walk_plan(node) -> Iterator[tuple[str, int | None]]:
        name = node.getClass().getSimpleName().removesuffix("Exec")
        if name == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk_plan(node.plan())
        else:
            row_count_metric = node.metrics().get("numOutputRows")
            children = node.children()
            yield name, (
                row_count_metric.get().value() if row_count_metric.isDefined() else None
            )
            for i in range(children.size()):
                yield from walk_plan(children.apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def count_scanned_rows(df: DataFrame) -> int:
    return sum(
        row_count
        for name, row_count in collect_operator_row_counts(df)
        if name == "FileSourceScan"
    )
