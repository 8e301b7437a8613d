"""Helpers for exercising large-table code paths with small test data."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch
from uuid import uuid4

from tallyhouse import session
from tallyhouse.operators import skew
from tallyhouse.session import setting
from tallyhouse.sources import store


@contextmanager
def treated_as_large(spark) -> Iterator[None]:
    """Temporarily disable automatic broadcast joins and make even a few dozen rows count as a hot key."""
    with patch.object(skew, "SAMPLE_FRACTION", 1.0), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        with patch.object(store, "MIN_FILE_BYTES", 0):
            yield


@contextmanager
def rows_given_to(owner, name: str) -> Iterator[list[int]]:
    """Spy on ``owner.name`` and record the row count of its first argument on each call."""
    original, row_counts = getattr(owner, name), []

    def spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original(df, *args, **kwargs)

    with patch.object(owner, name, spy):
        yield row_counts


def max_stage_tasks(spark, action: Callable[[], object], rows_per_task: int) -> int:
    """Return the task count of an action's largest stage, with ``rows_per_task`` per small task and AQE coalescing off."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "counting tasks")
    try:
        with (
            patch.object(session, "ROWS_PER_SMALL_TASK", rows_per_task),
            setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        ):
            action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def count_rows_read(spark, action: Callable[[], object]) -> int:
    """Return the number of rows an action reads from files, across all of its threads and streaming queries."""
    jvm_sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_stage_id = jvm_sc.dagScheduler().nextStageId()
    action()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        tracker.getStageInfo, range(first_stage_id, jvm_sc.dagScheduler().nextStageId())
    )
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
