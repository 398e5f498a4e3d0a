"""Helpers to run jobs with config overrides, and concurrently, since a single small job leaves most cores idle."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from blotterlake.config import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from blotterlake.jobs import JOBS
from blotterlake.session import side_by_side
from tests.compare import collect_dicts

# Thresholds low enough to force every operator onto its large-input code path.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    TASK_ROWS_SETTING: "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Set session configs within a block and unset them on exit. Assumes they were not already set."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def count_shuffled_rows(spark: SparkSession, action: Callable[[], None]) -> int:
    """Run ``action`` and return the number of shuffle records written by its Spark jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_collect_stages(spark, action)
    )


def measure_shuffle_and_spill_bytes(
    spark: SparkSession, action: Callable[[], None]
) -> int:
    """Run ``action`` and return the total shuffle write and disk spill bytes of its Spark jobs."""
    return sum(
        stage.shuffleWriteBytes() + stage.diskBytesSpilled()
        for stage in _run_and_collect_stages(spark, action)
    )


def _run_and_collect_stages(spark: SparkSession, action: Callable[[], None]) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {}
    for job_id in tracker.getJobIdsForGroup(job_group_id):
        # In a long session, Spark evicts skipped stages first, however recent. Every stage that ran must still be retained.
        retained_ids = [
            stage_id
            for stage_id in tracker.getJobInfo(job_id).stageIds
            if tracker.getStageInfo(stage_id)
        ]
        stages |= {
            stage_id: status_store.lastStageAttempt(stage_id)
            for stage_id in retained_ids
        }
        completed_count = sum(
            stages[stage_id].status().name() == "COMPLETE" for stage_id in retained_ids
        )
        assert completed_count >= status_store.job(job_id).numCompletedStages()
    return list(stages.values())


def run_selected_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[str, Future]:
    """Run the ``job`` of each selected test that uses the requesting fixture; return futures holding the rows or error."""
    jobs = [
        test.callspec.params["job"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with side_by_side(
        spark, lambda job: collect_dicts(JOBS[job](spark, data_dir)), jobs
    ) as futures:
        return futures
