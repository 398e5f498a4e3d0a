"""Tests that jobs avoid a sort before partitioned writes in a session with Spark's default settings."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from blotterlake.jobs import JOBS
from blotterlake.session import OPEN_WRITERS_SETTING, enable_concurrent_writers
from tests.landing import catalog, write_landed_tables, make_occurrence, make_response

WRITING_JOBS = [
    "monthly_release_history",
    "monthly_run",
    "monthly_rerun_new_columns",
    "silver_rebuild",
    "stream_silver_enrich",
    "extract_csv_round_trip",
    "silver_incremental_refresh",
    "silver_indicator_patch",
]


@pytest.fixture
def session(spark):
    default_session = spark.newSession()
    default_session.conf.unset(OPEN_WRITERS_SETTING)
    return default_session


@pytest.fixture
def data_dir(tmp_path):
    return write_landed_tables(
        tmp_path,
        occurrences=[make_occurrence(1), make_occurrence(2, ano_bo="2021")],
        occurrences_reissue=[make_occurrence(3, 2025)],
        series_catalog=catalog("IPCA_Mensal"),
        series_responses=[
            make_response(
                1, 1, "2022-03-10", {"01/01/2022": "0.5", "01/02/2022": "0.6"}
            )
        ],
    )


def detect_sorts_before_write(
    spark: SparkSession, action: Callable[[], None]
) -> set[bool]:
    """Run `action` and return, as a set, whether each physical plan that writes full occurrence rows has a sort."""

    def get_sql_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    spark.range(1).collect()
    baseline_execution_id = get_sql_executions().last().executionId()
    action()
    reversed_executions = get_sql_executions().reverseIterator()
    plans = []
    while (
        execution := reversed_executions.next()
    ).executionId() > baseline_execution_id:
        plans.append(execution.physicalPlanDescription())
    return {
        bool(re.search(r"\bSort\b", plan))
        for plan in plans
        if "WriteFiles" in plan and "row_id" in plan
    }


@pytest.mark.parametrize("job", WRITING_JOBS)
def test_job_writes_without_sorting(session, data_dir, job):
    assert detect_sorts_before_write(session, lambda: JOBS[job](session, data_dir)) == {
        False
    }


def test_preserves_explicit_concurrent_writers_setting(session):
    session.conf.set(OPEN_WRITERS_SETTING, "0")
    enable_concurrent_writers(session)
    assert session.conf.get(OPEN_WRITERS_SETTING) == "0"


def test_resumed_run_writes_without_sorting(session, config, data_dir):
    JOBS["bronze_first_load"](session, data_dir, config)
    session.conf.unset(OPEN_WRITERS_SETTING)
    assert detect_sorts_before_write(
        session, lambda: JOBS["monthly_run"](session, data_dir, config)
    ) == {False}
