"""Test scratch directory selection and correctness under task retries."""

from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from blotterlake.config import DEFAULTS
from blotterlake.plain_sql import load_sql
from blotterlake.plans.silver.rules import COORDINATES, read_silver
from blotterlake.plans.spatial.outliers import CITY_RADIUS_M, with_city_centre
from blotterlake.sources.extracts import read_landed_bronze
from blotterlake.sources.scratch import (
    CHECKPOINT_SETTING,
    new_scratch_path,
    get_scratch_root,
)
from blotterlake.sources.year_table import YearTable
from tests.compare import (
    assert_same_rows,
    query_files,
    collect_dicts,
    collect_sorted_tuples,
)


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail each task's first attempt after it has emitted all its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def mock_cluster_session(
    configured_checkpoint_dir: str | None, current_checkpoint_dir: str | None
) -> Mock:
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: current_checkpoint_dir)
    return Mock(
        conf=(
            {CHECKPOINT_SETTING: configured_checkpoint_dir}
            if configured_checkpoint_dir
            else {}
        ),
        sparkContext=spark_context,
    )


def test_write_with_task_retries_stores_each_row_exactly_once(
    spark, namespace, odd_dir
):
    bronze_df = read_landed_bronze(spark, odd_dir)
    stored_df = YearTable.named(namespace, "bronze").overwrite(
        fail_first_task_attempts(bronze_df)
    )
    assert collect_sorted_tuples(stored_df, "row_id") == collect_sorted_tuples(
        bronze_df, "row_id"
    )


def test_analysis_with_task_retries_matches_reference_sql(spark, odd_dir):
    silver_df = fail_first_task_attempts(
        read_silver(spark, odd_dir, DEFAULTS, "row_id", "cidade", *COORDINATES)
    )
    outliers_df = (
        with_city_centre(silver_df)
        .filter(f"distance_m > {CITY_RADIUS_M}")
        .drop("city_rows")
    )
    assert_same_rows(
        collect_dicts(outliers_df),
        query_files(odd_dir, load_sql("coordinate_outliers")),
    )


def test_scratch_paths_are_unique_and_under_scratch_root(spark):
    assert new_scratch_path(spark, "a").startswith(get_scratch_root(spark))
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_configured_checkpoint_dir_overrides_existing_one():
    assert get_scratch_root(
        mock_cluster_session("hdfs:///shared/", "hdfs://name:8020/shared/7")
    ).endswith("/shared/7")
    reconfigured_session = mock_cluster_session("hdfs:///shared", "file:/tmp/earlier/7")
    get_scratch_root(reconfigured_session)
    reconfigured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_cluster_without_shared_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(mock_cluster_session(None, None))
