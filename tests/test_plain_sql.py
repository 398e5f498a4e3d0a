"""Test that every job with a fixed expected result matches its reference SQL."""

import pytest

from blotterlake.jobs import JOBS
from blotterlake.plain_sql import SQL_FILES, load_sql
from tests.compare import assert_same_rows, query_files
from tests.running import LARGE_DATA_SETTINGS, run_selected_jobs, settings

JOBS_WITH_SQL = [name for name in JOBS if name in SQL_FILES]

# Jobs that switch execution strategy when a lookup is too large or a key has too many rows.
SIZE_DEPENDENT_JOBS = [
    "silver_upsert_reports",
    "silver_indicator_patch",
    "report_number_gaps",
    "series_duplicate_dates",
    "series_revision_history",
    "enrich_local_series",
    "enrich_point_in_time",
    "coordinate_imputation",
    "double_registrations",
    "rates_per_100k",
    "jurisdiction_flows",
    "offence_pairs",
    "city_panel_regression",
    "coordinate_outliers",
    "hotspot_zones",
]


@pytest.fixture(scope="module")
def usual_results(request, spark, odd_dir):
    return run_selected_jobs(request, spark, odd_dir)


@pytest.fixture(scope="module")
def large_data_results(request, spark, odd_dir):
    with settings(spark, LARGE_DATA_SETTINGS):
        return run_selected_jobs(request, spark, odd_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(usual_results, odd_dir, job):
    expected = query_files(odd_dir, load_sql(job))
    assert expected
    assert_same_rows(usual_results[job].result(), expected)


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_large_data_strategies_match_reference_sql(large_data_results, odd_dir, job):
    assert_same_rows(
        large_data_results[job].result(), query_files(odd_dir, load_sql(job))
    )
