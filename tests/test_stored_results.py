"""Tests that jobs with an output table overwrite it on every run."""

import pytest
from pyspark.sql import functions as F

from blotterlake.jobs import JOBS
from tests.compare import assert_same_rows, group_rows, collect_dicts

OUTPUT_TABLE_BY_JOB = {
    "monthly_crime_mart": "monthly_crime",
    "reports_collapse": "reports",
    "series_anchor_wide": "city_indicators_mensal",
    "series_revision_history": "series_history",
    "silver_quarantine": "silver_occurrences_quarantine",
}


@pytest.mark.parametrize("job", OUTPUT_TABLE_BY_JOB)
def test_job_is_idempotent(spark, namespace, config, odd_dir, job):
    first_run_rows = collect_dicts(JOBS[job](spark, odd_dir, config))
    JOBS[job](spark, odd_dir, config)
    assert_same_rows(
        collect_dicts(
            namespace.table(OUTPUT_TABLE_BY_JOB[job]).read().select(*first_run_rows[0])
        ),
        first_run_rows,
    )


def test_each_city_lookup_is_stored_in_one_file_sorted_by_date(
    spark, namespace, config, odd_dir
):
    JOBS["series_anchor_wide"](spark, odd_dir, config)
    lookup_df = namespace.table(
        OUTPUT_TABLE_BY_JOB["series_anchor_wide"]
    ).read_version()
    file_offsets_df = lookup_df.select(
        "cidade",
        "_metadata.file_name",
        F.expr("unix_date(data) - _metadata.row_index AS offset"),
    )
    assert all(
        len(offsets) == 1
        for offsets in group_rows(
            collect_dicts(file_offsets_df.distinct()), "cidade"
        ).values()
    )
