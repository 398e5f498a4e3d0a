"""Tests that streaming jobs match batch results regardless of file order, micro-batch boundaries and restarts."""

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from blotterlake.config import STREAM_BATCH_BYTES_SETTING
from blotterlake.jobs import JOBS
from blotterlake.plain_sql import load_sql, prepend_dependency_ctes
from blotterlake.sources.tables import Table
from blotterlake.streaming.occurrences import exclude_emitted_offences
from blotterlake.streaming.runner import upsert_greatest, get_upsert_table
from tests.compare import (
    assert_same_rows,
    query_files,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.landing import FAILURE_MESSAGE
from tests.running import settings, count_shuffled_rows

STREAMED_TABLES = ("occurrences", "occurrences_reissue", "local_series")


@pytest.fixture
def run_with_stops(spark, config, odd_dir, tmp_path, monkeypatch):
    """Return a job runner that streams a third of the files, then the rest one per micro-batch.

    The runner injects a crash between a table write and its batch commit, then restarts the job.
    """
    original_publish = Table.publish

    def crash_after_publishing(table: Table, *args) -> None:
        original_publish(table, *args)
        if not table.name.endswith("quarantine"):
            raise RuntimeError(FAILURE_MESSAGE)

    def get_deferred_files(directory: str, files: list[str]) -> list[str]:
        return sorted(files)[:-1] if Path(directory).stem in STREAMED_TABLES else []

    def run(job: str) -> list[dict]:
        data_dir = shutil.copytree(
            odd_dir, str(tmp_path / "landing"), ignore=get_deferred_files
        )
        JOBS[job](spark, data_dir, config)
        shutil.copytree(odd_dir, data_dir, dirs_exist_ok=True)
        with settings(spark, {STREAM_BATCH_BYTES_SETTING: "1"}):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match=FAILURE_MESSAGE
            ):
                patch.setattr(Table, "publish", crash_after_publishing)
                JOBS[job](spark, data_dir, config)
            return collect_dicts(JOBS[job](spark, data_dir, config))

    return run


@pytest.mark.parametrize(
    "job", ["stream_bronze_append", "stream_silver_enrich", "stream_daily_city_counts"]
)
def test_processes_rows_exactly_once(run_with_stops, odd_dir, job):
    assert_same_rows(run_with_stops(job), query_files(odd_dir, load_sql(job)))


def test_upsert_keeps_latest_point_and_quarantines_undated_points_once(
    run_with_stops, namespace, odd_dir
):
    assert_same_rows(
        run_with_stops("stream_series_upsert"),
        query_files(odd_dir, load_sql("stream_series_upsert")),
    )
    undated_sql = prepend_dependency_ctes(
        "-- uses: dated_points\nFROM local_series ANTI JOIN dated_points USING (point_id)"
    )
    quarantined_df = (
        namespace.table("series_current_quarantine").read().drop("batch_id")
    )
    assert_same_rows(collect_dicts(quarantined_df), query_files(odd_dir, undated_sql))


def test_deduplication_emits_one_source_row_per_offence(run_with_stops, odd_dir):
    def count_by_offence_key(rows: list[dict]) -> Counter:
        return Counter(
            (row["nome_delegacia"], row["ano"], row["num_bo"], row["rubrica"])
            for row in rows
        )

    emitted_rows = run_with_stops("stream_distinct_offences")
    assert count_by_offence_key(emitted_rows) == count_by_offence_key(
        query_files(odd_dir, load_sql("stream_distinct_offences"))
    )
    source_rows_sql = prepend_dependency_ctes(
        f"-- uses: typed_rows\nSELECT {', '.join(emitted_rows[0])} FROM typed_rows"
    )
    assert set(map(repr, emitted_rows)) <= set(
        map(repr, query_files(odd_dir, source_rows_sql))
    )


def test_single_row_upsert_rewrites_one_bucket_without_shuffling_history(
    spark, namespace
):
    def upsert(df, version: int) -> None:
        upsert_greatest(
            table,
            df.selectExpr("id", "id % 2 AS year", f"{version} AS version"),
            ["id"],
            ["version"],
        )

    table = get_upsert_table(namespace, "latest", "year")
    upsert(spark.range(5000), 1)
    files_before = set(table.read().inputFiles())
    assert count_shuffled_rows(spark, lambda: upsert(spark.range(7, 8), 2)) < 20
    assert (
        len(
            {
                Path(file).parent
                for file in set(table.read().inputFiles()) - files_before
            }
        )
        == 1
    )
    assert collect_sorted_tuples(table.read().groupBy("version").count()) == [
        (1, 4999),
        (2, 1),
    ]


def test_excludes_emitted_offences_without_shuffling_history(spark):
    def make_offences(start: int, end: int):
        ids_df = spark.range(start, end)
        return ids_df.selectExpr(
            "'A' AS nome_delegacia",
            "'2025' AS ano",
            "id AS num_bo",
            "string(NULL) AS rubrica",
        )

    batch_df = make_offences(4999, 5001)
    history_df = make_offences(0, 5000)
    new_rows = []
    assert (
        count_shuffled_rows(
            spark,
            lambda: new_rows.extend(
                exclude_emitted_offences(batch_df, history_df).collect()
            ),
        )
        == 0
    )
    assert [row.num_bo for row in new_rows] == [5000]
