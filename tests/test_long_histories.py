"""Test that no task writes enough partitions to fall back to sorting, regardless of the number of yearly files."""

import pytest

from blotterlake.jobs import JOBS
from blotterlake.operators.frames import create_local_df
from blotterlake.sources.year_table import YearTable
from tests.landing import catalog, write_landed_tables, make_occurrence, make_response
from tests.test_stray_years import MAX_OPEN_WRITERS, get_max_partitions_per_task

# Each yearly file includes late-arriving reports from the previous two years.
FILE_AND_STATED_YEARS = [
    (year, str(year - lag)) for year in range(2010, 2026) for lag in (2, 1, 0)
]


@pytest.fixture
def session(spark):
    single_task_session = spark.newSession()
    single_task_session.conf.set("spark.sql.files.minPartitionNum", "1")
    return single_task_session


@pytest.fixture
def data_dir(tmp_path):
    return write_landed_tables(
        tmp_path,
        occurrences=[
            make_occurrence(
                row_id, file_year, ano_bo=stated_year, data_comunicacao_bo="2022-01-10"
            )
            for row_id, (file_year, stated_year) in enumerate(FILE_AND_STATED_YEARS)
        ],
        occurrences_reissue=[make_occurrence(1, 2025)],
        series_catalog=catalog("IPCA_Mensal"),
        series_responses=[
            make_response(
                1, 1, "2022-03-10", {"01/01/2022": "0.5", "01/02/2022": "0.6"}
            )
        ],
    )


def test_overwrite_with_many_loads_writes_each_row_exactly_once(spark, namespace):
    rows = [
        (stated_year, file_year, delivery)
        for file_year, stated_year in FILE_AND_STATED_YEARS
        for delivery in (1, 1, 2, None)
    ]
    # Add synthetic rows with mistyped and missing years.
    rows += [
        ("2924", 2024, 1),
        ("nan", 2024, 1),
        (None, 2024, 1),
        ("2024", None, 1),
        (None, None, None),
    ]
    table = YearTable.named(namespace, "years")
    stored_df = table.overwrite(
        create_local_df(
            spark, rows, "ano string, file_year int, delivery int"
        ).coalesce(1)
    )
    assert sorted((row[:3] for row in stored_df.collect()), key=str) == sorted(
        rows, key=str
    )
    assert get_max_partitions_per_task(namespace) < MAX_OPEN_WRITERS


@pytest.mark.parametrize(
    ("folders", "tasks"), [(MAX_OPEN_WRITERS - 1, 1), (MAX_OPEN_WRITERS, 2)]
)
def test_loads_are_split_only_when_partition_count_reaches_writer_limit(
    spark, namespace, folders, tasks
):
    df = create_local_df(
        spark, FILE_AND_STATED_YEARS[:folders], "file_year int, ano string"
    ).coalesce(1)
    stored_df = YearTable.named(namespace, "years", load=["file_year"]).overwrite(df)
    assert (
        len(
            {
                file.rpartition("/")[2].partition(".")[0]
                for file in stored_df.inputFiles()
            }
        )
        == tasks
    )


def test_rebuild_writes_long_history_without_sorting(
    session, namespace, config, data_dir
):
    silver_rows = JOBS["silver_rebuild"](session, data_dir, config).collect()
    assert (
        sorted((row.file_year, row.ano) for row in silver_rows) == FILE_AND_STATED_YEARS
    )
    assert {row.ipca_mensal for row in silver_rows} == {"0.5"}
    assert get_max_partitions_per_task(namespace) < MAX_OPEN_WRITERS


def test_refresh_writes_long_history_without_sorting(
    session, namespace, config, data_dir
):
    silver_rows = JOBS["silver_incremental_refresh"](
        session, data_dir, config
    ).collect()
    assert (
        sorted((row.file_year, row.ano) for row in silver_rows) == FILE_AND_STATED_YEARS
    )
    assert [(row.file_year, row.ano) for row in silver_rows if row.delivery == 2] == [
        (2025, "2025")
    ]
    assert get_max_partitions_per_task(namespace) < MAX_OPEN_WRITERS


def test_patch_rewrites_long_history_without_sorting(
    session, namespace, config, data_dir
):
    changed_rows = JOBS["silver_indicator_patch"](session, data_dir, config).collect()
    assert sorted(row.row_id for row in changed_rows) == list(
        range(len(FILE_AND_STATED_YEARS))
    )
    silver_rows = namespace.table(config.silver_table).read().collect()
    assert (
        sorted((row.file_year, row.ano) for row in silver_rows) == FILE_AND_STATED_YEARS
    )
    assert {row.ipca_mensal for row in silver_rows} == {"0.5"}
    assert get_max_partitions_per_task(namespace) < MAX_OPEN_WRITERS
