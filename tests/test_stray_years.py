"""Tests that outlier (mistyped) years get their own partitions without forcing a sort in the main write tasks."""

from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest

from blotterlake.jobs import JOBS
from blotterlake.operators.frames import create_local_df
from blotterlake.session import OPEN_WRITERS_SETTING, RECOMMENDED_SETTINGS
from blotterlake.sources.tables import Namespace, Table
from blotterlake.sources.year_table import OTHER_YEARS, YEAR_KEY, YearTable
from tests.landing import catalog, write_landed_tables, make_occurrence, make_response

# A task that reaches this many output partitions falls back to sorting its remaining rows.
MAX_OPEN_WRITERS = int(RECOMMENDED_SETTINGS[OPEN_WRITERS_SETTING])

# Synthetic values that simulate mistyped years.
OUTLIER_YEARS = range(2100, 2100 + MAX_OPEN_WRITERS)


@pytest.fixture
def session(spark):
    single_task_session = spark.newSession()
    single_task_session.conf.set("spark.sql.files.minPartitionNum", "1")
    return single_task_session


@pytest.fixture
def data_dir(tmp_path):
    def make_outlier_rows(file_year: int) -> list[dict]:
        return [
            make_occurrence(year, file_year, ano_bo=str(year)) for year in OUTLIER_YEARS
        ]

    return write_landed_tables(
        tmp_path,
        occurrences=[
            *make_outlier_rows(2022),
            *(make_occurrence(year, year) for year in range(2022, 2026)),
        ],
        occurrences_reissue=[*make_outlier_rows(2025), make_occurrence(1, 2025)],
        series_catalog=catalog("IPCA_Mensal"),
        series_responses=[
            make_response(
                1, 1, "2022-03-10", {"01/01/2022": "0.5", "01/02/2022": "0.6"}
            )
        ],
    )


def get_max_partitions_per_task(namespace: Namespace) -> int:
    """Return the maximum output partition count among tasks that wrote rows whose year matches their file year."""
    partitions_by_task = defaultdict(set)
    for file in Path(urlparse(namespace.folder).path).rglob("part-*"):
        partitions_by_task[file.name.partition(".")[0]].add(str(file.parent))
    main_partitions = [
        f"{YEAR_KEY}={year}/file_year={year}" for year in range(2022, 2026)
    ]
    return max(
        len(paths)
        for paths in partitions_by_task.values()
        if any(partition in path for partition in main_partitions for path in paths)
    )


def test_outlier_years_are_stored_as_regular_partitions(spark, namespace):
    years = [*range(2019, 2026), *OUTLIER_YEARS, *OUTLIER_YEARS]
    keyed_rows = [(str(year), 2022, year) for year in years]
    keyed_rows += [
        ("nan", 2022, OTHER_YEARS),
        (None, 2022, OTHER_YEARS),
        ("-1", 2022, OTHER_YEARS),
        ("2101", None, 2101),
    ]
    table = YearTable.named(namespace, "years", load=["file_year"])
    stored_df = table.overwrite(
        create_local_df(spark, keyed_rows, "ano string, file_year int").coalesce(1)
    )
    assert sorted(map(tuple, stored_df.collect()), key=str) == sorted(
        keyed_rows, key=str
    )
    assert table.loaded_years() == set(years)
    assert get_max_partitions_per_task(namespace) < MAX_OPEN_WRITERS

    table.replace_year(
        create_local_df(spark, [("2100", 2100)], "ano string, file_year int"), 2100
    )
    assert [row.file_year for row in table.read_years([2100]).collect()] == [2100]
    assert table.read().count() == len(keyed_rows) - 1


def test_monthly_run_isolates_outlier_years(session, namespace, config, data_dir):
    silver_rows = JOBS["monthly_run"](session, data_dir, config).collect()
    assert sorted(int(row.ano) for row in silver_rows) == [
        *range(2022, 2026),
        *OUTLIER_YEARS,
    ]
    assert get_max_partitions_per_task(namespace) < MAX_OPEN_WRITERS


def test_rerun_isolates_outlier_years_from_both_deliveries(
    session, namespace, config, data_dir
):
    silver_rows = JOBS["monthly_rerun_new_columns"](session, data_dir, config).collect()
    assert sorted(int(row.ano) for row in silver_rows if row.delivery == 1) == [
        *range(2022, 2025),
        *OUTLIER_YEARS,
    ]
    assert sorted(int(row.ano) for row in silver_rows if row.delivery == 2) == [
        2025,
        *OUTLIER_YEARS,
    ]
    assert get_max_partitions_per_task(namespace) < MAX_OPEN_WRITERS


def test_run_resumes_when_interrupted_before_partitioning_outlier_years(
    session, namespace, config, data_dir, monkeypatch
):
    original_stage = Table.stage

    def stage_then_interrupt(*args):
        original_stage(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "stage", stage_then_interrupt)
        JOBS["monthly_run"](session, data_dir, config)
    assert not namespace.table(config.bronze_table).exists()

    silver_rows = JOBS["monthly_run"](session, data_dir, config).collect()
    assert sorted(int(row.ano) for row in silver_rows) == [
        *range(2022, 2026),
        *OUTLIER_YEARS,
    ]
    assert get_max_partitions_per_task(namespace) < MAX_OPEN_WRITERS


def test_rebuild_isolates_outlier_years(session, namespace, config, data_dir):
    silver_rows = JOBS["silver_rebuild"](session, data_dir, config).collect()
    assert sorted(int(row.ano) for row in silver_rows) == [
        *range(2022, 2026),
        *OUTLIER_YEARS,
    ]
    assert get_max_partitions_per_task(namespace) < MAX_OPEN_WRITERS


def test_incremental_refresh_isolates_outlier_years(
    session, namespace, config, data_dir
):
    silver_rows = JOBS["silver_incremental_refresh"](
        session, data_dir, config
    ).collect()
    assert sorted(int(row.ano) for row in silver_rows if row.delivery == 1) == [
        *range(2022, 2025),
        *OUTLIER_YEARS,
    ]
    assert sorted(int(row.ano) for row in silver_rows if row.delivery == 2) == [
        2025,
        *OUTLIER_YEARS,
    ]
    assert get_max_partitions_per_task(namespace) < MAX_OPEN_WRITERS


def test_indicator_patch_updates_outlier_year_rows(
    session, namespace, config, data_dir
):
    changed_rows = JOBS["silver_indicator_patch"](session, data_dir, config).collect()
    assert sorted(row.row_id for row in changed_rows) == [2022, *OUTLIER_YEARS]
    silver_rows = namespace.table(config.silver_table).read().collect()
    assert sorted(row[YEAR_KEY] for row in silver_rows if row.ipca_mensal == "0.5") == [
        2022,
        *OUTLIER_YEARS,
    ]
    assert sorted(row[YEAR_KEY] for row in silver_rows if row.ipca_mensal != "0.5") == [
        2023,
        2024,
        2025,
    ]
    assert get_max_partitions_per_task(namespace) < MAX_OPEN_WRITERS
